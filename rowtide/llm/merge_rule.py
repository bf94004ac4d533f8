"""Byte pair encoding (BPE) expressed as a validity check on adjacent pieces.

BPE repeatedly merges the adjacent pair that forms the highest-scoring piece, taking the leftmost on
a tie. A sequence of pieces is the BPE encoding if and only if every adjacent pair is the encoding
of its own text. A lattice path can therefore be validated one edge at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np

from rowtide.llm.batches import find_sorted, lengths_to_offsets
from rowtide.llm.words import mix64

_CACHE_BITS = 20


def _trace_merges(
    text: str, scores: Mapping[str, float]
) -> Iterator[tuple[str, str, float]]:
    """Run BPE on ``text``, yielding (first symbol, last symbol, next merge score) at each stage."""
    symbols = list(text)
    while True:
        pair_scores = [
            scores.get(left + right, -np.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        best_score = max(pair_scores, default=-np.inf)
        yield symbols[0], symbols[-1], best_score
        if best_score == -np.inf:
            return
        index = pair_scores.index(best_score)
        symbols[index] += symbols.pop(index + 1)


class MergeRule:
    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray):
        self._n_ids = len(scores)
        piece_scores = dict(zip(pieces, scores[list(pieces.values())].tolist()))
        traces = [[(id_, id_, -np.inf)] for id_ in range(self._n_ids)]
        merges = {}
        for text, id_ in pieces.items():
            traces[id_] = [
                (pieces[a], pieces[b], score)
                for a, b, score in _trace_merges(text, piece_scores)
            ]
            for split in range(1, len(text)):
                if text[:split] in pieces and text[split:] in pieces:
                    merges[
                        pieces[text[:split]] * self._n_ids + pieces[text[split:]]
                    ] = piece_scores[text]
        self._is_reachable = np.array(
            [trace[-1][0] == id_ for id_, trace in enumerate(traces)]
        )
        self._first_stage = lengths_to_offsets([*map(len, traces)])
        self._first, self._last, self._next_score = map(np.array, zip(*chain(*traces)))
        self._pairs = np.array(sorted(merges), np.int64)
        # The last entry is a sentinel for pairs that do not merge.
        self._scores = np.array([*map(merges.get, sorted(merges)), -np.inf])
        self._seen = np.full(1 << _CACHE_BITS, -1)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each id pair is a valid BPE output. Non-piece ids count as empty text."""
        pairs = left * self._n_ids + right
        slots = (mix64(pairs.view(np.uint64)) >> 64 - _CACHE_BITS).view(np.int64)
        cached = self._seen[slots]
        if len(misses := np.flatnonzero(cached >> 1 != pairs)):
            distinct, inverse = np.unique(pairs[misses], return_inverse=True)
            self._seen[slots[misses]] = cached[misses] = (
                distinct << 1 | self._replay(distinct)
            )[inverse]
        return (cached & 1).astype(bool)

    def _replay(self, pairs: np.ndarray) -> np.ndarray:
        """Replay each pair's merges in BPE order, rejecting it if a cross-boundary merge occurs."""
        left, right = np.divmod(pairs, self._n_ids)
        is_valid = self._is_reachable[left] & self._is_reachable[right]
        rows = np.flatnonzero(is_valid)
        left = self._first_stage[left[rows]]
        right = self._first_stage[right[rows]]
        while len(rows):
            boundary_pairs = self._last[left] * self._n_ids + self._first[right]
            boundary_score = self._scores[find_sorted(self._pairs, boundary_pairs)]
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_valid[rows[is_merged]] = False
            active = np.flatnonzero(
                ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            )
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            rows = rows[active]
            left = left[active]
            right = right[active]
        return is_valid
