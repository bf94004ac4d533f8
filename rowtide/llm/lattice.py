"""Best-path search over the lattice of pieces that match in a batch of words.

Nodes are the positions between characters, and each matching piece is an edge. Every path must
visit any position that no edge spans, so the batch splits into independent *segments*. Step ``n``
relaxes the edges that end ``n`` characters into their segment, vectorized across all segments. Only
periodic strings produce long segments, and their remaining edges are relaxed sequentially.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from rowtide.llm.batches import Ragged, run_starts
from rowtide.llm.piece_model import PieceModel

_PARALLEL_STEPS = 256


@dataclass(frozen=True)
class Characters:
    """Words as code points. Each word is followed by ``SEPARATOR``, which no piece contains."""

    codes: np.ndarray
    word_offsets: np.ndarray

    # The surrogate escape for byte 0xFF, which never occurs in valid UTF-8.
    SEPARATOR = 0xDCFF

    @classmethod
    def of(cls, words: Ragged) -> Characters:
        """Decode UTF-8 words, replacing each invalid byte with U+FFFD."""
        joined = np.insert(np.minimum(words.values, 0xFE), words.offsets[1:], 0xFF)
        codes = code_points(joined.tobytes().decode(errors="surrogateescape")).copy()
        codes[(codes >= 0xDC80) & (codes < cls.SEPARATOR)] = 0xFFFD
        return cls(codes, np.append(0, np.flatnonzero(codes == cls.SEPARATOR) + 1))

    def text(self, positions: np.ndarray | slice = slice(None)) -> str:
        return self.codes[positions].tobytes().decode("utf-32-le", "surrogatepass")

    def unknown_widths(self, model: PieceModel, is_uncovered: np.ndarray) -> np.ndarray:
        """Return the number of tokens emitted for each out-of-vocabulary character.

        This is one per UTF-8 byte with byte fallback, otherwise one per run of unknown characters.
        """
        is_unknown = is_uncovered & (self.codes != self.SEPARATOR)
        if model.byte_ids is None:
            return np.diff(is_unknown.astype(np.int64), prepend=0).clip(0)
        return is_unknown * (
            1 + np.searchsorted([0x80, 0x800, 0x10000], self.codes, "right")
        )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


class BestPaths(NamedTuple):
    """Score, token count and last piece of the best path to each position within its segment."""

    score: np.ndarray
    count: np.ndarray
    last: np.ndarray


class Lattice:
    """A lattice over ``size`` characters, with edges sorted by position, then longest first."""

    def __init__(
        self, model: PieceModel, size: int, ends: np.ndarray, pieces: np.ndarray
    ):
        self._model = model
        incoming = np.bincount(ends, minlength=size + 1)
        outgoing = np.bincount(ends - model.lengths[pieces] + 1, minlength=size + 1)
        self._is_inner = np.cumsum(outgoing - incoming) > 0
        self.cuts = np.flatnonzero(~self._is_inner)
        self.is_uncovered = incoming[1:] == 0

        node_steps = np.arange(size + 1) - np.append(
            0, np.repeat(self.cuts[:-1], np.diff(self.cuts))
        )
        node_keys = np.sort(node_steps << 32 | np.arange(size + 1))
        node_ranks = np.empty(size + 1, np.int64)
        node_ranks[node_keys & 0xFFFFFFFF] = np.arange(size + 1)
        longest_first, piece_ranks = model.longest_first
        edge_keys = np.sort(node_ranks[ends] << 32 | piece_ranks[pieces])
        self._ends = node_keys[edge_keys >> 32] & 0xFFFFFFFF
        self._pieces = longest_first[edge_keys & 0xFFFFFFFF]
        step_offsets = np.searchsorted(node_keys, np.arange(_PARALLEL_STEPS) << 32)
        self._steps = np.unique(np.searchsorted(edge_keys, step_offsets << 32)).tolist()

    def relax(self, by_score: bool) -> BestPaths:
        """Compute the best paths by selecting the best incoming edge at each position.

        With ``by_score`` (unigram), select the highest total score, breaking ties by earliest
        start. Otherwise (BPE), select the one edge that does not merge with the preceding piece.
        """
        model, size = self._model, len(self._is_inner)
        paths = BestPaths(
            np.zeros(size), np.zeros(size, np.int64), np.full(size, model.unknown_id)
        )
        for lo, hi in zip(self._steps, self._steps[1:]):
            ends = self._ends[lo:hi]
            pieces = self._pieces[lo:hi]
            starts = ends - model.lengths[pieces]
            # Map segment starts to position 0, which holds the empty path.
            starts *= self._is_inner[starts]
            if by_score:
                totals = paths.score[starts] + model.scores[pieces]
                group_starts = run_starts(ends)
                paths.score[ends[group_starts]] = np.maximum.reduceat(
                    totals, group_starts
                )
                best = np.flatnonzero(totals == paths.score[ends])
            else:
                best = np.flatnonzero(
                    model.merge_rule.stay_apart(paths.last[starts], pieces)
                )
            best = best[run_starts(ends[best])]
            paths.count[ends[best]] = paths.count[starts[best]] + 1
            paths.last[ends[best]] = pieces[best]
        self._relax_rest(paths, by_score)
        return paths

    def _relax_rest(self, paths: BestPaths, by_score: bool) -> None:
        model, (score, count, last) = self._model, map(memoryview, paths)
        ends = self._ends[self._steps[-1] :]
        pieces = self._pieces[self._steps[-1] :]
        starts = ends - model.lengths[pieces]
        edges = starts * self._is_inner[starts], ends, pieces, model.scores[pieces]

        @cache
        def is_valid_pair(left: int, right: int) -> bool:
            return model.merge_rule.stay_apart(
                np.array([left]), np.array([right])
            ).item()

        for start, end, piece, piece_score in zip(*map(memoryview, edges)):
            total = score[start] + piece_score
            is_better = not count[end] or total > score[end]
            if is_better if by_score else is_valid_pair(last[start], piece):
                score[end], count[end], last[end] = total, count[start] + 1, piece
