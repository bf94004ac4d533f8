"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np


def _words(text: str | None, pattern: bytes) -> list[bytes]:
    return re.findall(pattern, (text or "").encode().lower())


def _ngrams(words: list, ngram_size: int) -> list[tuple]:
    return [
        tuple(words[i : i + ngram_size])
        for i in range(max(len(words) - ngram_size + 1, bool(words)))
    ]


def contamination(texts: list, items: list[tuple], window: int) -> list[tuple]:
    """Return each text's word count, matched word positions and matching benchmark item IDs."""
    pattern = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    inverted_index = defaultdict(set)
    for item_id, text in items:
        for words in _ngrams(_words(text, pattern), window):
            inverted_index[words].add(item_id)
    ngram_sizes = set(map(len, inverted_index))
    results = []
    for text in texts:
        words = _words(text, pattern)
        matched_positions = set()
        matched_ids = set()
        for ngram_size in ngram_sizes:
            for i in range(len(words) - ngram_size + 1):
                if ids := inverted_index.get(tuple(words[i : i + ngram_size])):
                    matched_positions.update(range(i, i + ngram_size))
                    matched_ids |= ids
        results.append(
            (
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def shingles(text: str | None, ngram_size: int) -> frozenset:
    return frozenset(_ngrams(_words(text, rb"[^\x20\x09-\x0D]+"), ngram_size))


def find_jaccard_pairs(
    sets: list[frozenset], threshold: str
) -> dict[tuple[int, int], float]:
    inverted_index = defaultdict(list)
    for row_id, elements in enumerate(sets):
        for element in elements:
            inverted_index[element].append(row_id)
    overlaps = Counter(
        pair for row_ids in inverted_index.values() for pair in combinations(row_ids, 2)
    )
    similarities = {
        (a, b): Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap)
        for (a, b), overlap in overlaps.items()
    }
    min_similarity = Fraction(threshold)
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= min_similarity
    }


def connected_components(n_rows: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    labels, edges = list(range(n_rows)), list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_cosine_pairs(vectors: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return list(
        map(
            tuple,
            np.argwhere(
                np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
            ).tolist(),
        )
    )


def find_repeated_spans(
    texts: list, length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's maximal byte spans covered by repeated substrings, and its remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    offsets_per_text = [range(len(text) - length + 1) for text in encoded]
    substring_counts = Counter(
        text[i : i + length]
        for text, offsets in zip(encoded, offsets_per_text)
        for i in offsets
    )
    results = []
    for text, offsets in zip(encoded, offsets_per_text):
        is_removed = np.zeros(len(text), bool)
        for i in offsets:
            if substring_counts[text[i : i + length]] > 1:
                is_removed[i : i + length] = True
        runs = (
            list(run)
            for removed, run in groupby(range(len(text)), is_removed.__getitem__)
            if removed
        )
        remaining_bytes = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining_bytes))
    return results
