"""Hashed word shingle sets and the per-set summaries used by similarity joins."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from rowtide.llm.batches import (
    Ragged,
    find_sorted,
    lengths_to_offsets,
    run_starts,
    make_struct_array,
)
from rowtide.llm.words import SPLIT_AT_WHITESPACE, Words, combine_hashes

# The low bits of a prefix key hold its size class.
SIZE_CLASS_MASK = 15
# Counts are stored in one byte and saturate at this value.
SATURATED_COUNT = 255
# Extend the prefix by one key per this many shingles of required overlap.
SHARED_PER_EXTRA_KEY = 32

_MIN_GROUPS = 64
_SHINGLES_PER_GROUP = 16
_FILTER_BITS = 22
_LENGTH_BITS = 7


def shingle_sets(texts: Ragged, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer words forms one shingle. The top bits of a hash decrease with byte length, so
    long shingles sort first. Long words are rare, whereas unrelated texts in a large corpus share
    most sequences of short words.
    """
    tokenized = Words.of(texts, SPLIT_AT_WHITESPACE)
    words, padding = tokenized.hashes(), width - 1
    pad_idx = np.repeat(words.offsets[1:], padding)
    padded = np.insert(words.values, pad_idx, 0)
    word_bytes = np.insert(tokenized.lengths, pad_idx, 0)
    shingles = padded[: len(padded) - padding]
    length_rank = (1 << _LENGTH_BITS) - 1 - word_bytes[: len(shingles)]
    for step in range(1, width):
        shingles = combine_hashes(shingles, padded[step : step + len(shingles)])
        length_rank -= word_bytes[step : step + len(shingles)]
    shingles = (
        length_rank.clip(0).view(np.uint64) << 64 - _LENGTH_BITS
        | shingles >> _LENGTH_BITS
    )
    starts = words.offsets[:-1] + padding * np.arange(words.n_rows)
    counts = np.maximum(words.lengths - padding, words.lengths > 0)
    ordered = (
        np.sort(shingles[pos : pos + n])
        for pos, n in zip(starts.tolist(), counts.tolist())
    )
    return [hashes[run_starts(hashes)] for hashes in ordered]


def size_class(size: int) -> int:
    """Return the size class ``c`` such that ``4**c <= size < 4**(c + 1)``."""
    return max(size.bit_length() - 1, 0) // 2


def n_groups(size_class: int) -> int:
    """Return a class's count vector length. Larger sets need more groups to keep bounds tight."""
    return max(_MIN_GROUPS, 4 ** (size_class + 1) // _SHINGLES_PER_GROUP)


def count_vector(shingles: np.ndarray, groups: int) -> np.ndarray:
    return np.bincount(shingles.view(np.int64) & groups - 1, minlength=groups).astype(
        np.uint16
    )


@dataclass(frozen=True)
class ShingleOrder:
    """Global shingle ordering: by hash, with frequent shingles last in order of count."""

    frequent: np.ndarray
    counts: np.ndarray

    @cached_property
    def _may_be_frequent(self) -> np.ndarray:
        table = np.zeros(1 << _FILTER_BITS, bool)
        table[self.frequent >> 64 - _FILTER_BITS] = True
        return table

    def first(self, shingles: np.ndarray, count: int) -> np.ndarray:
        """Return the first ``count`` shingles in this order. The input must be sorted by hash."""
        if not self._may_be_frequent[shingles[:count] >> 64 - _FILTER_BITS].any():
            return shingles[:count]
        index = find_sorted(self.frequent, shingles)
        return shingles[
            np.argsort((index >= 0) * self.counts[index], kind="stable")[:count]
        ]

    def profiles(self, sets: list[np.ndarray], threshold: Fraction) -> pa.StructArray:
        """Compute each set's size, fingerprint, count vector and prefix filter keys.

        A set shares at least ``threshold`` of its shingles with any similar set, so their prefixes
        have at least two shingles in common. Each key combines a prefix shingle with the size class
        of the smaller set. If one shared shingle could be enough, every key is emitted twice. Each
        extra key that both sets have raises the required number of matching keys by one.
        """
        counts, keys = [], []
        for shingles in sets:
            size = len(shingles)
            own_class = size_class(size)
            min_overlap = math.ceil(threshold * size)
            vector = np.minimum(
                count_vector(shingles, n_groups(own_class)), SATURATED_COUNT
            )
            counts.append(vector.astype(np.uint8).tobytes())
            n_extra_keys = min_overlap // SHARED_PER_EXTRA_KEY
            prefix = self.first(shingles, size - min_overlap + 2 + n_extra_keys).view(
                np.int64
            )
            classes = np.arange(size_class(min_overlap), own_class + 1)
            classes = classes.repeat(2 if min_overlap == 1 else 1)
            keys.append((prefix & ~SIZE_CLASS_MASK | classes[:, None]).ravel())
        return make_struct_array(
            size=np.array([len(shingles) for shingles in sets]),
            fingerprint=pa.array(map(xxh3_128_digest, sets), pa.binary()),
            counts=pa.array(counts, pa.binary()),
            keys=Ragged(
                np.concatenate(keys), lengths_to_offsets([*map(len, keys)])
            ).to_lists(),
        )


class SharedShingleBitsets:
    """Sets encoded as bitsets, with one bit per shingle that occurs in at least two sets."""

    _WORDS_PER_STEP = 1 << 19

    def __init__(self, sets: Ragged):
        _, shingle_ids, doc_freqs = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs > 1
        shared_mask = is_shared[shingle_ids]
        word, bit = np.divmod((np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]], 64)
        self._rows = np.zeros((sets.n_rows, is_shared.sum() // 64 + 1), np.uint64)
        flat_indices = sets.owners[shared_mask] * self._rows.shape[1] + word
        np.add.at(self._rows.ravel(), flat_indices, 1 << bit.view(np.uint64))

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of each pair of different sets."""
        overlaps = np.empty(len(left), np.int64)
        step = max(1, self._WORDS_PER_STEP // self._rows.shape[1])
        for chunk in (
            slice(start, start + step) for start in range(0, len(left), step)
        ):
            intersection = self._rows[left[chunk]] & self._rows[right[chunk]]
            overlaps[chunk] = np.bitwise_count(intersection).sum(axis=1)
        return overlaps
