"""Vectorized word splitting and hashing for batches of text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rowtide.llm.batches import Ragged, lengths_to_offsets, concat_ranges

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Masks that select the first 0 to 8 bytes of a little-endian uint64.
PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def _build_normalization_table(separators: bytes) -> bytes:
    return bytes(0x20 if byte in separators else byte for byte in range(256)).lower()


# Translation tables that lowercase A-Z and map every separator byte to a space.
SPLIT_AT_WHITESPACE = _build_normalization_table(b" \t\n\v\f\r")
SPLIT_AT_PUNCTUATION = _build_normalization_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * _GOLDEN_RATIO + second)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the sliding 8-byte window at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``data``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, normalization_table: bytes) -> Words:
        data = np.frombuffer(
            texts.values.tobytes().translate(normalization_table), np.uint8
        )
        data = np.insert(data, texts.offsets, 0x20)
        is_word_byte = data != 0x20
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        text_starts = texts.offsets + np.arange(len(texts.offsets))
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_starts),
        )

    def spelling(self, indices: np.ndarray) -> Ragged:
        """Return the bytes of the words at the given indices."""
        lengths = self.lengths[indices]
        return Ragged(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each full word, grouped by text."""
        windows = uint64_windows(self.data)

        def hash_chunks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            chunk = (
                windows[positions] & PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return combine_hashes(remaining_bytes.view(np.uint64), chunk)

        hashes = hash_chunks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return Ragged(hashes, self.offsets)
