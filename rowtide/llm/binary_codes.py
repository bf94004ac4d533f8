"""Binary quantization (one bit per dimension) with unbiased cosine similarity estimates.

Each unit vector is randomly rotated and reduced to its sign bits, plus the cosine between the
rotated vector and its signs. Dividing by this *correction factor* makes the inner product of the
signs with another vector an unbiased estimate with known error variance (Gao and Long, "RaBitQ",
SIGMOD 2024). The other vector is quantized to int8 with stochastic rounding, which is also unbiased.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

_BITS_PER_WORD = 64


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors, rescaling first to avoid overflow and underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random rotation, with output dimensions rounded up to a multiple of 64."""
    n_bits = -(-dimensions // _BITS_PER_WORD) * _BITS_PER_WORD
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_bits, dimensions))
    )
    return (q * np.sign(np.diag(r))).T


class QuantizedVectors(NamedTuple):
    """Per-vector packed ``signs``, correction ``factor``, and int8 ``levels`` with scale ``step``."""

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    step: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray, seed: int) -> QuantizedVectors:
        rotated = unit_vectors @ _random_rotation(unit_vectors.shape[1], seed)
        step = np.abs(rotated).max(axis=1) / 126
        dither = np.random.default_rng([seed, 1]).random(rotated.shape[1])
        return cls(
            signs=np.packbits(rotated > 0, axis=1),
            factor=np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1]),
            levels=np.floor(rotated / step[:, None] + dither).astype(np.int8),
            step=step,
        )

    def estimates(self) -> np.ndarray:
        """Estimate pairwise cosine similarity from sign bits (rows) and int8 vectors (columns)."""
        signs = 2 * np.unpackbits(self.signs, axis=1).astype(np.float32) - 1
        products = signs @ self.levels.T.astype(np.float32)
        return products * self.step / (self.factor[:, None] * np.sqrt(signs.shape[1]))

    def errors(self, cosine: float) -> np.ndarray:
        """Return a per-row upper bound on the standard error for similarities >= ``cosine``."""
        sign_variance = (
            (1 - cosine**2) * (1 - self.factor**2) / (self.levels.shape[1] - 1)
        )
        return (
            np.sqrt(np.maximum(sign_variance, 0) + self.step.max() ** 2 / 4)
            / self.factor
        )

    def undecided_pairs(
        self, threshold: float, deviations: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique candidate pairs whose upper confidence bound meets the threshold."""
        is_candidate = (
            self.estimates() >= threshold - deviations * self.errors(threshold)[:, None]
        )
        return np.nonzero(np.triu(is_candidate | is_candidate.T, 1))
