"""An R-tree over count vectors that generates candidate pairs for set similarity search.

Each set is mapped to a point by hashing its tokens into buckets and counting the tokens per bucket.
The sum of the element-wise minima of two count vectors is an upper bound on the sets' overlap. The
same sum over the upper corners of two bounding boxes bounds the overlap for all points inside them.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_FANOUT = 4
_CURVE_COORDINATES = 16
_COUNTS_PER_STEP = 1 << 21


def is_similar(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether Jaccard similarity meets the threshold, using exact integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


class _BoundingBoxes(NamedTuple):
    first_cell: np.ndarray
    last_cell: np.ndarray
    least_size: np.ndarray
    greatest_size: np.ndarray
    upper_corner: np.ndarray

    def parents(self) -> _BoundingBoxes:
        count = len(self.first_cell)
        children = np.minimum(np.arange(-(-count // _FANOUT) * _FANOUT), count - 1)
        children = children.reshape(-1, _FANOUT)
        reducers = np.min, np.max, np.min, np.max, np.max
        return _BoundingBoxes(
            *(
                reducer(bound[children], axis=1)
                for reducer, bound in zip(reducers, self)
            )
        )


class CountTree:
    """A bulk-loaded R-tree. The cell is an extra coordinate on which paired points must match."""

    def __init__(self, cells: np.ndarray, counts: np.ndarray):
        sizes = counts.sum(axis=1, dtype=np.int64)
        # Sort points by cell, then by approximate size, then by which counts exceed their mean.
        above_mean = counts[:, :_CURVE_COORDINATES] > sizes[:, None] / counts.shape[1]
        orthants = above_mean @ (1 << np.arange(above_mean.shape[1]))
        self._order = np.lexsort((orthants, np.floor(8 * np.log2(sizes + 1)), cells))
        points = _BoundingBoxes(
            *(bound[self._order] for bound in (cells, cells, sizes, sizes, counts))
        )
        self._levels = [points]
        while len(self._levels[-1].first_cell) > 1:
            self._levels.append(self._levels[-1].parents())

    def possible_pairs(
        self, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of same-cell pairs whose similarity upper bound meets the threshold."""
        batch_size = max(
            1, _COUNTS_PER_STEP // self._levels[0].upper_corner.shape[1] // _FANOUT**2
        )
        left_child, right_child = np.divmod(np.arange(_FANOUT**2), _FANOUT)
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)] * (len(self._levels) > 1)
        while stack:
            level, left, right = stack.pop()
            if level == 0:
                yield self._order[left], self._order[right]
                continue
            if len(left) > batch_size:
                stack.append((level, left[batch_size:], right[batch_size:]))
            left = (left[:batch_size, None] * _FANOUT + left_child).ravel()
            right = (right[:batch_size, None] * _FANOUT + right_child).ravel()
            left, right = self._surviving(level - 1, left, right, threshold)
            if len(left):
                stack.append((level - 1, left, right))

    def _surviving(
        self, level: int, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        first_cell, last_cell, min_size, max_size, corners = self._levels[level]
        mask = (right < len(first_cell)) & (left <= right if level else left < right)
        left, right = left[mask], right[mask]
        size_bound = np.minimum(max_size[left], max_size[right])
        mask = last_cell[left] >= first_cell[right]
        mask &= is_similar(size_bound, min_size[left] + min_size[right], threshold)
        left, right = left[mask], right[mask]
        count_bound = np.minimum(corners[left], corners[right]).sum(
            axis=1, dtype=np.uint32
        )
        mask = is_similar(
            count_bound.astype(np.int64), min_size[left] + min_size[right], threshold
        )
        return left[mask], right[mask]
