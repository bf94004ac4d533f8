"""Sparse logistic regression with a penalty on logit differences between paired inputs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Cap the bias so an input with no features gets label 0, even if many short examples have label 1.
_MAX_BIAS = -1.0
_MAX_SWEEPS = 60
_MAX_STEP = 1.0
_TOLERANCE = 2e-3
# Between full sweeps, only the active set (nonzero weights) is updated.
_FULL_SWEEP_EVERY = 5


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with no duplicate coordinates."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def by_column(self, n_columns: int) -> list[tuple[np.ndarray, np.ndarray]]:
        order = np.argsort(self.columns, kind="stable")
        bounds = np.searchsorted(self.columns[order], np.arange(1, n_columns))
        return list(
            zip(
                np.split(self.rows[order], bounds), np.split(self.values[order], bounds)
            )
        )

    def minus(self, other: SparseMatrix) -> SparseMatrix:
        keys = np.concatenate(
            [matrix.rows << 32 | matrix.columns for matrix in (self, other)]
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        values = np.bincount(inverse, np.concatenate([self.values, -other.values]))
        keys = keys[values != 0]
        values = values[values != 0]
        return SparseMatrix(keys >> 32, keys & 0xFFFFFFFF, values)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_paired_logistic(
    inputs: SparseMatrix,
    labels: np.ndarray,
    differences: SparseMatrix,
    n_features: int,
    pair_penalty: float,
    l1: float,
    l2: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by coordinate descent with Newton steps, minimizing:

    log loss + ``pair_penalty`` * |differences @ w|² + ``l1`` * |w|₁ + ``l2`` / 2 * |w|²
    """
    columns = inputs.by_column(n_features)
    diff_columns = differences.by_column(n_features)
    weights = np.zeros(n_features)
    logit_diffs = np.zeros(differences.rows.max(initial=-1) + 1)
    bias = min(
        float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
        _MAX_BIAS,
    )
    logits = np.full(len(labels), bias)
    for sweep in range(_MAX_SWEEPS):
        is_full_sweep = sweep % _FULL_SWEEP_EVERY == 0
        prev_weights = weights.copy()
        for feature in range(n_features) if is_full_sweep else np.flatnonzero(weights):
            (rows, values), (pairs, diffs) = columns[feature], diff_columns[feature]
            probs = sigmoid(logits[rows])
            weight = weights[feature]
            gradient = values @ (probs - labels[rows]) + 2 * pair_penalty * (
                diffs @ logit_diffs[pairs]
            )
            hessian = (
                values**2 @ (probs * (1 - probs))
                + 2 * pair_penalty * (diffs @ diffs)
                + l2
            )
            new_weight = weight - (gradient + l2 * weight) / hessian
            new_weight = np.sign(new_weight) * max(abs(new_weight) - l1 / hessian, 0)
            if step := min(max(new_weight - weight, -_MAX_STEP), _MAX_STEP):
                weights[feature] += step
                logits[rows] += step * values
                logit_diffs[pairs] += step * diffs
        probs = sigmoid(logits)
        step = (labels - probs).sum() / ((probs * (1 - probs)).sum() + 1)
        step = min(max(step, -_MAX_STEP), _MAX_STEP, _MAX_BIAS - bias)
        bias, logits = bias + step, logits + step
        if (
            is_full_sweep
            and np.abs(weights - prev_weights).max(initial=abs(step)) < _TOLERANCE
        ):
            break
    return weights, bias
