"""Logistic regression on a bounded sample of sparse rows."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Convergence tolerance: stop when a step reduces the mean loss per row by no more than this.
_TOLERANCE = 1e-8
_LBFGS_HISTORY_SIZE = 10

# Approximates p * (1 - p) for a well-fitted row. Only affects the number of iterations.
_TYPICAL_CURVATURE = 0.002


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the product of this matrix and the dense matrix ``weights``."""
        products = (self.values * column.take(self.columns) for column in weights.T)
        # Use column-major order, since summing across a few columns is slow in row-major order.
        return np.array(
            [np.bincount(self.rows, x, self.shape[0]) for x in products], float
        ).T

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Return the submatrix for the given row indices, which must be distinct."""
        row_mapping = np.full(self.shape[0], -1)
        row_mapping[rows] = np.arange(len(rows))
        mask = row_mapping[self.rows] >= 0
        entries = row_mapping[self.rows[mask]], self.columns[mask], self.values[mask]
        return SparseRows(*entries, (len(rows), self.shape[1]))

    def transposed(self) -> "SparseRows":
        """Return the transpose of this matrix."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of class scores to log probabilities."""
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_logistic(
    features: SparseRows,
    labels: np.ndarray,
    n_classes: int,
    train_mask: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit L2-regularized weights (feature by class) and intercepts on the ``train_mask`` rows.

    Identical rows are deduplicated and weighted by their count. Intercepts get just enough
    regularization to stay finite when a class has no rows.
    """
    fingerprints = features.times(
        np.random.default_rng(0).random((features.shape[1], 2))
    )
    dedup_keys = np.column_stack([fingerprints, labels])[train_mask]
    _, first_indices, counts = np.unique(
        dedup_keys, axis=0, return_index=True, return_counts=True
    )
    unique_rows = np.flatnonzero(train_mask)[first_indices]
    n_rows = max(train_mask.sum(), 1)
    features, targets = (
        features.take(unique_rows),
        np.eye(n_classes)[:, labels[unique_rows]].T,
    )
    row_weights = counts[:, None] / n_rows
    features_t = features.transposed()
    penalties = (
        np.append(np.full(features.shape[1], penalty), penalty / 1000)[:, None] / n_rows
    )

    # Diagonal preconditioning: rescale the weights so the loss has similar curvature along each.
    second_moments = features_t._replace(values=features.values**2).times(row_weights)
    scales = 1 / np.sqrt(
        _TYPICAL_CURVATURE * np.vstack([second_moments, [1]]) + penalties
    )

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = params * scales
        log_p = log_softmax(features.times(coefs[:-1]) + coefs[-1])
        errors = (np.exp(log_p) - targets) * row_weights
        grad = (
            np.vstack([features_t.times(errors), errors.sum(axis=0)])
            + penalties * coefs
        )
        return (
            np.sum(penalties * coefs**2) / 2 - np.sum(log_p * targets * row_weights),
            grad * scales,
        )

    coefs = (
        _minimize_lbfgs(compute_loss_and_grad, np.zeros((len(penalties), n_classes)))
        * scales
    )
    return coefs[:-1], coefs[-1]


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
):
    """Minimize a strictly convex objective using L-BFGS with backtracking line search."""
    loss, grad = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step, alphas = -grad, []
        for param_diff, grad_diff in reversed(history):
            alphas.append(np.sum(param_diff * step) / np.sum(param_diff * grad_diff))
            step = step - alphas[-1] * grad_diff
        if history:
            step = (
                step
                * np.sum(history[-1][0] * history[-1][1])
                / np.sum(history[-1][1] ** 2)
            )
        for (param_diff, grad_diff), alpha in zip(history, reversed(alphas)):
            step = step + param_diff * (
                alpha - np.sum(grad_diff * step) / np.sum(param_diff * grad_diff)
            )
        while (trial := objective(params + step))[0] > loss + 1e-4 * np.sum(
            grad * step
        ):
            step = step / 2
        if loss - trial[0] <= _TOLERANCE:
            return params + step
        history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
