"""Cumulative-link (proportional odds) regression on a sparse matrix.

A single weight vector gives each example a score s, and ordered thresholds map scores to grades:
P(grade > k) = sigmoid(s - threshold[k]). See McCullagh, "Regression models for ordinal data".
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MIN_THRESHOLD_GAP = 1e-3
_RIDGE_PENALTY = 1e-3
_MAX_ITERATIONS = 400


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in COO format: non-zero ``values`` with their ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


def fit_cumulative_link(
    features: SparseMatrix, labels: np.ndarray, penalty: float | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and increasing thresholds by penalised maximum likelihood.

    ``labels`` are the examples' grades as consecutive integers from 0; at least two must occur.
    ``penalty`` is the L1 regularisation strength, either scalar or per feature. It drives most
    weights to exactly zero.
    """
    n_weights = features.shape[1]
    n_thresholds = int(labels.max())

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert ``[weights, first threshold, threshold gaps]`` to weights and thresholds."""
        return params[:n_weights], np.cumsum(params[n_weights:])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = features.times(weights)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper = edges[labels + 1] - scores
        lower = edges[labels] - scores
        # Avoid catastrophic cancellation: sigmoid(a) - sigmoid(b) = sigmoid(a) sigmoid(-b) (1 - exp(b - a)).
        gap_factor = -np.expm1(lower - upper)
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_upper = -sigmoid(-upper) - (1 - gap_factor) / gap_factor
        grad_lower = sigmoid(lower) + (1 - gap_factor) / gap_factor
        grad_edges = np.bincount(labels + 1, grad_upper) + np.bincount(
            labels, grad_lower, len(edges)
        )
        grad_weights = (
            penalty
            + _RIDGE_PENALTY * weights
            - features.transposed_times(grad_upper + grad_lower)
        )
        grad_gaps = np.cumsum(grad_edges[-2:0:-1])[::-1]
        loss += np.sum(penalty * weights + _RIDGE_PENALTY * weights**2 / 2)
        return loss, np.concatenate([grad_weights, grad_gaps])

    lower_bounds = np.concatenate(
        [np.zeros(n_weights), [-np.inf], np.full(n_thresholds - 1, _MIN_THRESHOLD_GAP)]
    )
    initial_params = np.concatenate([np.zeros(n_weights), np.ones(n_thresholds)])
    squared_norms = np.bincount(features.columns, features.values**2, n_weights)
    curvature = np.concatenate([squared_norms + 1, np.full(n_thresholds, len(labels))])
    return unpack_params(
        _minimize(loss_and_gradient, initial_params, lower_bounds, curvature)
    )


def _minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    lower_bounds: np.ndarray,
    curvature: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent with backtracking, subject to ``lower_bounds``."""
    prev_params, step_size = params, 1.0
    for iteration in range(_MAX_ITERATIONS):
        lookahead = np.maximum(
            params + (params - prev_params) * iteration / (iteration + 3), lower_bounds
        )
        loss, gradient = loss_and_gradient(lookahead)
        prev_params, step_size = params, step_size * 1.1
        while True:
            params = np.maximum(
                lookahead - step_size * gradient / curvature, lower_bounds
            )
            delta = params - lookahead
            loss_bound = loss + np.sum(
                gradient * delta + curvature * delta**2 / (2 * step_size)
            )
            if loss_and_gradient(params)[0] <= loss_bound + 1e-9 * abs(loss):
                break
            step_size /= 2
    return params
