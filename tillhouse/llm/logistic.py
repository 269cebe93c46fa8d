"""Logistic regression on a bounded sample with sparse features."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_NEWTON_STEPS, _SOLVER_STEPS = 12, 12


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, dense: np.ndarray) -> "Sparse":
        rows, columns = np.nonzero(dense)
        return cls(dense.shape, rows, columns, dense[rows, columns])

    def with_ones(
        self, num_new_columns: int, rows: np.ndarray, columns: np.ndarray
    ) -> "Sparse":
        """Return a copy with indicator columns appended, set to one at the given coordinates."""
        num_rows, column_offset = self.shape
        return Sparse(
            (num_rows, column_offset + num_new_columns),
            np.append(self.rows, rows),
            np.append(self.columns, column_offset + columns.astype(np.intp)),
            np.append(self.values, np.ones(len(rows))),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's weighted sum. ``weights`` has an extra final entry, the intercept."""
        terms = weights[self.columns] * self.values
        return np.bincount(self.rows, terms, self.shape[0]) + weights[-1]

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        terms = row_weights[self.rows] * self.values
        return np.append(
            np.bincount(self.columns, terms, self.shape[1]), row_weights.sum()
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit(
    features: Sparse,
    labels: np.ndarray,
    penalty: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights that minimize log loss plus an L2 ``penalty`` centred on the prior."""
    prior = np.zeros(features.shape[1] + 1) if prior is None else prior
    squared_features = features._replace(values=features.values**2)

    def loss(weights: np.ndarray, logits: np.ndarray) -> float:
        log_loss = np.logaddexp(0, logits).sum() - logits @ labels
        return log_loss + penalty / 2 * ((weights - prior) ** 2).sum()

    weights, logits = prior.astype(np.float64), features.times(prior)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(logits)
        curvature = probs * (1 - probs)
        neg_gradient = features.transposed_times(labels - probs) - penalty * (
            weights - prior
        )
        step = _solve_conjugate_gradient(
            lambda v, c=curvature: features.transposed_times(c * features.times(v))
            + penalty * v,
            neg_gradient,
            squared_features.transposed_times(curvature) + penalty,
        )
        logit_step = features.times(step)
        prev_loss = loss(weights, logits)
        while loss(weights + step, logits + logit_step) > prev_loss:
            step, logit_step = step / 2, logit_step / 2
        weights, logits = weights + step, logits + logit_step
        if prev_loss - loss(weights, logits) <= 0.01 * prev_loss:
            break
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system by preconditioned conjugate gradients."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / diagonal
    error = residual @ direction
    tolerance = error / 100
    for _ in range(_SOLVER_STEPS):
        if error <= tolerance:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    return solution
