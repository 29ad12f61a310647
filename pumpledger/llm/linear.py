"""Sparse matrix operations and an optimiser for fitting models on bounded samples."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A coordinate-format (COO) matrix with ``height`` rows. Duplicate entries are summed."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float = 1.0

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, weights[self.columns] * self.values, self.height)

    def gradient(self, score_grads: np.ndarray, num_features: int) -> np.ndarray:
        """Return the loss gradient for the weights, given the gradient for each row's score."""
        return np.bincount(
            self.columns, score_grads[self.rows] * self.values, num_features
        )


def concat_features(
    feature_groups: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``(row indices, feature hashes)`` pairs into a single pair of arrays."""
    rows, hashes = zip(*feature_groups)
    return np.concatenate(rows), np.concatenate(hashes)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with linear learning rate decay, clipping parameters to the lower bound ``floor``."""
    params = initial_params
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad * grad - second_moment)
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        params = np.maximum(
            params - step_size * first_moment / (np.sqrt(second_moment) + 1e-9), floor
        )
    return params
