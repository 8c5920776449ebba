"""Training utilities shared by the small models: sigmoid, minibatch sampling and optimisers."""

from collections.abc import Iterator

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def balanced_batches(
    labels: np.ndarray, size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield class-balanced batches of row indices, or nothing if label 0 or 1 is missing."""
    rows_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    for _ in range(steps if all(map(len, rows_by_class)) else 0):
        yield np.concatenate([rng.choice(rows, size // 2) for rows in rows_by_class])


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015) for the dense weights of a model."""

    def __init__(self, weights: Weights, lr: float):
        self._weights = weights
        self._rate = lr
        self._steps = 0
        self._moments = {}

    def step(self, gradients: Weights) -> None:
        """Update the weights named in ``gradients`` in place."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            mean, mean_sq = self._moments.get(name, (0.0, 0.0))
            mean = 0.9 * mean + 0.1 * gradient
            mean_sq = 0.999 * mean_sq + 0.001 * gradient**2
            self._moments[name] = mean, mean_sq
            self._weights[name] -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)


def sparse_sgd_step(
    table: np.ndarray, rows: np.ndarray, gradients: np.ndarray, lr: float
) -> None:
    """Apply an in-place SGD update to the given rows of an embedding table.

    Unlike adaptive optimisers, SGD barely changes rare rows, so they cannot memorise documents.
    """
    for column, gradient in zip(table.T, gradients.T, strict=True):
        np.subtract.at(column, rows, (lr * gradient).astype(table.dtype))
