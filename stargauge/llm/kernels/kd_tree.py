"""Complete kd-trees over projected vectors, stored level by level in flat arrays.

A *point* is the Gaussian projection of a vector's direction, followed by the vector's norm.
"""

from collections import deque
from typing import NamedTuple

import numpy as np

# Tolerance for rounding error in squared distances between directions.
EPSILON = 1e-9


class Splits(NamedTuple):
    """Split axis and value of each internal node. Node ``i`` has children ``2i`` and ``2i + 1``."""

    axes: np.ndarray
    values: np.ndarray

    @classmethod
    def halving(
        cls, points: np.ndarray, n_leaves: int
    ) -> tuple["Splits", list[np.ndarray]]:
        """Split the points repeatedly at the median of their highest-variance axis.

        Return the splits and the point indices of each leaf. ``n_leaves`` must be a power of two.
        """
        splits = cls(np.zeros(n_leaves, np.int64), np.zeros(n_leaves))
        queue = deque([np.arange(len(points))])
        for node in range(1, n_leaves):
            indices = queue.popleft()
            axis = points[indices, :-1].var(axis=0).argmax()
            lower, upper = np.array_split(
                indices[points[indices, axis].argsort(kind="stable")], 2
            )
            splits.axes[node] = axis
            splits.values[node] = points[[lower[-1], upper[0]], axis].mean()
            queue += lower, upper
        return splits, list(queue)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        nodes = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.values[nodes])
        return nodes - len(self.axes)


class BoundingBoxes:
    """The minimum and maximum coordinates of each node, built bottom-up from the leaves.

    An empty leaf has NaN bounds and is never visited.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.n_leaves = len(low)
        self.levels = [(low, high)]
        while len(low) > 1:
            low = np.fmin(low[::2], low[1::2])
            high = np.fmax(high[::2], high[1::2])
            self.levels.insert(0, (low, high))

    def reached(
        self, points: np.ndarray, min_scores: np.ndarray, chi2_bound: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the leaves within each query's search radius, nearest first.

        Return the query indices, leaf indices and squared distances to the bounding boxes.
        """
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        for depth, (low, high) in enumerate(self.levels):
            if depth:
                rows = rows.repeat(2)
                nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            coords = points[rows, :-1]
            sq_distances = np.square(
                coords - coords.clip(low[nodes, :-1], high[nodes, :-1])
            ).sum(axis=1)
            in_radius = sq_distances <= self.radii(
                min_scores[rows] / points[rows, -1], nodes, chi2_bound, depth
            )
            rows = rows[in_radius]
            nodes = nodes[in_radius]
            sq_distances = sq_distances[in_radius]
        order = np.lexsort((sq_distances, rows))
        return rows[order], nodes[order], sq_distances[order]

    def radii(
        self,
        thresholds: np.ndarray,
        nodes: np.ndarray,
        chi2_bound: float,
        depth: int = -1,
    ):
        """Return the maximum :func:`squared_radius` over each node's vectors (default: leaves)."""
        low, high = self.levels[depth]
        return squared_radius(
            thresholds,
            np.where(thresholds > 0, high[nodes, -1], low[nodes, -1]),
            chi2_bound,
        )


def squared_radius(
    thresholds: np.ndarray, norms: np.ndarray, chi2_bound: float
) -> np.ndarray:
    """Return the squared search radius in projected space for a unit query's score threshold.

    The vector's norm determines the maximum distance between the two directions. A squared
    projected distance is the true one times a chi-square variable, which rarely exceeds
    ``chi2_bound``.
    """
    return chi2_bound * (2 - 2 * thresholds / norms + EPSILON)
