"""Running top-k search results for a batch of queries."""

import numpy as np


class TopKHits:
    """Tracks each query's ``k`` highest scores, sorted. Ties go to the smaller member id.

    Queries are indexed from 0. ``floors`` holds each query's score threshold, below which hits are
    discarded. Once a query has ``k`` hits, its threshold rises to the k-th score.
    """

    def __init__(self, k: int, min_scores: np.ndarray):
        self.k, self.floors = k, min_scores.copy()
        self.rows = self.members = np.zeros(0, np.int64)
        self.scores = min_scores[:0]

    def add(self, rows: np.ndarray, members: np.ndarray, scores: np.ndarray) -> None:
        """Merge new hits into the top k. They must not have been added before."""
        meets_threshold = scores >= self.floors[rows]
        rows = np.concatenate([self.rows, rows[meets_threshold]])
        members = np.concatenate([self.members, members[meets_threshold]])
        scores = np.concatenate([self.scores, scores[meets_threshold]])
        order = np.lexsort((members, -scores, rows))
        self.rows, self.members, self.scores = (
            rows[order],
            members[order],
            scores[order],
        )
        self.rows, self.members, self.scores = self.first(self.k)
        is_kth = self._places() == self.k - 1
        self.floors[self.rows[is_kth]] = self.scores[is_kth]

    def first(self, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows, members and scores of each query's top ``count`` hits."""
        mask = self._places() < count
        return self.rows[mask], self.members[mask], self.scores[mask]

    def _places(self) -> np.ndarray:
        return np.arange(len(self.rows)) - np.searchsorted(self.rows, self.rows)
