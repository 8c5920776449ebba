"""Task-level kernels for projected search: vector projection, shard indexing and shard search."""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stargauge.llm.kernels.hits import TopKHits
from stargauge.llm.kernels.kd_tree import BoundingBoxes, Splits, squared_radius
from stargauge.llm.kernels.ragged import Ragged, to_list_array, lengths_to_offsets

LEAF_SIZE = 128
# Number of (query, leaf) pairs to evaluate per batch.
PAIRS_AT_ONCE = 1 << 17


class Shard:
    """Vectors and their projected points, sorted by leaf. The smaller id in ``names`` wins ties."""

    def __init__(
        self,
        names: np.ndarray,
        vectors: np.ndarray,
        points: np.ndarray,
        leaves: np.ndarray,
    ):
        self.names = names
        self.vectors = vectors
        self.points = points
        by_leaf = Ragged(points, lengths_to_offsets(np.bincount(leaves)))
        self.offsets = by_leaf.offsets
        self.boxes = BoundingBoxes(
            by_leaf.reduce(np.minimum), by_leaf.reduce(np.maximum)
        )
        self.n_products = 0

    def search(
        self, queries: np.ndarray, points: np.ndarray, top_k: TopKHits, limit: float
    ) -> None:
        """Score each query's projected neighbours, nearest leaf first, and update ``top_k``.

        Leaves are visited in rounds of 1, 3, 12 and so on. Each round raises the query's score
        threshold, which shrinks its search radius. A query stops when no remaining leaf is in range.
        """
        rows, leaves, distances = self.boxes.reached(points, top_k.floors, limit)
        rounds = np.ceil(
            np.log2(np.arange(len(rows)) - np.searchsorted(rows, rows) + 1) / 2
        )
        for round_idx in np.unique(rounds):
            radii = self.boxes.radii(
                top_k.floors[rows] / points[rows, -1], leaves, limit
            )
            active = np.flatnonzero((rounds == round_idx) & (distances <= radii))
            hits = [
                self._verify(
                    leaf,
                    rows[active[leaves[active] == leaf]],
                    queries,
                    points,
                    top_k,
                    limit,
                )
                for leaf in np.unique(leaves[active])
            ]
            if hits:
                top_k.add(*map(np.concatenate, zip(*hits, strict=True)))

    def _verify(
        self,
        leaf: int,
        rows: np.ndarray,
        queries,
        points,
        top_k: TopKHits,
        limit: float,
    ):
        """Score a leaf in one matrix product against the queries with any of its points in range."""
        members = slice(*self.offsets[leaf : leaf + 2])
        query_points = points[rows, :-1]
        leaf_points = self.points[members, :-1]
        sq_dists = np.square(query_points).sum(axis=1)[:, None] + np.square(
            leaf_points
        ).sum(axis=1)
        sq_dists -= 2 * query_points @ leaf_points.T
        thresholds = (top_k.floors[rows] / points[rows, -1])[:, None]
        rows = rows[
            (
                sq_dists <= squared_radius(thresholds, self.points[members, -1], limit)
            ).any(axis=1)
        ]
        scores = queries[rows] @ self.vectors[members].T
        self.n_products += scores.size
        row, column = np.nonzero(scores >= top_k.floors[rows, None])
        return rows[row], self.names[members][column], scores[row, column]


class ProjectedSearch(NamedTuple):
    """Top-``k`` search in a random projection to ``dimensions``, with a chi-square ``limit``."""

    k: int
    dimensions: int
    limit: float
    seed: int

    def project(self, embeddings: pa.Array) -> pa.Array:
        """Project each normalised vector and append its norm. Equal lengths share a projection."""
        lengths = pc.list_value_length(embeddings).to_numpy()
        points = np.empty((len(lengths), self.dimensions + 1))
        for length in np.unique(lengths):
            vectors = as_matrix(embeddings.filter(lengths == length))
            norms = np.hypot.reduce(vectors, axis=1, keepdims=True, initial=0.0)
            projection = np.random.default_rng(self.seed).normal(
                size=(length, self.dimensions)
            )
            points[lengths == length] = np.hstack([vectors / norms @ projection, norms])
        return to_list_array(
            np.arange(len(points) + 1) * points.shape[1], pa.array(points.ravel())
        )

    def route(
        self, boxes: BoundingBoxes, points: pa.Array, min_scores: pa.Array
    ) -> pa.Array:
        """Return the cells whose bounding box is within each query's radius, nearest first."""
        cell_lists = []
        for chunk in _split_queries(
            pa.record_batch([points, min_scores], ["point", "floor"]), boxes
        ):
            query_args = as_matrix(chunk["point"]), chunk["floor"].to_numpy()
            rows, cells, _ = boxes.reached(*query_args, self.limit)
            cell_lists.append(
                to_list_array(
                    np.searchsorted(rows, np.arange(len(chunk) + 1)), pa.array(cells)
                )
            )
        return pa.concat_arrays(cell_lists)

    def answer(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``query_id, ids, score`` from tiles that each hold a shard followed by any queries.

        Only the shard is held in memory; the queries are streamed.
        """
        for _, tile_batches in groupby(
            _split_by_tile(batches), lambda batch: batch["tile"][0].as_py()
        ):
            groups = groupby(tile_batches, lambda batch: batch["leaf"][0].is_valid)
            has_shard, first_group = next(groups)
            if not has_shard:
                continue
            shard_table = pa.Table.from_batches(list(first_group))
            ids = shard_table["ids"].combine_chunks()
            first_ids = pc.list_element(ids, 0)
            matrices = (as_matrix(shard_table[name]) for name in ("embedding", "point"))
            shard = Shard(
                first_ids.to_numpy(), *matrices, shard_table["leaf"].to_numpy()
            )
            query_batches = (batch for _, group in groups for batch in group)
            for chunk in (
                chunk
                for batch in query_batches
                for chunk in _split_queries(batch, shard.boxes)
            ):
                top_k = TopKHits(self.k, chunk["floor"].to_numpy())
                query_args = as_matrix(chunk["embedding"]), as_matrix(chunk["point"])
                shard.search(*query_args, top_k, self.limit)
                hit_ids = ids.take(pc.index_in(top_k.members, first_ids))
                hits = [chunk["query_id"].take(top_k.rows), hit_ids, top_k.scores]
                yield pa.record_batch(hits, ["query_id", "ids", "score"])


def index_shard(rows: pa.Table) -> pa.Table:
    """Sort a shard's rows in kd-tree order and add a ``leaf`` index column."""
    rows = rows.take(pc.sort_indices(pc.list_element(rows["ids"], 0)))
    n_leaves = 2 ** math.ceil(math.log2(max(len(rows) / LEAF_SIZE, 1)))
    _, leaves = Splits.halving(as_matrix(rows["point"]), n_leaves)
    leaf_ids = np.arange(n_leaves).repeat(list(map(len, leaves)))
    return rows.take(np.concatenate(leaves)).append_column("leaf", pa.array(leaf_ids))


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(len(lists), -1)


def _split_queries(
    queries: pa.RecordBatch, boxes: BoundingBoxes
) -> Iterator[pa.RecordBatch]:
    size = max(PAIRS_AT_ONCE // max(boxes.n_leaves, LEAF_SIZE), 1)
    return (queries.slice(start, size) for start in range(0, len(queries), size))


def _split_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at tile boundaries and between shard rows and query rows."""
    for batch in filter(len, batches):
        tiles = batch["tile"].to_numpy()
        is_query = batch["leaf"].is_null().to_numpy(zero_copy_only=False)
        boundaries = np.flatnonzero((tiles[1:] != tiles[:-1]) | np.diff(is_query)) + 1
        yield from (
            batch[start:stop] for start, stop in pairwise([0, *boundaries, len(batch)])
        )
