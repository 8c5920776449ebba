"""Task-level kernels for three-phase uniform threshold (TPUT) search over a vector partition."""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stargauge.llm.kernels.hits import TopKHits

# Sentinel below every possible score, which disables the cutoff.
NO_CUTOFF = -(2**62)
# Maximum rows and vector components per shard, and queries scored against it per batch.
SHARD_ROWS = 4096
SHARD_COMPONENTS = 1 << 21
QUERIES_PER_BATCH = 256
# Each task returns this multiple of the hits expected from its share of the vectors.
OVERSAMPLING = 4


class Vectors(NamedTuple):
    """Integer vectors stored as the rows of a matrix, with their ids."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.RecordBatch | pa.Table, width: int) -> "Vectors":
        """Build from ``vec_id, codes`` rows, truncating or zero-padding the codes to ``width``."""
        codes = pc.list_slice(rows["codes"], 0, width)
        matrix = np.zeros((len(rows), width), np.int64)
        has_value = np.arange(width) < pc.list_value_length(codes).to_numpy()[:, None]
        matrix[has_value] = pc.list_flatten(codes).to_numpy()
        return cls(rows["vec_id"].to_numpy(), matrix)


class Entries(NamedTuple):
    """Candidate (query, vector) pairs with the partial scores ``reported`` by each list."""

    rows: np.ndarray
    columns: np.ndarray
    partials: np.ndarray
    reported: np.ndarray

    def where(self, mask: np.ndarray) -> "Entries":
        """Filter the pairs using a boolean mask."""
        return Entries(*(field[mask] for field in self))


class ScoreLists:
    """Partial scores of a query batch against one shard, with one list per slice of dimensions."""

    def __init__(self, queries: Vectors, shard: Vectors, n_lists: int):
        self.queries, self.shard = queries, shard
        dtype = _select_exact_dtype(queries, shard)
        splits = (
            np.array_split(side.matrix.astype(dtype), n_lists, axis=1)
            for side in (queries, shard)
        )
        self.slices = list(zip(*splits, strict=True))

    def heads(self, depth: int) -> Entries:
        """Phase one: return the top ``depth`` entries of every list."""
        shard_size = len(self.shard.ids)
        n_skipped = max(shard_size - depth, 0)

        def select_top(scores: np.ndarray) -> np.ndarray:
            columns = np.argpartition(scores, n_skipped, axis=1)[:, n_skipped:]
            return (columns + shard_size * np.arange(len(scores))[:, None]).ravel()

        return self._entries(select_top)

    def collect(self, cutoffs: np.ndarray) -> Entries:
        """Phase two: return the pairs whose total score could reach their query's cutoff.

        Such a pair must reach the uniform threshold, ``cutoff / n_lists``, in at least one list.
        Unreported partial scores are below that threshold, which gives an upper bound on the total.
        """
        thresholds = -(-cutoffs // len(self.slices))[:, None]
        entries = self._entries(
            lambda scores: np.flatnonzero(scores >= thresholds.astype(scores.dtype))
        )
        bounds = np.where(
            entries.reported, entries.partials, thresholds[entries.rows] - 1
        )
        return entries.where(bounds.sum(axis=1) >= cutoffs[entries.rows])

    def resolve(self, entries: Entries) -> np.ndarray:
        """Phase three: compute the unreported partial scores and return each pair's total score."""
        scores = entries.partials.sum(axis=1)
        for (query_slice, shard_slice), reported in zip(
            self.slices, entries.reported.T, strict=True
        ):
            missing = np.flatnonzero(~reported)
            n_chunks = len(missing) * query_slice.shape[1] // SHARD_COMPONENTS + 1
            for chunk in np.array_split(missing, n_chunks):
                operands = (
                    query_slice[entries.rows[chunk]],
                    shard_slice[entries.columns[chunk]],
                )
                scores[chunk] += np.einsum("ij,ij->i", *operands).astype(np.int64)
        return scores

    def _entries(self, selector: Callable[[np.ndarray], np.ndarray]) -> Entries:
        """Gather each list's entries at the flat indices from ``selector``. Drop self-matches."""
        indices, values = [], []
        for query_slice, shard_slice in self.slices:
            scores = query_slice @ shard_slice.T
            indices.append(selector(scores))
            values.append(scores.ravel()[indices[-1]])
        pairs, pair_idx = np.unique(np.concatenate(indices), return_inverse=True)
        coords = pair_idx, np.repeat(np.arange(len(indices)), list(map(len, indices)))
        partials = np.zeros((len(pairs), len(indices)), np.int64)
        reported = np.zeros(partials.shape, bool)
        partials[coords], reported[coords] = np.concatenate(values), True
        entries = Entries(*np.divmod(pairs, len(self.shard.ids)), partials, reported)
        return entries.where(
            self.queries.ids[entries.rows] != self.shard.ids[entries.columns]
        )


class QueryBlock(NamedTuple):
    """A block of queries that are broadcast together, with their search parameters."""

    queries: Vectors
    k: int
    n_lists: int

    def gather(
        self, batches: Iterable[pa.RecordBatch], n_vectors: int
    ) -> Iterator[pa.RecordBatch]:
        """Return this partition's best phase-one candidates with their total scores."""
        cutoffs = np.full(len(self.queries.ids), NO_CUTOFF)
        results, n_scanned = self._scan(
            batches, cutoffs, lambda lists, _: lists.heads(self.k + 1)
        )
        return self._report(
            results, math.ceil(OVERSAMPLING * self.k * n_scanned / n_vectors)
        )

    def finish(
        self, batches: Iterable[pa.RecordBatch], cutoffs: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Return each query's top ``k`` hits in this partition that reach its cutoff."""
        results, _ = self._scan(batches, cutoffs, ScoreLists.collect)
        return self._report(results, self.k)

    def _scan(
        self, batches: Iterable[pa.RecordBatch], cutoffs: np.ndarray, selector: Callable
    ) -> tuple[list[tuple[Vectors, TopKHits]], int]:
        chunks = (
            slice(i, i + QUERIES_PER_BATCH)
            for i in range(0, len(cutoffs), QUERIES_PER_BATCH)
        )
        results = [
            (
                Vectors(*(field[chunk] for field in self.queries)),
                TopKHits(self.k, cutoffs[chunk]),
            )
            for chunk in chunks
        ]
        n_scanned = 0
        for shard in _iter_shards(batches, self.queries.matrix.shape[1]):
            n_scanned += len(shard.ids)
            for queries, top_k in results:
                lists = ScoreLists(queries, shard, self.n_lists)
                entries = selector(lists, top_k.floors)
                top_k.add(
                    entries.rows, shard.ids[entries.columns], lists.resolve(entries)
                )
        return results, n_scanned

    @staticmethod
    def _report(
        results: list[tuple[Vectors, TopKHits]], count: int
    ) -> Iterator[pa.RecordBatch]:
        for queries, top_k in results:
            rows, ids, scores = top_k.first(count)
            yield pa.record_batch(
                [queries.ids[rows], ids, scores], ["query_id", "vec_id", "score"]
            )


def _iter_shards(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[Vectors]:
    shard_size = min(SHARD_ROWS, max(SHARD_COMPONENTS // width, 1))
    for batch in batches:
        for start in range(0, len(batch), shard_size):
            yield Vectors.from_arrow(batch.slice(start, shard_size), width)


def _select_exact_dtype(queries: Vectors, shard: Vectors) -> type:
    """Return the fastest dtype in which every query-shard dot product is exact."""
    abs_queries, abs_shard = (
        np.abs(side.matrix.astype(np.float64)) for side in (queries, shard)
    )
    bound = abs_queries.sum(axis=1).max() * abs_shard.max()
    if bound < 2**52:
        return np.float32 if bound < 2**23 else np.float64
    if np.any(
        (abs_queries @ abs_shard.T >= -NO_CUTOFF / 2)
        & (queries.ids[:, None] != shard.ids)
    ):
        raise OverflowError(
            "these vectors are too long for 64-bit scores; choose a smaller scale"
        )
    return np.int64
