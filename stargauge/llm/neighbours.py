"""Approximate maximum inner product search using stable random projections (Sun et al., 2014).

A single Gaussian projection maps all vectors to a low-dimensional space indexed by one kd-tree. The
top levels partition the vectors into cells, and each cell's subtree is built once, within a task.
A query first searches its own cell. It is then routed, nearest first, only to cells whose bounding
box lies within the search radius given by a chi-square test. Each vector is therefore shuffled a
fixed number of times, regardless of the number of queries.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm import chi_square
from stargauge.llm.kernels.kd_tree import BoundingBoxes, Splits
from stargauge.llm.kernels.projected_search import (
    ProjectedSearch,
    as_matrix,
    index_shard,
)
from stargauge.llm.vectors import filter_finite_vectors
from stargauge.operators.joins import lookup
from stargauge.operators.ordering import top_k_per_group
from stargauge.session import get_shuffle_partitions
from stargauge.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    eager_shuffle_cleanup,
)

SAMPLES_PER_CELL = 32
# Number of neighbouring cells a query near a cell boundary probes before widening the search.
NEAR_CELLS = 4

_CELL_KEYS = ["length", "cell"]
_HITS_SCHEMA = "query_id bigint, ids array<bigint>, score double"


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    dimensions: int = 12,
    confidence: float = 0.98,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
    sample_rows: int = 500_000,
    seed: int = 0,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id, rank, vec_id, score``.

    Both inputs have columns ``vec_id, embedding``. The score is the exact inner product in double
    precision, with ties broken by the smaller id. Every vector is indexed, and each true neighbour
    is found with probability at least ``confidence``. A query never matches its own id.

    The top levels of the tree are fitted on at most ``sample_rows`` points, targeting
    ``shard_rows`` rows per cell. Oversized cells are split into multiple shards. A cell that gets
    more than ``block_rows`` queries and more than twice the average is spread across several tasks.

    Rows are dropped if the id or vector is null, or if the vector is zero or has a null or
    non-finite component. Only vectors of equal length are compared. Duplicate ids are deduplicated
    by keeping the greatest vector. Other columns are ignored, and empty input returns no rows.
    """
    # Fetch one extra neighbour, since the results may include the query itself.
    search = ProjectedSearch(
        k + 1, dimensions, chi_square.quantile(confidence, dimensions), seed
    )
    with eager_shuffle_cleanup(vectors.sparkSession):
        index = _Index.build(vectors, search, shard_rows, sample_rows)
        active_queries = _with_projections(
            _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id"),
            search,
        )
        initial_cells = F.array(_locate_cell(index.splits))
        initial_state = {
            "cells": initial_cells,
            "seen": initial_cells,
            "floor": F.lit(-math.inf),
        }
        active_queries = materialize(active_queries.withColumns(initial_state))
        hits = index.visit(active_queries, block_rows)
        for max_cells in (NEAR_CELLS, index.boxes.n_leaves):
            routed = materialize(index.route(active_queries, hits, max_cells))
            release(active_queries)
            if (active_queries := routed).where(F.size("cells") > 0).isEmpty():
                break
            hits = hits.union(index.visit(active_queries, block_rows))
        release(index.rows, index.cells, active_queries)
    hits = hits.withColumn("vec_id", F.explode("ids")).where("vec_id != query_id")
    top_hits = top_k_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True, eq=False)
class _Index:
    """A distributed kd-tree: materialized ``rows``, shard counts per cell, and the top levels."""

    search: ProjectedSearch
    rows: DataFrame
    cells: DataFrame
    splits: Splits
    boxes: BoundingBoxes

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        search: ProjectedSearch,
        shard_rows: int,
        sample_rows: int,
    ) -> "_Index":
        """Index each distinct vector once. Duplicates tie, so only the smallest ids are kept."""
        distinct_vectors, metrics = materialize_with_metrics(
            top_k_per_group(
                _filter_valid_vectors(vectors), ["embedding"], ["vec_id"], search.k
            )
            .groupBy("embedding")
            .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
            .transform(_with_projections, search),
            n=F.count("*"),
        )
        splits = _fit_top_splits(
            distinct_vectors, metrics["n"], shard_rows, sample_rows
        )
        with_cells = distinct_vectors.withColumn("cell", _locate_cell(splits))
        n_shards = F.ceil(F.count("*") / (2 * shard_rows)).alias("pieces")
        cells = materialize(with_cells.groupBy(*_CELL_KEYS).agg(n_shards))
        sharded = lookup(with_cells, cells, _CELL_KEYS, "inner")
        sharded = sharded.withColumn("piece", F.pmod(F.xxhash64("ids"), "pieces")).drop(
            "pieces"
        )
        schema = sharded.withColumn("leaf", F.col("piece")).schema
        rows = materialize(
            sharded.groupBy(*_CELL_KEYS, "piece").applyInArrow(index_shard, schema)
        )
        release(distinct_vectors)
        return cls(
            search,
            rows,
            cells,
            splits,
            _compute_bounding_boxes(rows, len(splits.axes), search.dimensions),
        )

    def route(self, queries: DataFrame, hits: DataFrame, max_cells: int) -> DataFrame:
        """Return active queries with an updated score ``floor`` and nearest unvisited ``cells``."""
        search, boxes = self.search, self.boxes

        @F.arrow_udf("array<bigint>")
        def find_candidate_cells(points: pa.Array, min_scores: pa.Array) -> pa.Array:
            return search.route(boxes, points, min_scores)

        ranked = top_k_per_group(hits, ["query_id"], [F.desc("score")], search.k)
        min_scores = ranked.where(F.col("rank") == search.k).select("query_id", "score")
        unvisited_cells = F.array_except(find_candidate_cells("point", "floor"), "seen")
        return (
            queries.where(F.size("cells") > 0)
            .join(min_scores, "query_id", "left")
            .withColumn("floor", F.coalesce("score", F.lit(-math.inf)))
            .withColumn("cells", F.slice(unvisited_cells, 1, max_cells))
            .withColumn("seen", F.concat("seen", "cells"))
            .drop("score")
        )

    def visit(self, queries: DataFrame, block_rows: int) -> DataFrame:
        """Probe each query's ``cells`` and materialize the hits that score at least its ``floor``.

        A shard is replicated only above twice the average load, which caps the overhead at 50%.
        """
        probes = queries.withColumn("cell", F.explode("cells")).drop("cells", "seen")
        cell_loads, metrics = materialize_with_metrics(
            probes.groupBy(*_CELL_KEYS).count().join(self.cells, _CELL_KEYS),
            mean=F.avg("count"),
        )
        n_blocks = F.ceil(F.col("count") / max(block_rows, 2 * (metrics["mean"] or 0)))
        tile = F.xxhash64(*_CELL_KEYS, "piece", "block").alias("tile")
        shards = (
            lookup(self.rows, cell_loads, _CELL_KEYS, "inner")
            .withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
            .select(tile, "embedding", "point", "leaf", "ids")
        )
        salted_probes = (
            lookup(probes, cell_loads, _CELL_KEYS, "inner")
            .withColumn("block", F.pmod(F.xxhash64("query_id"), n_blocks))
            .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
            .select(tile, "embedding", "point", "query_id", "floor")
        )
        return materialize(
            shards.unionByName(salted_probes, allowMissingColumns=True)
            .repartition(get_shuffle_partitions(probes.sparkSession), "tile")
            .sortWithinPartitions("tile", F.asc_nulls_last("leaf"), "query_id")
            .mapInArrow(self.search.answer, _HITS_SCHEMA)
        )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    return filter_finite_vectors(
        rows.where(F.exists("embedding", lambda component: component != 0))
    )


def _with_projections(rows: DataFrame, search: ProjectedSearch) -> DataFrame:
    point = F.arrow_udf(search.project, "array<double>")("embedding")
    return rows.withColumns({"length": F.size("embedding"), "point": point})


def _locate_cell(splits: Splits) -> Column:
    def locate(points: pa.Array) -> pa.Array:
        return pa.array(splits.locate(as_matrix(points)))

    return F.arrow_udf(locate, "bigint")("point")


def _fit_top_splits(
    points: DataFrame, n_points: int, shard_rows: int, sample_rows: int
) -> Splits:
    """Fit the top levels of the tree on a deterministic sample that depends only on the ids."""
    target_cells = min(n_points / shard_rows, sample_rows / SAMPLES_PER_CELL)
    n_cells = 2 ** math.ceil(math.log2(max(target_cells, 1)))
    sample_size = min(n_cells * SAMPLES_PER_CELL, sample_rows)
    id_hash = F.xxhash64("ids")
    downsampled = points.where(id_hash % max(n_points // (2 * sample_size), 1) == 0)
    sample = (
        downsampled.orderBy(id_hash)
        .limit(sample_size)
        .select("point")
        .toArrow()["point"]
    )
    if not len(sample):
        return Splits(np.zeros(1, np.int64), np.zeros(1))
    return Splits.halving(
        as_matrix(sample), min(n_cells, 2 ** (len(sample).bit_length() - 1))
    )[0]


def _compute_bounding_boxes(
    rows: DataFrame, n_cells: int, dimensions: int
) -> BoundingBoxes:
    """Compute top-level bounding boxes over all points. The sample size bounds the cell count."""
    coordinates = [F.col("point")[axis] for axis in range(dimensions + 1)]
    corners = (F.array(*map(agg_func, coordinates)) for agg_func in (F.min, F.max))
    low, high = np.full((2, n_cells, len(coordinates)), np.nan)
    for cell, *bounds in rows.groupBy("cell").agg(*corners).collect():
        low[cell], high[cell] = bounds
    return BoundingBoxes(low, high)
