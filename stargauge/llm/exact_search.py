"""Exact maximum inner product search using the three-phase uniform threshold (TPUT) algorithm.

As in Cao and Wang (2004), a score is a sum over lists, here one list per slice of the dimensions.

1. Each task takes the top entries of its lists and emits the best few with their full scores. The
   k-th best score overall is a safe cutoff, since k vectors are known to reach it.
2. The cutoffs are broadcast. Each list returns the entries that reach an equal share of the cutoff,
   and candidates whose upper bound is still below the cutoff are pruned.
3. Exact scores for the remaining candidates are computed locally in each partition.

Queries are broadcast in blocks of bounded size, and each block scans the materialized vectors
twice. Vectors are not replicated per block, and only about ``k`` hits per query are shuffled at the
end.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.kernels.score_lists import NO_CUTOFF, QueryBlock, Vectors
from stargauge.llm.vectors import filter_finite_vectors
from stargauge.operators.ordering import top_k_per_group
from stargauge.session import get_core_count, create_local_df, get_shuffle_partitions
from stargauge.sources.scratch import (
    materialize_with_metrics,
    release,
    new_scratch_path,
)

QUERY_BLOCK_BYTES = 32 << 20

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    scale: float = 64,
    n_lists: int = 2,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` top-scoring vectors per query.

    Both inputs have ``vec_id, embedding``. Each component ``x`` is quantized to
    ``floor(scale * x)``, so scores are exact integers. Ties go to the smaller id, and self-matches
    are excluded. The job fails if scores would overflow 62 bits. Increasing ``n_lists`` lowers the
    per-list threshold.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Zero and
    empty vectors are kept, and shorter vectors are zero-padded. Duplicate ids are deduplicated,
    keeping the greatest vector. Extra columns are ignored, and empty input produces empty output.
    """
    if min(k, n_lists) < 1:
        raise ValueError(f"k and n_lists must be positive, not {k} and {n_lists}")
    spark = vectors.sparkSession
    (queries, query_metrics), (vectors, vector_metrics) = (
        _quantize_vectors(df, scale) for df in (queries, vectors)
    )
    if not query_metrics["n"] or not vector_metrics["n"]:
        return create_local_df(spark, [], _RESULT_SCHEMA)
    n_dims = max(min(query_metrics["width"], vector_metrics["width"]), 1)
    # Each query needs 8 bytes per component and 24 bytes per hit.
    n_blocks = math.ceil(query_metrics["n"] * 8 * (n_dims + 3 * k) / block_bytes)
    output_path = new_scratch_path(spark, "hits")
    for block_id in range(n_blocks):
        batch = queries.where(
            F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block_id
        ).toArrow()
        if batch.num_rows:
            block = QueryBlock(
                Vectors.from_arrow(batch.sort_by("vec_id"), n_dims), k, n_lists
            )
            _search_block(block, vectors, vector_metrics["n"], output_path)
    release(queries, vectors)
    return spark.read.schema(_RESULT_SCHEMA).parquet(output_path)


def _search_block(
    block: QueryBlock, vectors: DataFrame, n_vectors: int, output_path: str
) -> None:
    """Run the three phases for one query block and append the results to ``output_path``."""
    sc = vectors.sparkSession.sparkContext
    block_bc = sc.broadcast(block)
    candidates = vectors.mapInArrow(
        lambda batches: block_bc.value.gather(batches, n_vectors), _HITS_SCHEMA
    )
    kth_hits = _rank_hits(candidates, block.k).where(F.col("rank") == block.k).toArrow()
    cutoffs = np.full(len(block.queries.ids), NO_CUTOFF)
    cutoffs[np.searchsorted(block.queries.ids, kth_hits["query_id"])] = kth_hits[
        "score"
    ]
    cutoffs_bc = sc.broadcast(cutoffs)
    hits = vectors.mapInArrow(
        lambda batches: block_bc.value.finish(batches, cutoffs_bc.value), _HITS_SCHEMA
    )
    _rank_hits(hits, block.k).write.mode("append").parquet(output_path)
    block_bc.destroy()
    cutoffs_bc.destroy()


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    top_hits = top_k_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _quantize_vectors(df: DataFrame, scale: float) -> tuple[DataFrame, dict]:
    """Materialize quantized ``vec_id, codes``; also return the row count and maximum ``width``."""
    # The data is small but CPU-intensive, so set the partition count to prevent AQE coalescing.
    n_partitions = max(
        get_core_count(df.sparkSession), get_shuffle_partitions(df.sparkSession)
    )
    repartitioned = df.select("vec_id", "embedding").repartition(n_partitions, "vec_id")
    codes = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * scale)
    )
    return materialize_with_metrics(
        filter_finite_vectors(repartitioned).select("vec_id", codes.alias("codes")),
        n=F.count("*"),
        width=F.max(F.size("codes")),
    )
