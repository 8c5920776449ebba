"""Compute a 128-bit digest of every conversation prefix, in shards of bounded size.

A prefix digest is the XOR of the hashes of its (turn, depth) pairs (Zobrist, 1970). A conversation
of any length can therefore be split into segments that are hashed independently, then combined with
the digest of the preceding segments.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.llm.text import WORD, count_matches, sanitized_text
from stargauge.llm.text_joins import lookup_for_texts
from stargauge.operators.joins import lookup
from stargauge.operators.ordering import sum_preceding_rows
from stargauge.session import get_core_count
from stargauge.sources.scratch import materialize, materialize_with_metrics, release

# A segment is the part of a conversation that falls within one shard.
SEGMENT_KEYS = ["conv_id", "shard"]

_SORT_COLUMNS = ["is_turn", "turn", "tie"]
_DIGEST_HALVES = ("high", "low")


def build_conversation_prefixes(
    turns: DataFrame, conversations: DataFrame, rows_per_shard: int
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized tables: all prefixes, and the segments of multi-shard conversations.

    Prefixes have ``conv_id, shard, depth, node, parent, n_tokens, is_last``, starting with the
    empty prefix at depth 0. Shards are range partitions on ``conv_id`` and depth, with about
    ``rows_per_shard`` rows each. Conversations are split only at shard boundaries, so the second
    table is small.
    """
    steps, metrics = materialize_with_metrics(
        _steps(turns, conversations), n=F.count("*")
    )
    n_shards = max(
        math.ceil(metrics["n"] / rows_per_shard), get_core_count(turns.sparkSession)
    )
    partitioned = steps.repartitionByRange(n_shards, "conv_id", *_SORT_COLUMNS)
    sharded = materialize(partitioned.withColumn("shard", F.spark_partition_id()))
    split_segments = materialize(
        sharded.groupBy(*SEGMENT_KEYS)
        .count()
        .withColumn("start", sum_preceding_rows(F.col("count"), ["conv_id"], ["shard"]))
        .withColumn("length", F.sum("count").over(Window.partitionBy("conv_id")))
        .where(F.col("count") < F.col("length"))
    )
    local_digests = materialize(
        _with_segment_digests(lookup(sharded, split_segments, SEGMENT_KEYS))
    )
    prior_shards = Window.partitionBy("conv_id").orderBy("shard")
    prior_shards = prior_shards.rowsBetween(Window.unboundedPreceding, -1)
    prior_digests = materialize(
        local_digests.where("is_cut")
        .groupBy(*SEGMENT_KEYS)
        .agg(
            *(
                F.bit_xor(F.bit_xor(half)).over(prior_shards).alias(f"carried_{half}")
                for half in _DIGEST_HALVES
            )
        )
    )
    node = [
        F.expr(f"running_{half} ^ coalesce(carried_{half}, 0)")
        for half in _DIGEST_HALVES
    ]
    parent = [
        col.bitwiseXOR(F.col(half))
        for col, half in zip(node, _DIGEST_HALVES, strict=True)
    ]
    prefixes = materialize(
        lookup(local_digests, prior_digests, SEGMENT_KEYS)
        .withColumns({"node": _as_bytes(node), "parent": _as_bytes(parent)})
        .select(*SEGMENT_KEYS, "depth", "node", "parent", "n_tokens", "is_last")
    )
    release(steps, sharded, local_digests, prior_digests)
    return prefixes, split_segments.select(*SEGMENT_KEYS)


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return one narrow row per turn, plus a root row for each conversation's empty prefix.

    Role and text are kept only as a tiebreaker (``tie``) for turns that share a turn number.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = sanitized_text()
    turn_key = F.xxhash64("conv_id", "turn").alias("at")
    keyed = turns.select("conv_id", "turn", "role", "text", turn_key)
    duplicate_keys = materialize(keyed.groupBy("at").count().where(F.col("count") > 1))
    turn_rows = lookup_for_texts(keyed, duplicate_keys, "at").select(
        "conv_id",
        F.lit(True).alias("is_turn"),
        "turn",
        F.when(F.isnotnull("count"), F.array(role, text)).alias("tie"),
        F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)).alias(
            "digest"
        ),
        count_matches(text, WORD).alias("n_tokens"),
    )
    ids = materialize(
        conversations.select("conv_id").union(turns.select("conv_id"))
    ).distinct()
    root_rows = ids.withColumns({"is_turn": F.lit(False), "n_tokens": F.lit(0)})
    steps = turn_rows.unionByName(root_rows, allowMissingColumns=True).where(
        F.isnotnull("conv_id")
    )
    return steps.withColumn("conv_id", F.col("conv_id").cast("long"))


def _with_segment_digests(steps: DataFrame) -> DataFrame:
    """Add each step's depth, its hash, and the ``running`` digest within its segment."""
    window = Window.partitionBy(*SEGMENT_KEYS)
    depth = (
        F.coalesce("start", F.lit(0))
        + F.row_number().over(window.orderBy(*_SORT_COLUMNS))
        - 1
    )
    hashes = {
        half: F.xxhash64(F.lit(half), "depth", "digest") for half in _DIGEST_HALVES
    }
    return (
        steps.withColumn("depth", depth)
        .withColumns(hashes)
        .select(
            *SEGMENT_KEYS,
            "depth",
            "n_tokens",
            *_DIGEST_HALVES,
            *(
                F.bit_xor(half).over(window.orderBy("depth")).alias(f"running_{half}")
                for half in _DIGEST_HALVES
            ),
            (
                F.col("depth") + 1 == F.coalesce("length", F.count("*").over(window))
            ).alias("is_last"),
            F.isnotnull("length").alias("is_cut"),
        )
    )


def _as_bytes(halves: list[Column]) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))
