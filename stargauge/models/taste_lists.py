"""Exact top-k unrated items per user from a factor model, using upper bounds to prune items.

For a user whose factor norm is at most ``r``, an item's score is bounded by its effect plus ``r``
times its own factor norm. Users are bucketed by norm. For each bucket, items are sorted by this
upper bound (``reach``) and split into blocks. The first block gives every user a provisional top-k
list, and later blocks are scored only for users whose list they could still change.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stargauge.functions.numeric import sum_columns, double
from stargauge.models.bias import ITEM, USER
from stargauge.models.factorization import FactorModel
from stargauge.operators import kernels
from stargauge.operators.joins import lookup
from stargauge.operators.ordering import top_k_per_group, with_global_position
from stargauge.operators.rankings import DEFAULT_TOP_K
from stargauge.sources.schemas import PAIR
from stargauge.sources.scratch import materialize, materialize_with_metrics

NORM_BUCKETS = 10
# Ratio between the maximum factor norms of consecutive buckets.
NORM_BUCKET_RATIO = 1.3
ITEMS_PER_BLOCK = 256
USERS_PER_SHARD = 20_000
ROUNDING_MARGIN = 1e-9

_BLOCK_KEYS = ("length_class", "block")


def recommend_by_factors(
    model: FactorModel,
    rated_pairs: DataFrame,
    k: int = DEFAULT_TOP_K,
    block_size: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return each user's top ``k`` unrated items: ``user_id, rank, item_id, prediction``.

    ``rated_pairs`` holds the distinct user-item pairs that the model was fitted on.
    """

    def select_top_unrated(scores: DataFrame) -> DataFrame:
        unrated = scores.join(rated_pairs.select(*PAIR), list(PAIR), "anti")
        return top_k_per_group(unrated, ["user_id"], [F.desc("score"), "item_id"], k)

    def explode_top_k(df: DataFrame) -> DataFrame:
        exploded = F.posexplode(F.arrays_zip("items", "scores")).alias("place", "entry")
        entry_exprs = (
            "place + 1 AS rank",
            "entry.items AS item_id",
            "entry.scores AS score",
        )
        return df.select("user_id", "b_u", exploded).selectExpr(
            "user_id", "b_u", *entry_exprs
        )

    users, norm_limits = _bucket_users_by_norm(model, k)
    blocks = _ItemBlocks.build(model, norm_limits, block_size)
    provisional = (
        materialize(blocks.first_lists(users, rated_pairs, k))
        .withColumn("floor", F.coalesce(F.get("scores", k - 1), F.lit(-math.inf)))
        .withColumn("last_block", blocks.count_in_reach() - 1)
    )

    pending_users = provisional.where(F.col("last_block") > 0)
    block_ids = F.explode(F.sequence(F.lit(1), "last_block"))
    user_blocks = pending_users.withColumn("block", block_ids).drop(
        "items", "scores", "b_u", "last_block"
    )
    first_block_scores = explode_top_k(pending_users).drop("rank", "b_u")
    reranked = select_top_unrated(
        first_block_scores.unionByName(blocks.score(user_blocks))
    )
    recommendations = explode_top_k(
        provisional.where(F.col("last_block") <= 0)
    ).unionByName(reranked.join(pending_users.select("user_id", "b_u"), "user_id"))

    prediction = double(model.baseline.mu) + F.col("score") + F.col("b_u")
    return recommendations.select(
        "user_id", "rank", "item_id", prediction.alias("prediction")
    )


def _bucket_users_by_norm(model: FactorModel, k: int) -> tuple[DataFrame, list[float]]:
    """Return the users with their norm bucket, and each bucket's upper limit on the factor norm."""
    user_factors = model.factors["user"].withColumn("length", model.factor_length())
    norm = F.col("length")
    n_users, max_norm = user_factors.agg(F.count("*"), F.max(norm)).first()
    norm_limits = [
        (max_norm or 0.0) / NORM_BUCKET_RATIO**bucket for bucket in range(NORM_BUCKETS)
    ]
    users = user_factors.join(
        model.baseline.effects[USER].select("user_id", "b_u"), "user_id"
    ).select(
        "user_id",
        "b_u",
        "factors",
        (F.col("n") + k).alias("wanted"),
        sum_columns((norm <= limit).cast("int") for limit in norm_limits[1:]).alias(
            "length_class"
        ),
        F.pmod(F.xxhash64("user_id"), 1 + n_users // USERS_PER_SHARD).alias("shard"),
    )
    return users, norm_limits


@dataclass(frozen=True)
class _ItemBlocks:
    """All items per norm bucket, ranked by score upper bound (``reach``) and split into blocks."""

    films: DataFrame
    size: int
    count: int

    @classmethod
    def build(
        cls, model: FactorModel, norm_limits: list[float], size: int
    ) -> "_ItemBlocks":
        items = model.factors["item"].join(model.baseline.effects[ITEM], "item_id")
        upper_bound = (
            F.col("b_i") + F.col("limit") * model.factor_length() + ROUNDING_MARGIN
        )
        item_bounds, metrics = materialize_with_metrics(
            items.select(
                "*", F.posexplode(F.lit(norm_limits)).alias("length_class", "limit")
            ).select(
                "length_class", "item_id", "b_i", "factors", upper_bound.alias("reach")
            ),
            n_items=F.count_if(F.col("length_class") == 0),
        )
        bucket_offset = F.col("length_class").cast("long") * metrics["n_items"]
        ranked_items = (
            with_global_position(
                item_bounds, ["length_class", F.desc("reach"), "item_id"]
            )
            .withColumn("position", F.col("position") - bucket_offset)
            .withColumn("block", F.expr(f"position div {size}"))
        )
        return cls(
            materialize(ranked_items), size, math.ceil(metrics["n_items"] / size)
        )

    def first_lists(
        self, users: DataFrame, rated_pairs: DataFrame, k: int
    ) -> DataFrame:
        """Add each user's top ``k`` unrated ``items`` from the first block, and their ``scores``.

        Only rated items that appear in a first block are collected, so per-user lists stay small.
        """
        first_block_items = self.films.where(F.col("block") == 0).select("item_id")
        first_block_pairs = rated_pairs.join(
            F.broadcast(first_block_items), "item_id", "semi"
        ).repartition("user_id")
        rated_by_user = first_block_pairs.groupBy("user_id").agg(
            F.collect_list("item_id").alias("rated")
        )
        user_blocks = users.withColumn("block", F.lit(0).cast("long"))
        top_k_schema = StructType.fromDDL("items array<bigint>, scores array<double>")
        return self._tiles(
            user_blocks.join(rated_by_user, "user_id", "left")
        ).applyInArrow(
            lambda user_shard, item_block: kernels.leading_unrated(
                user_shard, item_block, k
            ),
            StructType([*user_blocks.schema, *top_k_schema]),
        )

    def score(self, user_blocks: DataFrame) -> DataFrame:
        """Return the top item scores for each user-block pair."""
        return self._tiles(user_blocks).applyInArrow(
            kernels.leading_scores, kernels.SCORE_SCHEMA
        )

    def _tiles(self, user_blocks: DataFrame) -> PandasCogroupedOps:
        """Cogroup each user shard with each item block it needs, for matrix multiplication."""
        tile_keys = [*_BLOCK_KEYS, "shard"]
        items = lookup(
            materialize(user_blocks.select(*tile_keys).distinct()),
            self.films,
            _BLOCK_KEYS,
            "inner",
        )
        return user_blocks.groupBy(*tile_keys).cogroup(items.groupBy(*tile_keys))

    def count_in_reach(self) -> Column:
        """Bound how many blocks can meet a user's score ``floor`` by probing blocks 1, 2, 4, ..."""
        probe_positions = [
            2**power * self.size for power in range(self.count.bit_length())
        ]
        probe_items = self.films.where(F.col("position").isin(probe_positions))
        bounds_by_block = defaultdict(list)
        for block, _, upper_bound in sorted(
            probe_items.select("block", "length_class", "reach").collect()
        ):
            bounds_by_block[block].append(upper_bound)
        n_blocks = F.lit(self.count).cast("long")
        for block, bucket_bounds in reversed(bounds_by_block.items()):
            can_prune = F.lit(bucket_bounds)[F.col("length_class")] < F.col("floor")
            n_blocks = F.when(can_prune, block).otherwise(n_blocks)
        return n_blocks
