"""Top-k unrated items per user from the bias model, without a user-item cross join.

The bias model ranks items identically for all users, so a user with ``n`` ratings has ``k`` unrated
items within the top ``n + k`` of one global ranking. The ranking is split into pages of 64 items,
and a user's rated items on each page are stored as a bitmask. Most users need only the first page.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.numeric import round_for_comparison, double
from stargauge.models.bias import GENRES, ITEM, USER, BiasModel
from stargauge.operators.joins import lookup
from stargauge.operators.ordering import (
    sum_preceding_rows,
    top_k_per_group,
    with_global_position,
)
from stargauge.operators.rankings import DEFAULT_TOP_K
from stargauge.sources.schemas import PAIR
from stargauge.sources.scratch import materialize_with_metrics

BITMAP_PAGE_SIZE = 64


def recommend_by_effects(
    model: BiasModel, ratings: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top ``k`` from a full model: ``user_id, rank, item_id, prediction``."""
    users = model.effects[USER]
    max_candidates = (users.agg(F.max("n")).first()[0] or 0) + k
    ranking, metrics = materialize_with_metrics(
        _rank_items(model).where(F.col("position") < max_candidates),
        length=F.count("*"),
    )
    rated_masks = (
        lookup(
            ratings.select(*PAIR),
            ranking.select("item_id", "position"),
            "item_id",
            "inner",
        )
        .groupBy("user_id", F.expr(f"position div {BITMAP_PAGE_SIZE}").alias("page"))
        .agg(
            F.bit_or(
                F.expr(f"shiftleft(1L, int(position % {BITMAP_PAGE_SIZE}))")
            ).alias("rated")
        )
    )
    last_page = F.expr(
        f"(least(n + {k}, {metrics['length']}) - 1) div {BITMAP_PAGE_SIZE}"
    )
    pages = (
        users.select(
            "user_id", "b_u", F.explode(F.sequence(F.lit(0), last_page)).alias("page")
        )
        .join(rated_masks, ["user_id", "page"], "left")
        .withColumn("free", F.bitwise_not(F.coalesce("rated", F.lit(0))))
        .where(F.col("free") != 0)
    )
    prediction = double(model.mu) + F.col("score") + F.col("b_u")
    return lookup(
        _first_unrated_positions(pages, k), ranking, "position", "inner"
    ).select("user_id", "rank", "item_id", prediction.alias("prediction"))


def _rank_items(model: BiasModel) -> DataFrame:
    """Assign each item a ``position`` by descending ``score``, breaking ties by item ID."""
    genre_effects = model.effects[GENRES].select("genres", "b_g")
    scores = lookup(
        model.effects[ITEM], genre_effects, "genres", null_safe=True
    ).select("item_id", (F.col("b_i") + F.col("b_g")).alias("score"))
    return with_global_position(
        scores, [round_for_comparison("score").desc(), "item_id"]
    )


def _first_unrated_positions(pages: DataFrame, k: int) -> DataFrame:
    """Return the global ``position`` and the ``rank`` of each user's first ``k`` unrated items."""
    last_bit = (
        F.least(F.lit(BITMAP_PAGE_SIZE), k + BITMAP_PAGE_SIZE - F.bit_count("free")) - 1
    )
    rank_in_page = F.bit_count(F.expr(f"shiftleft(free, {BITMAP_PAGE_SIZE - 1} - bit)"))
    return (
        top_k_per_group(pages, ["user_id"], ["page"], k)
        .withColumn(
            "found", sum_preceding_rows(F.bit_count("free"), ["user_id"], ["page"])
        )
        .where(F.col("found") < k)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), last_bit)))
        .withColumn("rank", (F.col("found") + rank_in_page).cast("int"))
        .where((F.getbit("free", "bit") == 1) & (F.col("rank") <= k))
        .select(
            "user_id",
            "b_u",
            "rank",
            (F.col("page") * BITMAP_PAGE_SIZE + F.col("bit")).alias("position"),
        )
    )
