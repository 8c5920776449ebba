"""Rank the highest and lowest effects. Ties are broken by ascending key for determinism."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargauge.functions.numeric import round_for_comparison
from stargauge.operators.joins import union_all
from stargauge.operators.ordering import top_k_per_group

DEFAULT_TOP_K = 10


def get_top_and_bottom_k(
    effects: DataFrame, key: str, effect_col: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top and bottom ``k`` rows by effect, with ``side`` and ``rank`` (1 = most extreme)."""
    tiebreaker = F.asc_nulls_last(key)
    extremes_df = union_all(
        effects.withColumn("_order", sign * round_for_comparison(effect_col))
        .orderBy("_order", tiebreaker)
        .limit(k)
        .withColumn("side", F.lit(side))
        for side, sign in (("highest", -1), ("lowest", 1))
    )
    rank = F.row_number().over(Window.partitionBy("side").orderBy("_order", tiebreaker))
    return extremes_df.select("side", rank.alias("rank"), *effects.columns)


def get_top_items(
    effects: DataFrame, group_cols: Sequence[str], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` items with the highest ``b_i`` in each group, with their ``rank``."""
    return top_k_per_group(
        effects, group_cols, [round_for_comparison("b_i").desc(), "item_id"], k
    )
