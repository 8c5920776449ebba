"""Measure whether highly rated films later receive more ratings, controlling for popularity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargauge.functions.dates import utc_date
from stargauge.functions.numeric import COMPARISON_DECIMALS
from stargauge.models.bias import (
    DEFAULT_STRENGTH,
    ITEM,
    centre,
    rating_totals,
    with_shrunk_effect,
)
from stargauge.operators.correlation import (
    partial_correlation,
    compute_spearman_correlations,
)
from stargauge.operators.joins import lookup
from stargauge.sources.scratch import materialize

CORRELATION_PAIRS = {
    "rho_effect_next": (ITEM.effect, "k"),
    "rho_effect_past": (ITEM.effect, "n"),
    "rho_past_next": ("n", "k"),
}


def feedback_by_year(
    ratings: DataFrame, strength: float = DEFAULT_STRENGTH
) -> DataFrame:
    """Return one row per UTC ``year`` after the first, covering the ``n_items`` rated before it.

    Three pairwise rank correlations relate an item's prior effect, its prior rating count and its
    count in that year. ``rho_partial`` correlates the first and last, controlling for prior count.
    Ratings without a timestamp are ignored, and later years never change an earlier row.
    """
    correlations = compute_spearman_correlations(
        _item_years(ratings, strength), ["year"], CORRELATION_PAIRS
    )
    rho_partial = partial_correlation(*map(F.col, CORRELATION_PAIRS))
    return correlations.withColumnRenamed("n", "n_items").withColumn(
        "rho_partial", rho_partial
    )


def _item_years(ratings: DataFrame, strength: float) -> DataFrame:
    """Return each item's prior ``n``, prior effect and new count ``k`` per year after its first."""
    dated_df = ratings.where(F.isnotnull("rated_at")).withColumn(
        "year", F.year(utc_date("rated_at"))
    )
    totals = materialize(rating_totals(dated_df, "item_id", "year"))
    # There is only one row per year, so a single-partition window is safe.
    year_window = Window.orderBy("year")
    prior_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    years = materialize(
        totals.groupBy("year").agg(
            F.row_number().over(year_window).alias("turn"),
            F.count("*").over(Window.partitionBy()).alias("last_turn"),
            (
                F.sum(F.sum("total")).over(prior_window)
                / F.sum(F.sum("n")).over(prior_window)
            ).alias("mu"),
        )
    )
    # Forward-fill each item's year-end cumulative totals through the next year it is rated.
    item_window = Window.partitionBy("item_id").orderBy("turn")
    intervals = lookup(totals, years, "year").select(
        F.sequence(
            "turn", F.coalesce(F.lead("turn").over(item_window), "last_turn")
        ).alias("turns"),
        F.lead("n", default=0).over(item_window).alias("next_n"),
        *(F.sum(name).over(item_window).alias(name) for name in ("n", "total")),
    )
    item_years = intervals.select(
        "*", F.posexplode("turns").alias("since", "turn")
    ).where("since > 0")
    new_count = F.when(
        F.col("turn") == F.array_max("turns"), F.col("next_n")
    ).otherwise(0)
    effects = with_shrunk_effect(
        centre(lookup(item_years, years, "turn"), F.col("mu")), ITEM, strength
    )
    return effects.withColumns(
        {"k": new_count, ITEM.effect: F.round(ITEM.effect, COMPARISON_DECIMALS)}
    )
