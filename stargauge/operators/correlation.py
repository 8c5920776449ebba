"""Rank correlations within groups of any size."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.operators.joins import lookup
from stargauge.operators.ordering import with_global_position
from stargauge.sources.scratch import materialize

# Below this threshold, the variance not explained by the control variable is only rounding error.
MIN_UNEXPLAINED_VARIANCE = 1e-12


def compute_spearman_correlations(
    df: DataFrame, group_cols: Sequence[str], pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return each group's size ``n`` and the Spearman correlation of each named column pair.

    The columns must not contain nulls. Ties get their average rank, and a constant column yields
    null. Only distinct values are ranked, range-partitioned across tasks. Ranks do not restart for
    each group or column, since a constant offset does not affect correlation.
    """
    value_cols = list(dict.fromkeys(chain(*pairs.values())))
    # Adding 0.0 casts each column to double and normalizes negative zero.
    df = materialize(
        df.select(*group_cols, *((F.col(c) + 0.0).alias(c) for c in value_cols))
    )
    sort_cols = [*group_cols, "variable", "value"]
    value_counts = (
        df.unpivot(group_cols, value_cols, "variable", "value")
        .groupBy(*sort_cols)
        .count()
    )
    rank = F.col("position") + F.col("count") / 2
    ranks = materialize(
        with_global_position(value_counts, sort_cols, F.col("count")).withColumn(
            "rank", rank
        )
    )
    ranked = df
    for name in value_cols:
        column_ranks = ranks.where(F.col("variable") == name).select(
            *group_cols, "value", "rank"
        )
        join_keys = [*group_cols, name]
        ranked = lookup(
            ranked, column_ranks.toDF(*join_keys, f"{name}_rank"), join_keys, origin=df
        )
    correlations = (
        _pearson_correlation(f"{x}_rank", f"{y}_rank").alias(name)
        for name, (x, y) in pairs.items()
    )
    return ranked.groupBy(*group_cols).agg(F.count("*").alias("n"), *correlations)


def partial_correlation(r_xy: Column, r_xz: Column, r_yz: Column) -> Column:
    """Return the correlation of x and y controlling for z, given their pairwise correlations."""
    unexplained = (1 - r_xz**2) * (1 - r_yz**2)
    return F.when(
        unexplained >= MIN_UNEXPLAINED_VARIANCE,
        (r_xy - r_xz * r_yz) / F.sqrt(unexplained),
    )


def _pearson_correlation(x: str, y: str) -> Column:
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(both_vary, F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y)))
