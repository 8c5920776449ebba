"""Global positions, quantiles and top-k rankings that avoid a single-partition sort."""

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.session import create_local_df
from stargauge.sources.scratch import materialize, materialize_with_metrics
from stargauge.sources.sizing import (
    NEGLIGIBLE_BYTES,
    get_broadcast_threshold,
    estimate_size_bytes,
)

Order = Sequence[Column | str]

MAX_COLLECTED_ROWS = 50_000


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` column.

    Spark applies the limit in each input task before the shuffle, so skewed groups are safe.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def sum_preceding_rows(
    value: Column, group_cols: Sequence[str], order_by: Order
) -> Column:
    """Return the exclusive running sum of ``value`` per group. Each group must fit in one task."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window) - value


def with_global_position(
    df: DataFrame,
    order_by: Order,
    weight: Column | None = None,
    size: int | None = None,
) -> DataFrame:
    """Add ``position``: the count, or total ``weight``, of all preceding rows in sort order.

    Rows are range-partitioned by the sort keys. Each partition is offset by the total of the
    preceding ones, so only one value per shuffle partition is collected and broadcast. A single
    partition is used when the given or estimated ``size`` in bytes is negligible.
    """
    weight = (F.lit(1) if weight is None else weight).cast("long")
    single_partition_threshold = min(NEGLIGIBLE_BYTES, get_broadcast_threshold(df))
    size = estimate_size_bytes(df) if size is None else size
    if size > single_partition_threshold:
        # Range partitioning scans the input twice. Materializing also gives its actual size.
        df = materialize(df)
        size = estimate_size_bytes(df)
    if size <= single_partition_threshold:
        partitioned_df = _with_partition_id(df.repartition(1)).withColumn(
            "_start", F.lit(0)
        )
    else:
        partitioned_df = _with_partition_offsets(
            _with_partition_id(df.repartitionByRange(*order_by)), weight
        )
    position = F.col("_start") + sum_preceding_rows(weight, ["_range"], order_by)
    return partitioned_df.select(*df.columns, position.alias("position"))


def collect_if_small(df: DataFrame) -> np.ndarray | None:
    """Collect a numeric DataFrame as a (columns, rows) array, or return None if it is too large."""
    table = df.limit(MAX_COLLECTED_ROWS + 1).toArrow()
    return (
        np.array(table.columns, dtype=float)
        if len(table) <= MAX_COLLECTED_ROWS
        else None
    )


def exact_quantiles(df: DataFrame, column: str, num_intervals: int) -> list[float]:
    """Return interpolated quantiles at 0, 1/num_intervals, ..., 1, or [] for empty input.

    The column must not contain nulls. Value counts of a low-cardinality column, such as a rating
    scale, are collected to the driver. Otherwise they stay distributed, and only the values
    adjacent to the quantiles are collected.
    """
    counts_df = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    if (local_counts := collect_if_small(counts_df)) is not None:
        return quantiles_from_counts(*local_counts, num_intervals)
    counts_df, metrics = materialize_with_metrics(counts_df, total=F.sum("n"))
    positions = _quantile_positions(metrics["total"], num_intervals)
    start = F.col("position")
    end = F.col("position") + F.col("n")
    is_adjacent = F.exists(
        F.lit([*map(math.ceil, positions)]), lambda pos: pos.between(start, end)
    )
    adjacent_df = (
        with_global_position(counts_df, ["value"], F.col("n"))
        .where(is_adjacent)
        .select("value", end)
    )
    return _interpolate(*zip(*sorted(adjacent_df.collect()), strict=True), positions)


def quantiles_from_counts(
    values: np.ndarray, counts: np.ndarray, num_intervals: int
) -> list[float]:
    """Like :func:`exact_quantiles`, for value counts already collected to the driver."""
    if not len(values):
        return []
    order = np.argsort(values)
    return _interpolate(
        values[order],
        counts[order].cumsum(),
        _quantile_positions(int(counts.sum()), num_intervals),
    )


def _with_partition_id(df: DataFrame) -> DataFrame:
    return df.withColumn("_range", F.spark_partition_id())


def _with_partition_offsets(df: DataFrame, weight: Column) -> DataFrame:
    materialized_df = materialize(df)
    totals = dict(
        sorted(materialized_df.groupBy("_range").agg(F.sum(weight)).collect())
    )
    *starts, _ = accumulate(totals.values(), initial=0)
    offsets = zip(totals, starts, strict=True)
    offsets_df = create_local_df(df.sparkSession, offsets, "_range int, _start bigint")
    return materialized_df.join(F.broadcast(offsets_df), "_range")


def _quantile_positions(row_count: int, num_intervals: int) -> list[Fraction]:
    return [
        Fraction(i * (row_count - 1), num_intervals) for i in range(num_intervals + 1)
    ]


def _interpolate(
    values: Sequence, cumulative_counts: Sequence, positions: list[Fraction]
) -> list[float]:
    """Interpolate at fractional positions, given sorted values and their cumulative counts."""

    def value_at(position: int) -> float:
        return float(values[bisect_right(cumulative_counts, position)])

    bounds = (
        (value_at(math.floor(pos)), value_at(math.ceil(pos)), pos % 1)
        for pos in positions
    )
    return [
        lower + float(fraction) * (upper - lower) for lower, upper, fraction in bounds
    ]
