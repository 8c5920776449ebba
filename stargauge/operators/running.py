"""Single-shuffle running totals, even when one key or timestamp holds a third of the rows.

A window partitioned by key would sort all rows of a hot key in one task. Instead, time is split
into periods with similar row counts. A hot key gets one window partition per period, offset by the
totals of its earlier periods. Every other key keeps a single window partition.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.operators.joins import lookup
from stargauge.operators.skew import SPLITS_PER_TASK, SAMPLE_FRACTION, Salt
from stargauge.session import get_shuffle_partitions
from stargauge.sources.scratch import materialize
from stargauge.sources.sizing import is_broadcastable


@dataclass(frozen=True)
class Timeline:
    """Period boundaries for a timestamp ``column``. They affect partitioning only, not results.

    ``cuts`` are in microseconds. A repeated cut marks a hot timestamp, which gets its own period.
    Its rows do not contribute to each other's totals, so they can span any number of tasks.
    """

    column: str
    cuts: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Timeline":
        """Build a timeline from sample quantiles, with a few periods per shuffle partition."""
        num_periods = SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        sample_df = df.select(F.unix_micros(column).alias("time")).sample(
            SAMPLE_FRACTION, seed=0
        )
        probabilities = [i / num_periods for i in range(1, num_periods)]
        return cls(
            column,
            [
                *map(
                    int,
                    sample_df.approxQuantile("time", probabilities, 0.25 / num_periods),
                )
            ],
        )

    def totals_before(
        self,
        df: DataFrame,
        keys: Sequence[str],
        value_col: str,
        output_cols: tuple[str, str],
        source_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``output_cols``: the count and ``value_col`` sum of each key's strictly earlier rows.

        Without keys, all rows form one group. Keys, timestamps and values must be non-null. The
        input is scanned twice unless ``source_df`` is a materialized table with the same keys,
        timestamps and values.
        """
        source_df = source_df or df
        group_cols = [*keys, "_period"]
        salt = Salt.for_hot_keys(source_df.select(*keys)) if keys else None
        if keys and salt is None:
            return self.whole_totals_before(df, keys, F.col(value_col), output_cols)
        is_hot = F.lit(True) if salt is None else salt.pieces > 1
        offsets_df = _compute_period_offsets(
            self._locate(source_df.where(is_hot)), keys, value_col
        )

        timestamp_salt = F.when(
            is_hot & F.col("_time").isin(self._crowded), F.spark_partition_id()
        )
        bucketed_df = self._locate(df).withColumns(
            {
                "_period": F.when(is_hot, F.col("_period")).otherwise(0),
                "_piece": timestamp_salt,
            }
        )
        partition_cols = [*group_cols, "_piece"] if self._crowded else group_cols
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy("_time")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        count = F.zeroifnull("_count") + F.count("*").over(preceding_window)
        total = F.zeroifnull("_total") + F.coalesce(
            F.sum(value_col).over(preceding_window), F.lit(0)
        )
        # Add the columns derived from timestamp and period after the shuffle to keep it small.
        shuffled_df = bucketed_df.drop("_time").repartition(*partition_cols)
        with_time_df = shuffled_df.withColumn("_time", F.unix_micros(self.column))
        return lookup(
            with_time_df if is_broadcastable(offsets_df) else bucketed_df,
            offsets_df,
            group_cols,
        ).select(*df.columns, count.alias(output_cols[0]), total.alias(output_cols[1]))

    def whole_totals_before(
        self,
        df: DataFrame,
        keys: Sequence[str],
        value: Column,
        output_cols: tuple[str, str],
    ) -> DataFrame:
        """Like :meth:`totals_before`, but in a single scan, for input without hot keys."""
        window = Window.partitionBy(*keys).orderBy("_time")
        preceding_window = window.rangeBetween(Window.unboundedPreceding, -1)
        count = F.count("*").over(preceding_window)
        total = F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
        with_time_df = df.repartition(*keys).withColumn(
            "_time", F.unix_micros(self.column)
        )
        return with_time_df.select(
            *df.columns, count.alias(output_cols[0]), total.alias(output_cols[1])
        )

    @property
    def _crowded(self) -> list[int]:
        return [boundary for boundary, count in Counter(self.cuts).items() if count > 1]

    def _locate(self, df: DataFrame) -> DataFrame:
        """Add ``_time`` and its ``_period``, using a binary search unrolled into generated code."""
        boundaries = sorted(
            {*self.cuts, *(timestamp + 1 for timestamp in self._crowded)}
        )
        boundary_array = F.from_json(F.lit(str(boundaries)), "array<bigint>")
        bucketed_df = df.withColumns(
            {"_time": F.unix_micros(self.column), "_period": F.lit(0)}
        )
        for bit in reversed(range(len(boundaries).bit_length())):
            period = F.col("_period")
            candidate = F.col("_period") + 2**bit
            should_advance = F.get(boundary_array, candidate - 1) <= F.col("_time")
            bucketed_df = bucketed_df.withColumn(
                "_period", F.when(should_advance, candidate).otherwise(period)
            )
        return bucketed_df


def _compute_period_offsets(
    bucketed_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``_count`` and ``_total`` accumulated before each of a key's few periods."""
    window = Window.partitionBy(*keys).orderBy("_period")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return materialize(
        bucketed_df.groupBy(*keys, "_period")
        .agg(F.count("*").alias("_count"), F.sum(value_col).alias("_total"))
        .withColumns(
            {name: F.sum(name).over(preceding_window) for name in ("_count", "_total")}
        )
    )
