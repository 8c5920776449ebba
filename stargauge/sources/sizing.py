"""Size-based heuristics for broadcast joins and partitioning."""

import math

from pyspark.sql import DataFrame, SparkSession

from stargauge.session import get_core_count

# Spark's minimum input split size, regardless of how many cores are idle.
MIN_SPLIT_BYTES = 4 << 20
# Below these thresholds, a single task is faster than a shuffle.
NEGLIGIBLE_BYTES = 1 << 20
NEGLIGIBLE_ROWS = 50_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file size for stored tables."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(df: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df)


def compute_task_count(spark: SparkSession, n_rows: float, rows_per_task: int) -> int:
    """Return a task count that respects ``rows_per_task`` and uses all cores given enough rows."""
    usable_cores = min(get_core_count(spark), n_rows / NEGLIGIBLE_ROWS)
    return math.ceil(max(n_rows / rows_per_task, usable_cores, 1))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for expensive per-row work if it has fewer input splits than cores."""
    cores = get_core_count(df.sparkSession)
    is_in_size_range = (
        NEGLIGIBLE_BYTES < estimate_size_bytes(df) < cores * MIN_SPLIT_BYTES
    )
    return (
        df.repartition(cores)
        if is_in_size_range and len(df.inputFiles()) < cores
        else df
    )
