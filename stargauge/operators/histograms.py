"""Histograms as DataFrames. Bins are right-closed, and the first also includes its lower edge."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.joins import stack
from stargauge.session import create_local_df

DEFAULT_BINS = 30
# A value within this fraction of the bin width from an edge is treated as being on the edge.
EDGE_TOLERANCE = 1e-8
# Values closer together than this differ only by rounding error and get a single bin.
MIN_RANGE = 1e-9


def build_equal_width_histograms(
    dfs_by_subject: Mapping[str, DataFrame], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Bin each named one-column DataFrame into ``subject, bin, lo, hi, n``, including empty bins.

    Each subject's bins cover its full range and are centred on multiples of the bin width.
    """
    values = stack(
        {name: df.toDF("value") for name, df in dfs_by_subject.items()}, "subject"
    )
    spark = values.sparkSession
    ranges = values.groupBy("subject").agg(F.min("value"), F.max("value")).collect()
    layouts = create_local_df(
        spark,
        [
            (subject, *_compute_bin_layout(min_value, max_value, bins))
            for subject, min_value, max_value in ranges
        ],
        "subject string, origin double, width double, bins int",
    )
    scaled_offset = F.try_divide(F.col("value") - F.col("origin"), "width")
    bin_index = F.least(
        F.greatest(F.ceil(scaled_offset - EDGE_TOLERANCE), F.lit(1)), "bins"
    )
    counts = (
        values.join(F.broadcast(layouts), "subject")
        .groupBy("subject", bin_index.cast("int").alias("bin"))
        .agg(F.count("*").alias("n"))
    )
    lo = F.col("origin") + (F.col("bin") - 1) * F.col("width")
    edges = layouts.withColumn("bin", F.explode(F.sequence(F.lit(1), "bins"))).select(
        "subject", "bin", lo.alias("lo"), (lo + F.col("width")).alias("hi")
    )
    return edges.join(counts, ["subject", "bin"], "left").fillna(0, ["n"])


def build_fixed_bin_histogram(
    values: DataFrame, start: int, stop: int, step: int
) -> DataFrame:
    """Bin a one-column DataFrame into ``bin, lo, hi, n`` using fixed bin edges.

    Out-of-range values are excluded.
    """
    if step <= 0 or stop <= start or (stop - start) % step:
        raise ValueError("the breaks must rise from start to stop in whole steps")
    value = values[0]
    bin_index = F.greatest(F.ceil((value - start) / step), F.lit(1)).cast("int")
    counts = (
        values.where(value.between(start, stop))
        .groupBy(bin_index.alias("bin"))
        .agg(F.count("*").alias("n"))
    )
    edges = create_local_df(
        values.sparkSession,
        [
            (bin_index, lo, lo + step)
            for bin_index, lo in enumerate(range(start, stop, step), 1)
        ],
        "bin int, lo int, hi int",
    )
    return edges.join(counts, "bin", "left").fillna(0, ["n"])


def _compute_bin_layout(
    min_value: float, max_value: float, bins: int
) -> tuple[float, float, int]:
    """Return the lower edge of the first bin, the bin width and the number of bins."""
    if max_value - min_value < MIN_RANGE:
        return min_value, 0.0, 1
    width = (max_value - min_value) / (bins - 1)
    return (math.floor(min_value / width - 0.5) + 0.5) * width, width, bins
