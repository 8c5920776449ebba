"""Adaptive prefix filtering for shingle sets (Wang, Li and Feng, 2012).

Shingles are ordered by ascending frequency. Two sets with sufficient overlap must have their first
common shingle within a short prefix of each, their first two within prefixes one element longer,
and so on. The shortest prefixes generate candidates. Each set then uses the prefix length with the
lowest estimated cost: a longer prefix is more expensive to compare, but requires more matches and
so leaves fewer candidates to verify.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.operators.joins import lookup
from stargauge.sources.scratch import materialize, release

# Maximum number of prefix matches a set can require of a candidate.
MAX_MATCHES = 8


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to its intended fraction so boundary comparisons are exact."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of size ``n`` must share with a similar set."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return F.expr(f"(n * {numerator} + {denominator - 1}) DIV {denominator}")


def build_adaptive_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build and materialize ``id, n, matches, prefix`` from ``sets`` (``id, shingles``).

    ``prefix`` lists the ``position`` and ``shingle`` of prefix entries that also occur in another
    set. A candidate must appear in ``matches`` of their posting lists, so the total list length
    divided by ``matches`` estimates the number of candidates left to verify.
    """
    set_size = F.size("shingles").cast("long").alias("n")
    tokens = sets.select("id", set_size, "shingles").select(
        "*", F.explode("shingles").alias("shingle")
    )
    shingle_counts = materialize(
        tokens.groupBy("shingle").count().where(F.col("count") > 1)
    )

    set_window = Window.partitionBy("id")
    frequency_window = set_window.orderBy("count", "shingle").rowsBetween(
        Window.unboundedPreceding, 0
    )
    reverse_rank = F.row_number().over(
        set_window.orderBy(F.desc("count"), F.desc("shingle"))
    )
    # A prefix that requires m matches ends at the shingle with level m.
    n = F.col("n")
    level = F.col("level")
    overlap = min_overlap(threshold)
    ranked = (
        lookup(tokens.drop("shingles"), shingle_counts, "shingle", "inner")
        .withColumn("position", n - reverse_rank + 1)
        .withColumn("level", F.col("position") - (n - overlap))
        .where(level <= F.least(overlap, F.lit(MAX_MATCHES)))
        .withColumn("met", F.sum(F.col("count") - 1.0).over(frequency_window))
        .withColumn(
            "candidates", F.max(F.when(level == 1, F.col("met"))).over(set_window)
        )
    )
    n_to_verify = F.least("candidates", F.try_divide("met", level))
    cost = F.col("candidates") * F.col("position") + n_to_verify * n
    best_level = F.min_by(level, F.when(level > 0, F.struct(cost, level))).over(
        set_window
    )
    prefixes = materialize(
        ranked.withColumn("matches", best_level)
        .where(F.isnotnull("candidates") & (level <= F.col("matches")))
        .groupBy("id", "n", "matches")
        .agg(F.collect_list(F.struct("position", "shingle")).alias("prefix"))
    )
    release(shingle_counts)
    return prefixes


def prefix_postings(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``bucket, id, n, position`` for each shingle that could be a pair's first match."""
    entries = prefixes.select("id", "n", F.inline("prefix"))
    postings = entries.where(
        F.col("position") <= F.col("n") - min_overlap(threshold) + 1
    )
    return postings.select(F.col("shingle").alias("bucket"), "id", "n", "position")
