"""Deterministic, exact-size sampling, stratified by rating.

Ratings are split into strata at their quartiles. Each stratum is ordered by a seeded digest of user
and item, then by rating and time, and its first rows are sampled. Very few rows need sorting:
counts per *hash bucket* (the digest's leading digits) identify the cutoff bucket in which each
stratum reaches its sample size. Lower buckets are included, higher ones are excluded, and only the
cutoff bucket is sorted.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.hashing import pair_digest, pair_hash_int
from stargauge.operators.ordering import (
    exact_quantiles,
    collect_if_small,
    quantiles_from_counts,
    with_global_position,
)
from stargauge.sources.schemas import RATING_COLUMNS
from stargauge.sources.scratch import materialize
from stargauge.sources.sizing import ensure_parallelism

NUM_STRATA = 4
HASH_BUCKET_HEX_DIGITS = 2

_SORTED_ROW_BYTES = 100


@dataclass(frozen=True)
class SampleSpec:
    """A sample of ``ceil(fraction * size)`` rows per stratum, deterministic for a given seed."""

    seed: int
    fraction: Fraction

    def __post_init__(self):
        # Parse from a string so that 0.1 is exactly 1/10 and sample sizes are never one too high.
        object.__setattr__(self, "fraction", Fraction(str(self.fraction)))
        if not 0 <= self.fraction <= 1:
            raise ValueError(f"the fraction must be from 0 to 1, not {self.fraction}")

    @property
    def ticket(self) -> str:
        """The name of this sample's hash bucket column."""
        return f"ticket_{self.seed}"


def stratified_sample(ratings: DataFrame, spec: SampleSpec) -> DataFrame:
    """Return every usable rating with its stratum (``band``) and sample flag (``drawn``)."""
    return flag_sampled(with_hash_buckets(ratings, spec), spec).drop(spec.ticket)


def hash_bucket_columns(*specs: SampleSpec) -> dict[str, Column]:
    """Return each spec's hash bucket column, for jobs that will materialize the ratings anyway."""
    return {
        spec.ticket: pair_hash_int(spec.seed, HASH_BUCKET_HEX_DIGITS).cast("int")
        for spec in specs
    }


def with_hash_buckets(
    ratings: DataFrame, *specs: SampleSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Materialize the ratings with a hash bucket per spec, so digests are computed only once."""
    bucket_cols = hash_bucket_columns(*specs)
    columns = [*RATING_COLUMNS, *keep]
    if bucket_cols.keys() <= set(ratings.columns):
        return ratings.select(*columns, *bucket_cols)
    return materialize(
        ensure_parallelism(ratings.select(*columns)).withColumns(bucket_cols),
        compact=True,
    )


def flag_sampled(
    bucketed_df: DataFrame, spec: SampleSpec, tiebreak_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``band`` and ``drawn`` to any subset of the rows from :func:`with_hash_buckets`.

    Rows that tie on all rating columns are sampled in ``tiebreak_cols`` order, nulls first.
    """
    boundaries, counts = _count_hash_buckets(bucketed_df, spec)
    cutoff_buckets, end_positions = _find_cutoff_buckets(counts, spec.fraction)
    stratified_df = bucketed_df.withColumn(
        "band", _value_for_stratum(boundaries, range(len(counts)))
    )
    bucket = F.col(spec.ticket)
    cutoff = _value_for_stratum(boundaries, cutoff_buckets)

    # The partition ID lets heavily duplicated rows be sorted across tasks. Results are unaffected.
    sort_keys = {"digest": pair_digest(spec.seed), "origin": F.spark_partition_id()}
    ranked_df = with_global_position(
        stratified_df.where(bucket == cutoff).withColumns(sort_keys),
        ["band", "digest", "rating", "rated_at", *tiebreak_cols, "origin"],
        size=int(counts[range(len(counts)), cutoff_buckets].sum()) * _SORTED_ROW_BYTES,
    )
    is_sampled = F.col("position") < _value_for_stratum(boundaries, end_positions)
    cutoff_df = materialize(
        ranked_df.select(*stratified_df.columns, is_sampled.alias("drawn"))
    )
    return (
        stratified_df.where(bucket != cutoff)
        .withColumn("drawn", bucket < cutoff)
        .unionByName(cutoff_df)
    )


def _count_hash_buckets(
    bucketed_df: DataFrame, spec: SampleSpec
) -> tuple[list[float], np.ndarray]:
    """Return the stratum boundaries and the row count per stratum and hash bucket.

    For low-cardinality ratings, such as a fixed scale, a single aggregation provides both.
    """
    local_counts = collect_if_small(bucketed_df.groupBy("rating", spec.ticket).count())
    if local_counts is None:
        boundaries = _inner(exact_quantiles(bucketed_df, "rating", NUM_STRATA))
        stratum = _value_for_stratum(boundaries, range(len(boundaries) + 1)).alias(
            "band"
        )
        strata, buckets, sizes = np.transpose(
            bucketed_df.groupBy(stratum, spec.ticket).count().collect()
        )
    else:
        ratings, buckets, sizes = local_counts
        boundaries = _inner(quantiles_from_counts(ratings, sizes, NUM_STRATA))
        strata = np.searchsorted(boundaries, ratings)
    counts = np.zeros((len(boundaries) + 1, 16**HASH_BUCKET_HEX_DIGITS), dtype=np.int64)
    np.add.at(counts, (strata, buckets.astype(int)), sizes.astype(np.int64))
    return boundaries, counts


def _inner(quantiles: list[float]) -> list[float]:
    return sorted(set(quantiles))[1:-1]


def _find_cutoff_buckets(
    counts: np.ndarray, fraction: Fraction
) -> tuple[list[int], list[int]]:
    """Return each stratum's cutoff bucket and its sample's end position among all cutoff rows."""
    cutoff_buckets, end_positions, offset = [], [], 0
    for stratum_counts in counts:
        sample_size = math.ceil(fraction * int(stratum_counts.sum()))
        bucket = int(np.searchsorted(stratum_counts.cumsum(), sample_size))
        cutoff_buckets.append(bucket)
        end_positions.append(offset + sample_size - int(stratum_counts[:bucket].sum()))
        offset += int(stratum_counts[bucket])
    return cutoff_buckets, end_positions


def _value_for_stratum(boundaries: Sequence[float], values: Sequence[int]) -> Column:
    """Return the value for a row's stratum. A rating on a boundary falls in the lower stratum."""
    case_expr = F.lit(values[-1])
    for boundary, value in reversed(list(zip(boundaries, values[:-1], strict=True))):
        case_expr = F.when(F.col("rating") <= boundary, value).otherwise(case_expr)
    return case_expr
