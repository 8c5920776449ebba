"""Helpers for joining per-document results back to rows that contain full texts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.joins import lookup
from stargauge.sources.sizing import get_broadcast_threshold, estimate_size_bytes

MAX_BROADCAST_BYTES = 32 << 20


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether :func:`lookup_for_texts` would broadcast ``lookup_df``, avoiding a shuffle."""
    return (
        get_broadcast_threshold(lookup_df) >= 0
        and estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES
    )


def lookup_for_texts(
    docs: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`lookup`, for a materialized table with a few bytes per document.

    A shuffle join would move texts that are hundreds of times larger, so the table is broadcast up
    to ``MAX_BROADCAST_BYTES`` even if the session's threshold is lower, unless broadcasting is
    disabled. Larger tables use a salted shuffle join.
    """
    if fits_broadcast(lookup_df):
        return docs.join(F.broadcast(lookup_df), on, how)
    return lookup(docs, lookup_df, on, how)
