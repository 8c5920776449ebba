"""Upsert an incoming batch into a keyed table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.sources.layered import upsert
from stargauge.sources.schemas import PAIR
from stargauge.sources.scratch import materialize
from stargauge.sources.sizing import is_broadcastable

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

Precedence = Callable[[Column, Column], Column]


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest rating per user and item.

    Null timestamps sort as oldest, and ties resolve to the higher rating.
    """
    latest = F.max(F.struct("rated_at", "rating")).alias("latest")
    return (
        ratings.groupBy(*PAIR)
        .agg(latest)
        .select(*PAIR, "latest.rating", "latest.rated_at")
    )


def compute_rating_changes(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the :func:`changes` to a table of latest ratings. Incoming rows win timestamp ties."""

    def is_not_older(new: Column, old: Column) -> Column:
        return old["rated_at"].isNull() | (new["rated_at"] >= old["rated_at"])

    return changes(current, latest_ratings(incoming), PAIR, is_not_older)


def changes(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    should_replace: Precedence = lambda new, old: F.lit(True),
) -> DataFrame:
    """Return the incoming rows that are inserts or updates. Rows are never deleted.

    Both inputs must have one row per key. The result has the columns of ``incoming``, the
    ``action`` taken and, for updated rows, a struct of the ``replaced`` values.
    ``should_replace(new, old)`` resolves conflicts between rows with the same key. If the incoming
    keys are small enough to broadcast, unmatched rows of ``current`` are not shuffled.
    """
    keys = list(keys)
    values = F.struct(*(name for name in incoming.columns if name not in keys))
    source = materialize(incoming)
    target = current.select(*keys, values.alias("replaced"))
    if is_broadcastable(source_keys := source.select(*keys)):
        target = target.join(F.broadcast(source_keys), keys, "semi")

    old_values = F.col("replaced")
    is_update = should_replace(values, old_values) & ~values.eqNullSafe(old_values)
    action = (
        F.when(old_values.isNull(), INSERTED).when(is_update, UPDATED).alias("action")
    )
    joined = source.join(target, keys, "left").select(
        *incoming.columns, action, old_values
    )
    return joined.where(F.isnotnull("action"))


def apply_changes(
    current: DataFrame, changeset: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert materialized :func:`changes` and return the table with each row's ``action``."""
    return upsert(current.withColumn("action", F.lit(UNCHANGED)), changeset, keys)
