"""Detect hot keys and salt them to spread their rows across tasks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.session import get_shuffle_partitions
from stargauge.sources.sizing import estimate_size_bytes, is_broadcastable

# The sample only determines which keys are salted. It does not affect results.
SAMPLE_FRACTION = 0.01
# Keys outside the top 1,000 each hold under 0.1% of the rows.
MAX_HOT_KEYS = 1000
# Salt buckets are a fraction of the average partition size, since several can hash to one task.
SPLITS_PER_TASK = 4
SALT_CACHE_SIZE = 256
# Number of shuffled rows that a task can sort and aggregate in memory.
SHUFFLE_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True, eq=False)
class Salt:
    """An extra key that splits each hot key into ``pieces`` buckets. Other keys are not split."""

    pieces: Column

    @classmethod
    def for_hot_keys(cls, keys: DataFrame) -> "Salt | None":
        """Return the salt for a DataFrame of key columns, or None if no key is hot.

        The result is cached, so the same columns of the same table are scanned only once.
        """
        spark = keys.sparkSession
        table_signature = keys.semanticHash(), estimate_size_bytes(keys), *keys.dtypes
        session_signature = spark.sparkContext.applicationId, get_shuffle_partitions(
            spark
        )
        return _get_cached_salt(
            _SaltCacheKey((*table_signature, *session_signature), keys)
        )

    @classmethod
    def search(cls, keys: DataFrame) -> "Salt | None":
        """Like :meth:`for_hot_keys`, but bypass the cache and always scan the keys."""
        cast_exprs = ", ".join(
            f"try_cast(`{name}` AS {dtype})" for name, dtype in keys.dtypes
        )
        hash_expr = f"xxhash64({cast_exprs})"
        counts = dict(
            keys.sample(fraction=SAMPLE_FRACTION, seed=0)
            .select(F.expr(hash_expr).alias("key"))
            .rollup("key")
            .count()
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS + 1)
        )
        total = counts.pop(None, 0)
        bucket_size = max(
            total / (SPLITS_PER_TASK * get_shuffle_partitions(keys.sparkSession)), 1
        )
        hot_keys = {
            key: math.ceil(n / bucket_size)
            for key, n in counts.items()
            if n > bucket_size
        }
        if not hot_keys:
            return None
        # Spark map lookups are linear scans, so rule out non-hot keys with a set lookup first.
        in_list = ", ".join(f"{key}L" for key in hot_keys)
        map_entries = ", ".join(
            f"{key}L, {num_buckets}" for key, num_buckets in hot_keys.items()
        )
        return cls(
            F.expr(
                f"IF({hash_expr} IN ({in_list}), map({map_entries})[{hash_expr}], 1)"
            )
        )

    def of_row(self) -> Column:
        """Return a row's salt value, derived from its input partition ID.

        Unlike a random number, this is stable across task retries. Unlike a row hash, it also
        spreads out duplicate rows.
        """
        return F.spark_partition_id() % self.pieces

    def all_of_key(self) -> Column:
        """Return an array of all salt values for a row's key."""
        return F.sequence(F.lit(0), self.pieces - 1)


@dataclass(frozen=True)
class _SaltCacheKey:
    identity: tuple
    keys: DataFrame = field(compare=False)


@lru_cache(SALT_CACHE_SIZE)
def _get_cached_salt(search: _SaltCacheKey) -> Salt | None:
    return Salt.search(search.keys)


def gather(
    df: DataFrame, keys: Sequence[str], source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys``, salting hot keys across several partitions.

    Use this before an aggregation whose state is much wider than a row. A key's rows usually span
    many partitions, so partial aggregation alone would shuffle nearly one wide row per input row.
    """
    salt = Salt.for_hot_keys(select_key_columns(df, keys, source_df))
    return (
        df.repartition(*keys) if salt is None else df.repartition(*keys, salt.of_row())
    )


def can_shuffle_without_salting(
    df: DataFrame, key: str, source_df: DataFrame | None = None
) -> bool:
    """Return whether the input is too large to broadcast but has no hot keys."""
    if key not in df.columns or is_broadcastable(source_df or df):
        return False
    return Salt.for_hot_keys(select_key_columns(df, [key], source_df)) is None


def select_key_columns(
    df: DataFrame, keys: Sequence[str], source_df: DataFrame | None
) -> DataFrame:
    """Select ``keys`` from the upstream ``source_df`` if it has them all, otherwise from ``df``."""
    has_keys = source_df is not None and set(keys) <= set(source_df.columns)
    return (source_df if has_keys else df).select(*keys)
