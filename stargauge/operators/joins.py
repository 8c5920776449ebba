"""Skew-aware joins for data in which a single key may account for a third of the rows.

Catalogues and effect tables grow with the data, so none is broadcast unconditionally. A table is
broadcast only if it fits within the session's ``spark.sql.autoBroadcastJoinThreshold``. Larger
tables use a shuffle join, with each hot key salted in proportion to its share of the rows.
Two tables that both have one row per key cannot be skewed, and use a plain join instead.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.operators.skew import Salt, select_key_columns
from stargauge.sources.scratch import materialize_with_metrics
from stargauge.sources.sizing import get_broadcast_threshold, estimate_size_bytes

# A table this many times larger than the keys being looked up is filtered before the shuffle.
PREFILTER_RATIO = 20
# Rows per side that one task joins for a single key in a many-to-many join.
TILE_ROWS = 1024

_SALT = "_salt"
_TILE = ("_tile_row", "_tile_column")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def stack(dfs: Mapping[str | bool, DataFrame], label_col: str) -> DataFrame:
    """Like :func:`union_all`, but prepend ``label_col`` with each DataFrame's key in ``dfs``."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def enrich_with_catalogue(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Append each item's catalogue columns, null if unmatched. No row is dropped or duplicated."""
    catalogue_cols = [name for name in catalogue.columns if name != "item_id"]
    return lookup(df, catalogue, "item_id").select(*df.columns, *catalogue_cols)


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``table`` with a skew-aware left, inner, semi or anti join.

    With ``null_safe``, null keys match each other. Pass the source of ``df``, before any joins or
    sampling, as ``origin``. Hot keys are then detected there, once for all of its subsets, and no
    upstream join is recomputed.
    """
    join_keys = [on] if isinstance(on, str) else on
    strategy = Lookup.choose(
        select_key_columns(df, join_keys, origin), estimate_size_bytes(table), null_safe
    )
    return strategy.join(df, table, how)


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: str, weights: Sequence[Column] | None = None
) -> DataFrame:
    """Inner join two materialized DataFrames that may both have many rows per key.

    If a key is large on either side, its cross product is split into tiles for separate tasks.
    ``weights`` gives a row weight for each side, so that a wide row can count as several rows.
    """
    sides, split_counts = (left, right), []
    for df, tile_col, weight in zip(
        sides, _TILE, weights or [F.lit(1)] * 2, strict=True
    ):
        n_splits = F.least(F.ceil(F.sum(weight) / TILE_ROWS), F.count("*"))
        split_counts.append(
            df.groupBy(on).agg(n_splits.alias(tile_col)).where(F.col(tile_col) > 1)
        )
    tile_counts, metrics = materialize_with_metrics(
        split_counts[0].join(split_counts[1], on, "full"), n=F.count("*")
    )
    if not metrics["n"]:
        return left.join(right, on)

    def assign_tiles(df: DataFrame, split_col: str, replica_col: str) -> DataFrame:
        with_counts = lookup(df, tile_counts, on).fillna(1, list(_TILE))
        split_id = F.pmod(F.xxhash64(*df.columns), split_col).alias(split_col)
        replica_ids = F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1)).alias(
            replica_col
        )
        return with_counts.select(*df.columns, split_id, replica_ids)

    return (
        assign_tiles(left, *_TILE)
        .join(assign_tiles(right, *reversed(_TILE)), [on, *_TILE])
        .drop(*_TILE)
    )


@dataclass(frozen=True, eq=False)
class Lookup:
    """A reusable join strategy, chosen once for given input rows and a given lookup table size."""

    keys: Sequence[str]
    null_safe: bool = False
    broadcast: bool = False
    wanted_keys: DataFrame | None = None
    salt: Salt | None = None

    @classmethod
    def choose(
        cls, keys_df: DataFrame, table_bytes: int, null_safe: bool = False
    ) -> "Lookup":
        """Choose a broadcast for a small table, a prefilter for a small key set, or else salting."""
        keys = keys_df.columns
        threshold = get_broadcast_threshold(keys_df)
        if table_bytes <= threshold:
            return cls(keys, null_safe, broadcast=True)
        if estimate_size_bytes(keys_df) <= min(
            threshold, table_bytes // PREFILTER_RATIO
        ):
            return cls(keys, null_safe, wanted_keys=keys_df.distinct())
        return cls(keys, null_safe, salt=Salt.for_hot_keys(keys_df))

    def join(self, df: DataFrame, table: DataFrame, how: str = "left") -> DataFrame:
        """Join using the chosen strategy. The result always has the same rows as a plain join."""
        if how not in ("left", "inner", "semi", "anti"):
            raise ValueError(f"a lookup cannot be a {how} join")
        if self.broadcast:
            return self._equi_join(df, F.broadcast(table), how)
        if self.wanted_keys is not None:
            table = self._equi_join(table, F.broadcast(self.wanted_keys), "semi")
        if self.salt is None:
            return self._equi_join(df, table, how)
        salted = df.withColumn(_SALT, self.salt.of_row())
        replicated = table.withColumn(_SALT, F.explode(self.salt.all_of_key()))
        return self._equi_join(salted, replicated, how, _SALT).drop(_SALT)

    def _equi_join(
        self, left: DataFrame, right: DataFrame, how: str, *extra_keys: str
    ) -> DataFrame:
        join_keys = [*self.keys, *extra_keys]
        if not self.null_safe:
            return left.join(right, join_keys, how)
        aliases = {key: f"_right_{key}" for key in join_keys}
        conditions = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
        ]
        return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
            *aliases.values()
        )
