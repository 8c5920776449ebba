"""Aggregate a DataFrame by several keys in a single pass using grouping sets."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.session import run_concurrently
from stargauge.sources.scratch import materialize, release


def aggregate_by_each_key(
    df: DataFrame, keys: Sequence[str], **aggregations: Column
) -> dict[str, DataFrame]:
    """Return one materialized table of ``aggregations`` per key. Nulls form their own group."""
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    if len(keys) < 2:
        return {key: materialize(df.groupBy(key).agg(*agg_exprs)) for key in keys}
    grouping_flags = [(F.grouping(key) == 0).alias(f"_by_{key}") for key in keys]
    combined = materialize(
        df.groupingSets([[key] for key in keys], *keys).agg(*agg_exprs, *grouping_flags)
    )
    per_key_dfs = (
        combined.where(F.col(f"_by_{key}")).select(key, *aggregations) for key in keys
    )
    # Materialize each table separately so downstream joins get an accurate size estimate for it.
    tables = run_concurrently(
        df.sparkSession, *(partial(materialize, key_df) for key_df in per_key_dfs)
    )
    release(combined)
    return dict(zip(keys, tables, strict=True))
