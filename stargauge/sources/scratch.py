"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts lineage, outlives any executor, is read column by column and has a size that
joins can check. Everything lives in one new folder per application, which goes when it ends.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stargauge.session import temporary_defaults
from stargauge.sources import files

# Keys and fitted values have high cardinality, so dictionary encoding would only add overhead and
# mask the true data size.
WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
COMPACT_OPTIONS = WRITE_OPTIONS | {
    "parquet.enable.dictionary": "true",
    "compression": "zstd",
}
SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_application_folders: dict[str, files.ManagedFolder] = {}
_materialized_folders: WeakKeyDictionary[DataFrame, files.ManagedFolder] = (
    WeakKeyDictionary()
)
_scratch_scope: ContextVar[files.ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. Only local mode has a default."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).absolute().as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch folder."""
    parent = _scratch_scope.get() or _get_application_folder(spark)
    return files.join_path(parent.location, f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Required for long-running jobs."""
    folder = files.ManagedFolder(spark, new_scratch_path(spark, "scope"))
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``rows`` to scratch and read them back. Use ``compact`` for low-cardinality data."""
    spark = rows.sparkSession
    options = COMPACT_OPTIONS if compact else WRITE_OPTIONS
    folder = files.ManagedFolder(spark, new_scratch_path(spark, "table"))
    rows.write.options(**options).mode("append").parquet(folder.location)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.location)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def is_materialized(rows: DataFrame) -> bool:
    """Return whether this DataFrame instance came from :func:`materialize`."""
    return rows in _materialized_folders


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialize`. They must not be read again.

    Other DataFrames are ignored, so a loop can safely release its initial input.
    """
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Clean up shuffle files after each write instead of waiting for garbage collection."""
    return temporary_defaults(spark, SHUFFLE_CLEANUP)


def _get_application_folder(spark: SparkSession) -> files.ManagedFolder:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            location = files.join_path(
                get_scratch_root(spark), f"stargauge-{uuid.uuid4().hex}"
            )
            _application_folders[app_id] = files.ManagedFolder(spark, location)
            _application_folders[app_id].remove_at_exit()
        return _application_folders[app_id]
