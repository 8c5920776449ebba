"""Versioned outputs with atomic commits, so readers never see partial writes.

An output is a folder of numbered versions. A version is committed by writing a marker file last,
and readers use the latest committed version. A failed job therefore leaves the previous version
readable, and existing data is never overwritten or deleted. Concurrent writers are not supported.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stargauge.session import run_concurrently
from stargauge.sources import files

Tables = dict[str, DataFrame]

COMMIT_MARKER = "_COMPLETE"
VERSION_DIGITS = 8
VERSION_GLOB = "v" + "[0-9]" * VERSION_DIGITS


def list_committed_versions(spark: SparkSession, location: str) -> list[str]:
    """Return the committed version folders, oldest first. ``location`` may be a glob pattern."""
    markers = files.glob_paths(
        spark, files.join_path(location, VERSION_GLOB, COMMIT_MARKER)
    )
    return [marker.removesuffix(f"/{COMMIT_MARKER}") for marker in markers]


def is_published(spark: SparkSession, location: str) -> bool:
    """Return whether the output has a committed version."""
    return bool(list_committed_versions(spark, location))


def get_current_version(spark: SparkSession, location: str) -> str:
    """Return the folder of the latest committed version."""
    versions = list_committed_versions(spark, location)
    if not versions:
        raise FileNotFoundError(f"{location} holds no finished version")
    return versions[-1]


@contextmanager
def new_version(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a new version folder and commit it if the block exits without an error."""
    all_versions = files.glob_paths(spark, files.join_path(location, VERSION_GLOB))
    next_version = int(all_versions[-1][-VERSION_DIGITS:]) + 1 if all_versions else 1
    folder = files.join_path(location, f"v{next_version:0{VERSION_DIGITS}d}")
    yield folder
    files.write_text(spark, files.join_path(folder, COMMIT_MARKER), "")


def write_table(rows: DataFrame, location: str) -> DataFrame:
    """Commit ``rows`` as a new version of the table and read them back."""
    with new_version(rows.sparkSession, location) as folder:
        return write_parquet(rows, folder)


def write_tables(tables: Mapping[str, DataFrame], output: str) -> Tables:
    """Commit a new version of each table at ``output/<name>`` and read them back."""
    return _write_concurrently(write_table, tables, output)


def write_parts(tables: Mapping[str, DataFrame], folder: str) -> Tables:
    """Write several tables to one version folder so that they are committed atomically."""
    return _write_concurrently(write_parquet, tables, folder)


def write_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``folder`` must not already exist."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def read_table(
    spark: SparkSession, location: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the latest committed version of a table written by :func:`write_table`."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(get_current_version(spark, location))


def _write_concurrently(
    write_fn: Callable[[DataFrame, str], DataFrame],
    tables: Mapping[str, DataFrame],
    folder: str,
) -> Tables:
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_fn, df, files.join_path(folder, name))
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))
