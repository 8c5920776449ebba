"""Parquet tables with exactly-once streaming writes whose cost scales with the batch size.

Each micro-batch is published as a separate part, so a batch replayed after a restart replaces its
earlier attempt. Parts are combined on read, for example by summing totals or by keeping the latest
row per key. Every eight parts that span the same number of batches are compacted into one, which
keeps both the part count and the write amplification logarithmic.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stargauge.session import create_local_df
from stargauge.sources import files, snapshots

Combiner = Callable[[DataFrame], DataFrame]

PARTS_PER_MERGE = 8


def sum_by(*keys: str) -> Combiner:
    """Return a combiner that groups by ``keys`` and sums all other columns."""

    def combine(rows: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in rows.columns if name not in keys)
        return rows.groupBy(*keys).agg(*sums)

    return combine


def latest_by(*keys: str, order: tuple[str, ...]) -> Combiner:
    """Return a combiner that keeps the latest row per key by ``order``. Nulls sort lowest."""

    def combine(rows: DataFrame) -> DataFrame:
        value_columns = [name for name in rows.columns if name not in (*keys, *order)]
        latest = rows.groupBy(*keys).agg(
            F.max(F.struct(*order, *value_columns)).alias("latest")
        )
        return latest.select(*keys, "latest.*").select(*rows.columns)

    return combine


def concatenated(rows: DataFrame) -> DataFrame:
    """Return all rows unchanged. This is the combiner for append-only tables."""
    return rows


class BatchTable:
    """A table written by a single streaming query."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        combiner: Combiner = concatenated,
        parts_per_merge: int = PARTS_PER_MERGE,
    ):
        self._spark = spark
        self._location = location
        self._schema = schema
        self._combine = combiner
        self._parts_per_merge = parts_per_merge
        self._made: list[tuple[int, files.ManagedFolder]] = []
        self._superseded: list[files.ManagedFolder] = []

    def commit(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Publish a micro-batch and return its rows read back from storage."""
        committed = self._publish(rows, batch_id, batch_id)
        n_batches = 1
        while (batch_id + 1) % (n_batches * self._parts_per_merge) == 0:
            n_batches *= self._parts_per_merge
        first_batch = batch_id + 1 - n_batches
        # If the batch is being replayed, an earlier attempt may already have compacted the parts.
        if n_batches > 1 and not snapshots.is_published(
            self._spark, self._part(first_batch, batch_id)
        ):
            self._merge(first_batch, batch_id)
        return committed

    def read(self, first_batch: int = 0) -> DataFrame:
        """Read the table as of the last published batch."""
        return self._combine(self.read_parts(first_batch))

    def read_parts(self, first_batch: int = 0) -> DataFrame:
        """Read the parts without combining them, so that callers can filter by key first."""
        # Paths sort by first batch, last batch and attempt, so the entry retained for each first
        # batch is the latest attempt of the widest batch range.
        latest_parts = {}
        for version in snapshots.list_committed_versions(
            self._spark, files.join_path(self._location, "*")
        ):
            start, end = map(int, version.split("/")[-2].split("-"))
            latest_parts[start] = end, version
        part_paths = []
        last_covered_batch = first_batch - 1
        for start, (end, version) in latest_parts.items():
            if start > last_covered_batch:
                part_paths.append(version)
                last_covered_batch = end
        if not part_paths:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*part_paths)

    def _merge(self, first_batch: int, last_batch: int) -> None:
        """Compact the parts in a batch range into one.

        Superseded parts created by this run are not deleted until the next compaction, to avoid
        breaking in-flight reads.
        """
        obsolete = self._superseded
        self._superseded = [
            folder for start, folder in self._made if start >= first_batch
        ]
        self._made = [
            (start, folder) for start, folder in self._made if start < first_batch
        ]
        self._publish(self.read(first_batch), first_batch, last_batch)
        for folder in obsolete:
            folder.remove()

    def _publish(self, rows: DataFrame, first_batch: int, last_batch: int) -> DataFrame:
        location = self._part(first_batch, last_batch)
        if not files.exists(self._spark, location):
            self._made.append((first_batch, files.ManagedFolder(self._spark, location)))
        snapshots.write_table(rows.to(StructType.fromDDL(self._schema)), location)
        return snapshots.read_table(self._spark, location, self._schema)

    def _part(self, first_batch: int, last_batch: int) -> str:
        return files.join_path(self._location, f"{first_batch:010d}-{last_batch:010d}")
