"""A versioned merge-on-read table that supports upserts by key.

Each version holds a full snapshot (``rows``) or a delta from the previous version (``changes``).
Reads merge the deltas into the latest full snapshot. Once enough deltas accumulate, the next write
compacts them into a new full snapshot.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.sources import files, snapshots

ROWS, CHANGES = "rows", "changes"
# Compact after this many deltas, or once they exceed this fraction of the base snapshot's size.
MAX_LAYERS = 64
MAX_CHANGED_SHARE = 0.5


@dataclass(frozen=True)
class LayeredTable:
    """A table with one row per key. Writes take a folder from :func:`snapshots.new_version`."""

    spark: SparkSession
    location: str
    schema: str
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Read the table as of the latest committed version."""
        base_path, *delta_paths = self._folders()
        base_df = self.spark.read.schema(self.schema).parquet(base_path)
        if not delta_paths:
            return base_df
        # Version paths sort chronologically, so the greatest path holds the latest record.
        latest = F.max_by(F.struct(*base_df.columns), "_metadata.file_path").alias(
            "newest"
        )
        delta_df = self.spark.read.schema(self.schema).parquet(*delta_paths)
        return upsert(
            base_df,
            delta_df.groupBy(*self.keys).agg(latest).select("newest.*"),
            self.keys,
        )

    def write_all(self, df: DataFrame, folder: str) -> DataFrame:
        """Write ``df`` as a full snapshot in a new version and read it back."""
        return snapshots.write_parquet(df, files.join_path(folder, ROWS))

    def write_changes(self, df: DataFrame, folder: str) -> DataFrame:
        """Upsert ``df`` in a new version, compacting if needed, and return the written delta."""
        base_size, *delta_sizes = (
            files.get_total_bytes(self.spark, path) for path in self._folders()
        )
        delta_df = snapshots.write_parquet(df, files.join_path(folder, CHANGES))
        if (
            len(delta_sizes) >= MAX_LAYERS
            or sum(delta_sizes) > MAX_CHANGED_SHARE * base_size
        ):
            self.write_all(upsert(self.read(), delta_df, self.keys), folder)
        return delta_df

    def _folders(self) -> list[str]:
        """Return the path of the latest full snapshot, followed by those of all later deltas."""
        delta_paths = []
        for version in reversed(
            snapshots.list_committed_versions(self.spark, self.location)
        ):
            if files.exists(self.spark, files.join_path(version, ROWS)):
                return [files.join_path(version, ROWS), *delta_paths]
            delta_paths.append(files.join_path(version, CHANGES))
        raise FileNotFoundError(f"{self.location} holds no finished version")


def upsert(base_df: DataFrame, delta_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``delta_df`` into ``base_df`` on ``keys``, replacing matches and inserting new rows."""
    unchanged_df = base_df.join(delta_df, list(keys), "anti").select(*base_df.columns)
    return unchanged_df.union(delta_df.select(*base_df.columns))
