"""Read named members directly from a directory of zip archives."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.session import create_local_df
from stargauge.sources import files, schemas, stores, unzip
from stargauge.sources.scratch import materialize

# Pickle these modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(stores)
cloudpickle.register_pickle_by_value(unzip)

# Spark loads each file into memory, which suits many small files. Larger files are streamed,
# one task per file.
MAX_IN_MEMORY_BYTES = 256 << 20
# Maximum file size that Spark can read into a single binary value.
MAX_BINARY_BYTES = 2**31 - 1


def read_archives(
    spark: SparkSession, location: str, max_whole: int = MAX_IN_MEMORY_BYTES
) -> DataFrame:
    """Read ``archive_name`` and ``content`` from a ``.parquet`` table, zip file or zip directory.

    Returns one row per ``.zip`` file (case-insensitive). Files larger than ``max_whole`` bytes get
    a ``uri`` instead of content and are streamed by a task using the session's settings. If Arrow
    cannot be configured for the filesystem, Spark reads the file itself, up to
    ``MAX_BINARY_BYTES``.
    """
    if files.is_parquet(location):
        return spark.read.schema(schemas.ARCHIVES).parquet(location)
    zip_files_df = spark.read.load(
        location, "binaryFile", pathGlobFilter="*.[zZ][iI][pP]"
    )
    path_col = F.col("_metadata.file_path").alias("path")
    is_large = F.col("length") > max_whole
    # Resolving mounted paths requires the mount table, which only the driver can query.
    large_files = zip_files_df.where(is_large).select(path_col, "length").collect()
    uris = files.resolve_physical_uris(spark, [file.path for file in large_files])
    streamed_files = [
        (file.path, uri)
        for file, uri in zip(large_files, uris, strict=True)
        if urlsplit(uri).scheme in stores.CONFIGURABLE_SCHEMES
        or file.length > MAX_BINARY_BYTES
    ]
    in_memory_df = zip_files_df.where(
        ~path_col.isin([path for path, _ in streamed_files])
    ).select(path_col, "content")
    # Spark lists empty files as inputs but returns no rows for them.
    is_same_file = F.expr("replace(listed, ':///', ':/') = replace(path, ':///', ':/')")
    empty_files_df = (
        files.list_input_files(zip_files_df)
        .toDF("listed")
        .join(zip_files_df.select(path_col), is_same_file, "anti")
    )
    archives_df = in_memory_df.union(empty_files_df.select("listed", F.lit(b"")))
    if streamed_files:
        streamed_df = create_local_df(
            spark, streamed_files, "path string, uri string"
        ).repartition(len(streamed_files))
        archives_df = archives_df.unionByName(streamed_df, allowMissingColumns=True)
    file_name = F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B"))
    return archives_df.select(
        F.url_decode(file_name).alias("archive_name"), *archives_df.columns[1:]
    )


@dataclass(frozen=True)
class ArchiveMembers:
    """Decompressed archive members, stored as text chunks of about 1 MB."""

    chunks: DataFrame

    def lines(self, member: str) -> DataFrame:
        """Return ``archive_name``, ``line`` and ``position`` for a member in all valid archives."""
        lines = F.split(F.regexp_replace("text", r"\r?\n\z", ""), r"\r?\n")
        return (
            self.chunks.where(F.col("member") == member)
            .select(
                "archive_name", "chunk_no", F.posexplode(lines).alias("offset", "line")
            )
            .select(
                "archive_name", "line", F.struct("chunk_no", "offset").alias("position")
            )
        )

    def skipped(self) -> DataFrame:
        """Return archives that are unreadable or missing a member, each with a ``reason``."""
        skipped_df = self.chunks.where(F.col("problem").isNotNull())
        return skipped_df.select("archive_name", F.col("problem").alias("reason"))


def extract_members(
    archives_df: DataFrame, members: Sequence[str], chunk_bytes: int = unzip.CHUNK_BYTES
) -> ArchiveMembers:
    """Decompress the named members from every archive that contains all of them.

    DEFLATE is not splittable, so a single task streams each member. The chunks are then
    repartitioned across the cluster so that even one very large archive is parsed in parallel.
    Corrupt archives are skipped, whereas storage errors fail the task.
    """
    prefixes = stores.SETTING_PREFIXES if "uri" in archives_df.columns else ()
    settings = files.get_hadoop_settings(archives_df.sparkSession, prefixes)
    chunks_df = archives_df.mapInArrow(
        lambda batches: unzip.decompress_archives(
            batches, members, chunk_bytes, settings
        ),
        unzip.CHUNK_SCHEMA,
    )
    return ArchiveMembers(
        materialize(chunks_df.repartition("archive_name", "chunk_no"))
    )
