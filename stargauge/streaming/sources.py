"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

MAX_BYTES_PER_BATCH = 64 << 30
# By default, Spark ignores files that are more than a week older than the newest file.
MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with an explicit schema."""
    # Spark treats a plain path as a directory, whereas a glob pattern can also match a single file.
    parent, slash, name = location.rstrip("/").rpartition("/")
    return _build_stream_reader(spark, schema, files_per_batch).parquet(
        f"{parent}{slash}{{{name}}}"
    )


def read_text_stream(
    spark: SparkSession, directory: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of text files as a stream with ``file_name`` and ``line`` columns."""
    lines = _build_stream_reader(spark, "line string", files_per_batch).text(directory)
    return lines.select("_metadata.file_name", "line")


def _build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
