"""Parsers for ``::``-delimited rating and catalogue files.

Parsing uses only built-in expressions, so it runs in the scan stage and a malformed line cannot
fail the job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.sources import files, schemas

# Line formats: user_id::item_id::rating::epoch seconds, and item_id::title::genres.
DELIMITER = "::"
RATING_LINE_PATTERN = (
    r"\A[0-9]{1,18}::[0-9]{1,18}::[0-9]{1,2}(\.[0-9]+)?::[0-9]{1,10}\z"
)
ITEM_ID_PATTERN = r"\A[0-9]{1,18}\z"

ACCEPTED = "accepted"
BLANK = "blank"
WRONG_FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read text files or a ``.parquet`` table of lines as ``line`` and a sortable ``position``."""
    if files.is_parquet(location):
        parquet_df = spark.read.schema(schemas.LINES).parquet(location)
        return parquet_df.select(
            "line", F.struct("file_name", "line_no").alias("position")
        )
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("sequence"),
    )
    text_df = spark.read.schema("line string").text(location)
    return text_df.select("line", position.alias("position"))


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``status`` and the four rating columns, which are null unless accepted."""
    trimmed_line = F.trim("line")
    fields = F.split(trimmed_line, DELIMITER)
    status = (
        F.when(trimmed_line.rlike(RATING_LINE_PATTERN), ACCEPTED)
        .when(trimmed_line == "", BLANK)
        .when(F.size(fields) != len(schemas.RATING_COLUMNS), WRONG_FIELD_COUNT)
        .otherwise(BAD_VALUE)
    )
    valid_fields = F.col("_fields")
    typed_cols = {
        "user_id": valid_fields[0].try_cast("long"),
        "item_id": valid_fields[1].try_cast("long"),
        "rating": valid_fields[2].try_cast("double"),
        "rated_at": F.timestamp_seconds(valid_fields[3].try_cast("long")),
    }
    return (
        lines_df.withColumn("status", status)
        .withColumn("_fields", F.when(is_accepted(), fields))
        .withColumns(typed_cols)
        .drop("_fields")
    )


def split_item_lines(lines_df: DataFrame) -> DataFrame:
    """Split lines into ``id_text``, ``title`` and ``genres``. Missing fields are empty strings."""
    field_names = ("id_text", "title", "genres")
    fields = F.split("line", DELIMITER, len(field_names))
    return lines_df.withColumns(
        {
            name: F.coalesce(F.get(fields, i), F.lit(""))
            for i, name in enumerate(field_names)
        }
    )


def parse_item_lines(lines_df: DataFrame) -> DataFrame:
    """Split catalogue lines and add ``status`` and ``item_id``, which is null if invalid."""
    trimmed_id = F.trim("id_text")
    status = (
        F.when(F.col("item_id").isNotNull(), ACCEPTED)
        .when(F.trim("line") == "", BLANK)
        .otherwise(BAD_VALUE)
    )
    return (
        split_item_lines(lines_df)
        .withColumn(
            "item_id",
            F.when(trimmed_id.rlike(ITEM_ID_PATTERN), trimmed_id.try_cast("long")),
        )
        .withColumn("status", status)
    )


def is_accepted() -> Column:
    """Return a predicate matching lines that parsed successfully."""
    return F.col("status") == ACCEPTED


def is_rejected() -> Column:
    """Return a predicate matching lines that are neither accepted nor blank."""
    return ~F.col("status").isin(ACCEPTED, BLANK)


def line_counts() -> list[Column]:
    """Return aggregate expressions that count blank, accepted and rejected lines."""
    return [
        F.count_if(F.col("status") == BLANK).alias("n_blank"),
        F.count_if(is_accepted()).alias("n_accepted"),
        F.count_if(is_rejected()).alias("n_rejected"),
    ]


def get_accepted_ratings(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the accepted rating lines as typed rows, without deduplicating."""
    return parsed_df.where(is_accepted()).select(*extra_cols, *schemas.RATING_COLUMNS)


def get_rejected_lines(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the untrimmed text and rejection reason of each rejected line."""
    reason = F.col("status").alias("reason")
    bad_line = F.col("line").alias("bad_line")
    return parsed_df.where(is_rejected()).select(*extra_cols, reason, bad_line)


def get_latest_items(parsed_df: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate accepted catalogue lines by item and ``group_cols``, keeping the last line."""
    latest_record = F.max_by(F.struct("title", "genres"), "position").alias("last")
    return (
        parsed_df.where(is_accepted())
        .groupBy(*group_cols, "item_id")
        .agg(latest_record)
        .select(*group_cols, "item_id", "last.*")
    )
