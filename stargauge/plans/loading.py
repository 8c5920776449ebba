"""Load delimited files and zip archives into typed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.operators.joins import enrich_with_catalogue, lookup, stack
from stargauge.operators.sampling import SampleSpec, hash_bucket_columns
from stargauge.session import run_concurrently
from stargauge.sources import archives, delimited
from stargauge.sources.schemas import FACT_COLUMNS, RATING_COLUMNS
from stargauge.sources.scratch import materialize
from stargauge.sources.sizing import ensure_parallelism
from stargauge.sources.snapshots import Tables, write_tables

RATINGS_MEMBER = "export/ratings.dat"
CATALOGUE_MEMBER = "export/movies.dat"


def load_ratings(spark: SparkSession, source: str, output: str) -> Tables:
    """Load the files at ``source`` into ``ratings``, writing rejected lines to ``quarantine``."""
    parsed = materialize(compact_rating_lines(delimited.read_lines(spark, source)))
    tables = {
        "ratings": delimited.get_accepted_ratings(parsed),
        "quarantine": delimited.get_rejected_lines(parsed),
    }
    return write_tables(tables, output)


def load_items(spark: SparkSession, source: str, output: str) -> Tables:
    """Load the catalogue files at ``source`` into ``items``, one row per line."""
    parsed = delimited.parse_item_lines(delimited.read_lines(spark, source))
    return write_tables({"items": parsed.select("item_id", "title", "genres")}, output)


def load_facts(
    spark: SparkSession, ratings_path: str, catalogue_path: str, output: str
) -> Tables:
    """Write ``facts`` (ratings enriched with title and genres) and the inputs' ``line_counts``."""
    item_lines = delimited.parse_item_lines(delimited.read_lines(spark, catalogue_path))
    rating_lines, catalogue = run_concurrently(
        spark,
        lambda: materialize(
            compact_rating_lines(delimited.read_lines(spark, ratings_path))
        ),
        lambda: materialize(delimited.get_latest_items(item_lines)),
    )
    tables = {
        "facts": enrich_with_catalogue(
            delimited.get_accepted_ratings(rating_lines), catalogue
        ),
        "line_counts": count_lines(rating_lines, item_lines),
    }
    return write_tables(tables, output)


def load_exports(
    spark: SparkSession,
    archive_path: str,
    output: str,
    ratings_member: str = RATINGS_MEMBER,
    catalogue_member: str = CATALOGUE_MEMBER,
) -> Tables:
    """Load a directory of zip exports into ``facts``, listing unusable archives in ``skipped``.

    Film metadata differs between sites, so each rating gets title and genres from its own archive.
    """
    archives_df = archives.read_archives(spark, archive_path)
    members = archives.extract_members(archives_df, [ratings_member, catalogue_member])
    rating_lines = delimited.parse_rating_lines(members.lines(ratings_member))
    item_lines = delimited.parse_item_lines(members.lines(catalogue_member))
    facts = lookup(
        delimited.get_accepted_ratings(rating_lines, "archive_name"),
        materialize(delimited.get_latest_items(item_lines, "archive_name")),
        ["item_id", "archive_name"],
    )
    tables = {
        "facts": facts.select("archive_name", *FACT_COLUMNS),
        "skipped": members.skipped(),
    }
    return write_tables(tables, output)


def pool_exports(
    spark: SparkSession,
    archive_path: str,
    output: str,
    ratings_member: str = RATINGS_MEMBER,
    catalogue_member: str = CATALOGUE_MEMBER,
) -> DataFrame:
    """Combine the ratings from all valid exports, each with the ``genres`` from its own archive.

    Writes the ``skipped`` archive list and the valid archives' ``line_counts`` under ``output``.
    """
    archives_df = archives.read_archives(spark, archive_path)
    members = archives.extract_members(archives_df, [ratings_member, catalogue_member])
    item_lines = delimited.parse_item_lines(members.lines(catalogue_member))
    rating_lines, genres = run_concurrently(
        spark,
        lambda: materialize(
            compact_rating_lines(members.lines(ratings_member), "archive_name")
        ),
        lambda: materialize(
            delimited.get_latest_items(item_lines, "archive_name").drop("title")
        ),
    )
    audit_tables = {
        "skipped": members.skipped(),
        "line_counts": count_lines(rating_lines, item_lines),
    }
    write_tables(audit_tables, output)
    ratings = delimited.get_accepted_ratings(rating_lines, "archive_name")
    return lookup(ratings, genres, ["item_id", "archive_name"]).select(
        *RATING_COLUMNS, "genres"
    )


def load_delivery(
    spark: SparkSession,
    ratings_path: str,
    catalogue_path: str,
    output: str,
    archive_path: str | None = None,
    sample_specs: Sequence[SampleSpec] = (),
) -> tuple[DataFrame, DataFrame]:
    """Load the ratings and the catalogue using :func:`read_delivery`.

    Both are parsed once and materialized, and the ratings get a hash bucket column for each of the
    ``sample_specs``. Writes ``line_counts`` under ``output``.
    """
    parsed_ratings, item_lines = read_delivery(
        spark, ratings_path, catalogue_path, archive_path
    )
    rating_lines, items = run_concurrently(
        spark,
        lambda: materialize(
            parsed_ratings.withColumns(hash_bucket_columns(*sample_specs))
        ),
        lambda: materialize(delimited.get_latest_items(item_lines)),
    )
    write_tables({"line_counts": count_lines(rating_lines, item_lines)}, output)
    return (
        delimited.get_accepted_ratings(
            rating_lines, *(spec.ticket for spec in sample_specs)
        ),
        items,
    )


def read_delivery(
    spark: SparkSession,
    ratings_path: str,
    catalogue_path: str,
    archive_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read and parse rating and catalogue lines from files or zip archives.

    If ``archive_path`` is set, the input paths name archive members. Archives are ordered by name,
    and any unusable archive raises ``ValueError``.
    """
    if archive_path is None:
        lines = [
            delimited.read_lines(spark, source)
            for source in (ratings_path, catalogue_path)
        ]
    else:
        archives_df = archives.read_archives(spark, archive_path)
        members = archives.extract_members(archives_df, [ratings_path, catalogue_path])
        if (skipped := members.skipped().take(3)) or members.chunks.isEmpty():
            raise ValueError(
                f"cannot read {ratings_path} and {catalogue_path} in {archive_path}: {dict(skipped)}"
            )
        position = F.struct("archive_name", "position")
        lines = [
            members.lines(member).withColumn("position", position)
            for member in (ratings_path, catalogue_path)
        ]
    return compact_rating_lines(lines[0]), delimited.parse_item_lines(lines[1])


def compact_rating_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse rating lines into a compact form for reuse. Only rejected lines keep their raw text."""
    parsed = delimited.parse_rating_lines(
        ensure_parallelism(lines.select(*extra_columns, "line"))
    )
    rejected_text = F.when(delimited.is_rejected(), F.col("line")).alias("line")
    return parsed.select(*extra_columns, "status", *RATING_COLUMNS, rejected_text)


def count_lines(rating_lines: DataFrame, item_lines: DataFrame) -> DataFrame:
    """Count the blank, accepted and rejected lines in each parsed ``input``."""
    inputs = {"ratings": rating_lines, "catalogue": item_lines}
    counts = {
        name: lines.agg(*delimited.line_counts()) for name, lines in inputs.items()
    }
    return stack(counts, "input")
