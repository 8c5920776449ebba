"""Build and store development, validation, training and test sets from delimited files."""

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.operators.holdout import (
    SAMPLE_SPECS,
    UNSEEN_FLAGS,
    Splits,
    union_split_keys,
    find_unseen_values,
)
from stargauge.operators.joins import enrich_with_catalogue, stack
from stargauge.operators.profiles import count_distinct_with_null
from stargauge.operators.sampling import hash_bucket_columns
from stargauge.plans.loading import count_lines, read_delivery
from stargauge.session import create_local_df
from stargauge.sources import delimited, files, schemas, snapshots

SUBSETS = ("dev", "validation", "train", "test")
TRAINING_SUBSETS = {"validation": "dev", "test": "train"}

_INPUTS_FILE = "inputs.json"
_SCHEMAS = {
    "rating_lines": ", ".join(
        [
            "status string",
            schemas.RATINGS,
            *(f"{spec.ticket} int" for spec in SAMPLE_SPECS),
        ]
    ),
    "catalogue": schemas.CATALOGUE,
    **dict.fromkeys(SUBSETS, schemas.FACTS),
}


class DataCheckError(RuntimeError):
    """Raised when the stored datasets violate an invariant that the analysis relies on."""


@dataclass(frozen=True)
class PreparedData:
    """The tables written by :func:`prepare`. Each of the ``SUBSETS`` has all six fact columns."""

    ratings: DataFrame
    catalogue: DataFrame
    subsets: dict[str, DataFrame]

    def sizes(self) -> DataFrame:
        """Return summary statistics for the full ``facts`` table and for each subset.

        Includes the row count, distinct user, item and genre string counts, and the mean rating.
        """
        tables = {
            "facts": enrich_with_catalogue(self.ratings, self.catalogue),
            **self.subsets,
        }
        counts = {
            "n_rows": F.count("*"),
            "n_users": F.count_distinct("user_id"),
            "n_items": F.count_distinct("item_id"),
            "n_genres": count_distinct_with_null("genres"),
        }
        aggregations = {**counts, "mean_rating": F.avg("rating")}
        stats = (
            stack(tables, "subset")
            .groupBy("subset")
            .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        )
        subset_names = create_local_df(
            self.ratings.sparkSession, zip(tables), "subset string"
        )
        return subset_names.join(stats, "subset", "left").fillna(0, list(counts))

    def check_coverage(self) -> None:
        """Raise if any held-out user, item or genre string is missing from its training set."""
        keys = list(UNSEEN_FLAGS)
        unseen = {
            name: find_unseen_values(
                union_split_keys(self.subsets[name], self.subsets[training_name], keys),
                keys,
            )
            for name, training_name in TRAINING_SUBSETS.items()
        }
        if counts := dict(stack(unseen, "subset").groupBy("subset").count().collect()):
            raise DataCheckError(f"held-out keys without training rows: {counts}")


def prepare(
    spark: SparkSession,
    ratings_path: str,
    catalogue_path: str,
    output: str,
    archive_path: str | None = None,
) -> PreparedData:
    """Parse both inputs, create both holdout splits and write all tables under ``output``.

    Writes the four subsets, the parsed ``rating_lines`` (including rejected lines), the
    ``catalogue`` and the ``line_counts`` of both inputs. If ``archive_path`` is set, the input
    paths name archive members.

    Resuming an interrupted run writes only the unpublished tables. The splits depend only on the
    ratings, so existing and new tables are always consistent. Raises :class:`DataCheckError` if any
    input file has changed since the earlier run.
    """

    def find_unpublished(table_names: Iterable[str]) -> list[str]:
        return [
            name
            for name in table_names
            if not snapshots.is_published(spark, files.join_path(output, name))
        ]

    input_paths = [ratings_path, catalogue_path]
    digests = [
        files.fingerprint(spark, source)
        for source in ([archive_path] if archive_path else input_paths)
    ]
    parsed = {}
    # line_counts is written after the parsed tables, so it is the completion marker for parsing.
    if find_unpublished(["line_counts"]):
        rating_lines, item_lines = read_delivery(spark, *input_paths, archive_path)
        parsed["rating_lines"] = rating_lines.withColumns(
            hash_bucket_columns(*SAMPLE_SPECS)
        )
        parsed["catalogue"] = delimited.get_latest_items(item_lines)
    _register_inputs(
        spark,
        output,
        json.dumps(
            {"inputs": input_paths, "archives": archive_path, "digests": digests}
        ),
    )
    snapshots.write_tables(
        {name: parsed[name] for name in find_unpublished(parsed)}, output
    )

    ratings, catalogue = read_prepared(spark, output)
    splits = Splits(ratings)
    tables = {
        name: enrich_with_catalogue(getattr(splits, name), catalogue)
        for name in find_unpublished(SUBSETS)
    }
    if parsed:
        tables["line_counts"] = count_lines(
            _read(spark, output, "rating_lines"), item_lines
        )
    snapshots.write_tables(tables, output)

    subsets = {name: _read(spark, output, name) for name in SUBSETS}
    prepared = PreparedData(ratings.select(*schemas.RATING_COLUMNS), catalogue, subsets)
    prepared.check_coverage()
    return prepared


def is_prepared(spark: SparkSession, output: str) -> bool:
    """Return whether :func:`prepare` has written its parsed inputs under ``output``."""
    return snapshots.is_published(spark, files.join_path(output, "line_counts"))


def read_prepared(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """Read the ratings (with hash bucket columns) and the catalogue written by :func:`prepare`."""
    lines, catalogue = (
        _read(spark, output, name) for name in ("rating_lines", "catalogue")
    )
    return (
        delimited.get_accepted_ratings(lines, *(spec.ticket for spec in SAMPLE_SPECS)),
        catalogue,
    )


def _read(spark: SparkSession, output: str, name: str) -> DataFrame:
    return snapshots.read_table(spark, files.join_path(output, name), _SCHEMAS[name])


def _register_inputs(spark: SparkSession, output: str, manifest: str) -> None:
    """Record the input manifest on the first run, and raise if a later run's inputs differ."""
    location = files.join_path(output, "inputs")
    if not snapshots.is_published(spark, location):
        with snapshots.new_version(spark, location) as version_dir:
            files.write_text(
                spark, files.join_path(version_dir, _INPUTS_FILE), manifest
            )
    version_dir = snapshots.get_current_version(spark, location)
    stored_manifest = files.read_text(spark, files.join_path(version_dir, _INPUTS_FILE))
    if stored_manifest != manifest:
        raise DataCheckError(
            f"{output} was prepared from other inputs: {stored_manifest}"
        )
