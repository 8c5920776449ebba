"""Merge an incoming batch into stored ratings, a stored catalogue or a saved item model.

Every job atomically publishes a new version of its table. An interrupted job leaves the previous
version readable, and reapplying the same batch changes no values. Ratings are stored in a layered
table, so a batch writes only the changed ratings instead of rewriting the history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.models.bias import DEFAULT_STRENGTH, ITEM, BiasModel, rating_totals
from stargauge.operators import upserts
from stargauge.sources import files, schemas, snapshots
from stargauge.sources.layered import LayeredTable
from stargauge.sources.scratch import materialize

TOTALS_SCHEMA = "item_id bigint, n bigint, total double"


def get_ratings_table(spark: SparkSession, location: str) -> LayeredTable:
    """Return a handle to the table that :func:`store_ratings` creates at ``location``."""
    return LayeredTable(spark, location, schemas.RATINGS, schemas.PAIR)


def store_ratings(ratings: DataFrame, location: str) -> DataFrame:
    """Initialize a table with the latest rating per user and item."""
    table = get_ratings_table(ratings.sparkSession, location)
    with snapshots.new_version(table.spark, location) as version_dir:
        return table.write_all(upserts.latest_ratings(ratings), version_dir)


def merge_into_ratings(incoming: DataFrame, location: str) -> DataFrame:
    """Upsert ratings into a :func:`store_ratings` table, tagging each row with its ``action``."""
    table = get_ratings_table(incoming.sparkSession, location)
    current = table.read()
    with snapshots.new_version(table.spark, location) as version_dir:
        changeset = table.write_changes(
            upserts.compute_rating_changes(current, incoming), version_dir
        )
    return upserts.apply_changes(current, changeset, table.keys)


def merge_into_catalogue(incoming: DataFrame, location: str) -> DataFrame:
    """Upsert one row per item into a stored catalogue, tagging each row with its ``action``."""
    current = snapshots.read_table(incoming.sparkSession, location, schemas.CATALOGUE)
    changeset = materialize(upserts.changes(current, incoming, ["item_id"]))
    return snapshots.write_table(
        upserts.apply_changes(current, changeset, ["item_id"]), location
    )


class ItemModelStore:
    """A persisted item model of the latest ratings, updated incrementally without refitting.

    Stores each item's rating count and sum, from which the mean and all effects are derived. The
    underlying ratings are stored too, so an updated rating's old value can be subtracted.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._ratings = get_ratings_table(spark, location)

    def create(self, ratings: DataFrame) -> None:
        """Initialize the store from a rating history."""
        with snapshots.new_version(self._spark, self._location) as version_dir:
            stored_ratings = self._ratings.write_all(
                upserts.latest_ratings(ratings), version_dir
            )
            snapshots.write_parquet(
                rating_totals(stored_ratings, "item_id"),
                files.join_path(version_dir, "totals"),
            )

    def apply(self, incoming: DataFrame) -> None:
        """Upsert a batch of ratings and adjust the item totals for its inserts and updates."""
        changeset = upserts.compute_rating_changes(self._ratings.read(), incoming)
        totals = self._totals()
        with snapshots.new_version(self._spark, self._location) as version_dir:
            deltas = self._ratings.write_changes(changeset, version_dir).select(
                "item_id",
                (F.col("action") == upserts.INSERTED).cast("long").alias("n"),
                (F.col("rating") - F.coalesce("replaced.rating", F.lit(0.0))).alias(
                    "total"
                ),
            )
            updated_totals = (
                totals.unionByName(deltas)
                .groupBy("item_id")
                .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
            )
            snapshots.write_parquet(
                updated_totals, files.join_path(version_dir, "totals")
            )

    def model(self, strength: float = DEFAULT_STRENGTH) -> BiasModel:
        """Build the model from the current totals."""
        return BiasModel.from_totals(self._totals(), ITEM, strength)

    def _totals(self) -> DataFrame:
        version_dir = snapshots.get_current_version(self._spark, self._location)
        return self._spark.read.schema(TOTALS_SCHEMA).parquet(
            files.join_path(version_dir, "totals")
        )
