"""Load a rating site's Parquet tables by name from a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stargauge.functions.numeric import is_finite
from stargauge.sources import delimited, files, schemas
from stargauge.sources.archives import read_archives
from stargauge.sources.scratch import materialize
from stargauge.sources.sizing import is_broadcastable


def filter_valid_ratings(df: DataFrame) -> DataFrame:
    """Keep rows with a finite rating, as required for training. Duplicates are retained."""
    return df.where(is_finite("rating"))


def feed_events(feed_df: DataFrame) -> DataFrame:
    """Return the valid ratings from an at-least-once feed, deduplicated by ``event_id``."""
    return filter_valid_ratings(feed_df).dropDuplicates(["event_id"])


@dataclass(frozen=True)
class Dataset:
    """Reader for tables stored at ``<folder>/<name>.parquet``, each a file or a directory."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        """Return the path of the named table."""
        return files.join_path(self.folder, f"{name}.parquet")

    @property
    def raw_ratings(self) -> DataFrame:
        """The unfiltered rating history, including invalid rows."""
        return self._read("ratings", schemas.RATINGS)

    @property
    def ratings(self) -> DataFrame:
        """The valid rows of the rating history."""
        return filter_valid_ratings(self.raw_ratings)

    @property
    def catalogue(self) -> DataFrame:
        """The movie catalogue, with one row per item."""
        return self._read("movies", schemas.CATALOGUE)

    @property
    def titles(self) -> DataFrame:
        """The title of each catalogue item."""
        return self.catalogue.select("item_id", "title")

    @property
    def genres(self) -> DataFrame:
        """The genre string of each catalogue item."""
        return self.catalogue.select("item_id", "genres")

    @property
    def feed(self) -> DataFrame:
        """Rating events received after the historical data, including duplicate deliveries."""
        return self._read("rating_feed", schemas.FEED)

    @property
    def events(self) -> DataFrame:
        """Valid, deduplicated feed events, materialized when large because lookups rescan them."""
        events_df = feed_events(self.feed)
        return events_df if is_broadcastable(events_df) else materialize(events_df)

    @property
    def requests(self) -> DataFrame:
        """Requests for a predicted rating."""
        return self._read("score_requests", schemas.REQUESTS)

    @property
    def archives(self) -> DataFrame:
        """Zipped exports from other sites, one row per archive."""
        return read_archives(self.spark, self.location("rating_archives"))

    @property
    def rating_lines(self) -> DataFrame:
        """Raw lines from a batch of rating files that has not been ingested yet."""
        return delimited.read_lines(self.spark, self.location("rating_lines"))

    @property
    def item_lines(self) -> DataFrame:
        """Raw lines from the catalogue files in the same batch as :attr:`rating_lines`."""
        return delimited.read_lines(self.spark, self.location("movie_lines"))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(name))
