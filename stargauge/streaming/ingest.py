"""Streaming ingestion of rating lines and rating events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.plans.loading import compact_rating_lines
from stargauge.sources import delimited, schemas
from stargauge.sources.dataset import filter_valid_ratings
from stargauge.sources.scratch import materialize
from stargauge.streaming.job import StreamJob
from stargauge.streaming.tables import latest_by

_LINE_COUNT_COLUMNS = ("n_blank", "n_accepted", "n_rejected")
_LEDGER_SCHEMA = (
    "file_name string, n_blank bigint, n_accepted bigint, n_rejected bigint, "
    "total double, last_rated_at timestamp"
)
_QUARANTINE_SCHEMA = "file_name string, reason string, bad_line string"
_LATEST_RATINGS_SCHEMA = (
    "user_id bigint, item_id bigint, event_id bigint, rating double, rated_at timestamp"
)


class LineIngest(StreamJob):
    """Appends accepted lines to ``ratings`` and rejected lines to ``quarantine``.

    Per-file ingestion statistics are recorded in ``ledger``.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.ratings = self.table("ratings", f"file_name string, {schemas.RATINGS}")
        self.quarantine = self.table("quarantine", _QUARANTINE_SCHEMA)
        self._ledger = self.table("ledger", _LEDGER_SCHEMA, _merge_ledger_entries)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(compact_rating_lines(batch, "file_name"))
        self.ratings.commit(
            delimited.get_accepted_ratings(parsed_df, "file_name"), batch_id
        )
        self.quarantine.commit(
            delimited.get_rejected_lines(parsed_df, "file_name"), batch_id
        )
        file_stats_df = parsed_df.groupBy("file_name").agg(
            *delimited.line_counts(),
            F.sum("rating").alias("total"),
            F.max("rated_at").alias("last_rated_at"),
        )
        self._ledger.commit(file_stats_df, batch_id)

    def result(self) -> DataFrame:
        """Return each file's line counts, and the mean and latest timestamp of accepted ratings."""
        mean_rating = F.try_divide("total", "n_accepted").alias("mean_rating")
        return self._ledger.read().select(
            "file_name", *_LINE_COUNT_COLUMNS, mean_rating, "last_rated_at"
        )


class LatestRatings(StreamJob):
    """Upserts the feed into a table of the latest rating per user and item.

    The result is unaffected by duplicate or out-of-order events, so no streaming state is needed.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._latest = latest_by(*schemas.PAIR, order=("rated_at", "event_id"))
        self._ratings = self.table("ratings", _LATEST_RATINGS_SCHEMA, self._latest)

    def prepare(self, source: DataFrame) -> DataFrame:
        return filter_valid_ratings(source).select(
            *schemas.PAIR, "event_id", "rating", "rated_at"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._ratings.commit(self._latest(batch), batch_id)

    def result(self) -> DataFrame:
        return self._ratings.read()


def _merge_ledger_entries(entries: DataFrame) -> DataFrame:
    sum_cols = (F.sum(name).alias(name) for name in (*_LINE_COUNT_COLUMNS, "total"))
    return entries.groupBy("file_name").agg(
        *sum_cols, F.max("last_rated_at").alias("last_rated_at")
    )
