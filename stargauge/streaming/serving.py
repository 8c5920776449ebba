"""Streaming jobs that score prediction requests and match them with subsequent ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.dates import MICROS_PER_DAY
from stargauge.models.bias import ITEM, USER, BiasModel
from stargauge.operators.intervals import match_events
from stargauge.operators.joins import lookup
from stargauge.sources.dataset import filter_valid_ratings
from stargauge.sources.schemas import PAIR
from stargauge.sources.scratch import materialize, materialize_with_metrics
from stargauge.streaming.job import StreamJob
from stargauge.streaming.tables import latest_by

_PREDICTIONS_SCHEMA = (
    "request_id bigint, prediction double, known_user boolean, known_item boolean"
)
_OUTCOMES_SCHEMA = "request_id bigint, n_events bigint, event_id bigint, rating double"
_ARRIVALS_SCHEMA = "user_id bigint, item_id bigint, at bigint, request_id bigint, event_id bigint, rating double"


class RequestScoring(StreamJob):
    """Appends one prediction per request. Anonymous users and unknown items get a zero bias."""

    def __init__(self, model: BiasModel, genres: DataFrame, output: str):
        super().__init__(genres.sparkSession, output)
        self._model = model
        self._genres = genres
        self._predictions = self.table("predictions", _PREDICTIONS_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        requests = materialize(batch.select("request_id", *PAIR))
        predictions = self._model.predict(requests, self._genres, unknown=0).select(
            "request_id",
            "prediction",
            F.isnotnull(USER.effect).alias("known_user"),
            F.isnotnull(ITEM.effect).alias("known_item"),
        )
        self._predictions.commit(predictions, batch_id)

    def result(self) -> DataFrame:
        return self._predictions.read()


def arrivals(requests: DataFrame, rating_events: DataFrame) -> DataFrame:
    """Union requests and valid rating events, adding the arrival time ``at`` in microseconds.

    The time is stored as an integer because Parquet has no statistics for Spark's default timestamps.
    """
    timed_requests = requests.withColumn("at", F.unix_micros("requested_at"))
    ratings = filter_valid_ratings(rating_events).withColumn(
        "at", F.unix_micros("received_at")
    )
    return timed_requests.unionByName(ratings, allowMissingColumns=True)


class RequestOutcomes(StreamJob):
    """Joins each request from :func:`arrivals` to ratings for the same user and item within a day.

    A stream-stream outer join needs a watermark, which drops late rows and delays output for the
    latest requests. This job logs all arrivals instead, and each batch recomputes the requests it
    can affect: those that share its join keys and fall within a day of its time range.
    """

    def __init__(
        self, spark: SparkSession, output: str, window_micros: int = MICROS_PER_DAY
    ):
        super().__init__(spark, output)
        self._window = window_micros
        self._arrivals = self.table("arrivals", _ARRIVALS_SCHEMA)
        # Events are append-only, so a request's latest outcome is the one with the most events.
        keep_latest = latest_by("request_id", order=("n_events",))
        self._outcomes = self.table("outcomes", _OUTCOMES_SCHEMA, keep_latest)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_arrivals = self._arrivals.commit(batch, batch_id)
        pairs, bounds = materialize_with_metrics(
            new_arrivals.groupBy(*PAIR).agg(
                F.min("at").alias("first"), F.max("at").alias("last")
            ),
            first=F.coalesce(F.min("first"), F.lit(0)),
            last=F.coalesce(F.max("last"), F.lit(0)),
        )
        arrived_at = F.col("at")
        is_request = F.isnotnull("request_id")
        in_range = arrived_at.between(
            bounds["first"] - self._window, bounds["last"] + self._window
        )
        arrivals_in_range = self._arrivals.read().where(in_range)
        candidates = materialize(
            lookup(arrivals_in_range, pairs.select(*PAIR), PAIR, "semi")
        )
        matched = match_events(
            candidates.where(is_request & (arrived_at <= bounds["last"])),
            candidates.where(~is_request).distinct(),
            self._window,
        )
        unmatchable = new_arrivals.where(
            F.isnull("user_id") | F.isnull("item_id")
        ).select("request_id", F.lit(0).alias("n_events"))
        self._outcomes.commit(
            matched.unionByName(unmatchable, allowMissingColumns=True), batch_id
        )

    def result(self) -> DataFrame:
        return self._outcomes.read()
