"""Daily and weekly metrics on the rating feed. Late events update their event-time window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.dates import MICROS_PER_DAY, utc_date, week_start
from stargauge.models.bias import (
    DEFAULT_STRENGTH,
    ITEM,
    BiasModel,
    centre,
    overall_mean,
    rating_totals,
    with_shrunk_effect,
)
from stargauge.operators.joins import enrich_with_catalogue, lookup
from stargauge.operators.rankings import get_top_items
from stargauge.sources.scratch import materialize
from stargauge.streaming.job import EventJob
from stargauge.streaming.tables import latest_by, sum_by

_DAILY_ERROR_SCHEMA = (
    "day date, n bigint, n_late bigint, n_scored bigint, squared_error double"
)
_WEEKLY_TOTALS_SCHEMA = "week date, item_id bigint, n bigint, total double"
_CHARTS_SCHEMA = "week date, rank int, item_id bigint, title string, n bigint, b_i double, batch bigint"


class DailyError(EventJob):
    """Tracks a model's RMSE and coverage per UTC day, and counts events more than a day late."""

    def __init__(self, model: BiasModel, output: str):
        super().__init__(model.spark, output)
        self._model = model
        self._days = self.table("days", _DAILY_ERROR_SCHEMA, sum_by("day"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("rated_at")
        metrics_df = (
            self._model.predict(materialize(batch))
            .groupBy(_event_day().alias("day"))
            .agg(
                F.count("*").alias("n"),
                F.count_if(delay_micros > MICROS_PER_DAY).alias("n_late"),
                F.count("prediction").alias("n_scored"),
                F.sum(F.pow(F.col("rating") - F.col("prediction"), 2)).alias(
                    "squared_error"
                ),
            )
        )
        self._days.commit(metrics_df, batch_id)

    def result(self) -> DataFrame:
        rmse = F.sqrt(F.try_divide("squared_error", "n_scored"))
        return self._days.read().withColumn("rmse", rmse).drop("squared_error")


class WeeklyCharts(EventJob):
    """Ranks each week's ten top-rated films, shrinking small samples towards the weekly mean."""

    def __init__(
        self, titles_df: DataFrame, output: str, strength: float = DEFAULT_STRENGTH
    ):
        super().__init__(titles_df.sparkSession, output)
        self._titles = titles_df
        self._strength = strength
        self._totals = self.table(
            "totals", _WEEKLY_TOTALS_SCHEMA, sum_by("week", "item_id")
        )
        # A week's ranking never gets shorter, so upserting by (week, rank) leaves no stale rows.
        self._charts = self.table(
            "charts", _CHARTS_SCHEMA, latest_by("week", "rank", order=("batch",))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        week = week_start(_event_day()).alias("week")
        batch_totals_df = self._totals.commit(
            rating_totals(batch, week, "item_id"), batch_id
        )
        affected_weeks_df = materialize(batch_totals_df.select("week").distinct())
        partial_totals_df = lookup(
            self._totals.read_parts(), affected_weeks_df, "week", "semi"
        )
        totals_df = materialize(sum_by("week", "item_id")(partial_totals_df))
        means_df = materialize(
            totals_df.groupBy("week").agg(overall_mean().alias("mu"))
        )
        effects_df = with_shrunk_effect(
            centre(lookup(totals_df, means_df, "week"), F.col("mu")),
            ITEM,
            self._strength,
        )
        charts_df = enrich_with_catalogue(
            materialize(get_top_items(effects_df, ["week"])), self._titles
        )
        self._charts.commit(charts_df.withColumn("batch", F.lit(batch_id)), batch_id)

    def result(self) -> DataFrame:
        return self._charts.read().drop("batch")


def _event_day() -> Column:
    return utc_date(F.coalesce("rated_at", "received_at"))
