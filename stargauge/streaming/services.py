"""Factories that build each streaming job and its source from a dataset and an output folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stargauge.models.bias import FULL_MODEL, BiasModel
from stargauge.sources import files, schemas
from stargauge.sources.dataset import Dataset
from stargauge.streaming.effects import ItemEffects, UserEffects
from stargauge.streaming.ingest import LatestRatings, LineIngest
from stargauge.streaming.job import StreamJob, load_or_fit_model
from stargauge.streaming.monitoring import DailyError, WeeklyCharts
from stargauge.streaming.serving import RequestOutcomes, RequestScoring, arrivals
from stargauge.streaming.sources import read_parquet_stream, read_text_stream

JobAndSource = tuple[StreamJob, DataFrame]
Service = Callable[[Dataset, str], JobAndSource]


def ingest_lines(data: Dataset, output: str) -> JobAndSource:
    """Ingest rating lines, quarantining invalid ones and recording per-file statistics.

    Reads text files from the ``rating_lines`` landing folder if it exists, and otherwise the
    Parquet table of the same name.
    """
    if files.exists(
        data.spark, landing_path := files.join_path(data.folder, "rating_lines")
    ):
        lines_df = read_text_stream(data.spark, landing_path)
    else:
        lines_df = read_parquet_stream(
            data.spark, data.location("rating_lines"), schemas.LINES
        )
    return LineIngest(data.spark, output), lines_df


def latest_ratings(data: Dataset, output: str) -> JobAndSource:
    """Maintain the latest rating per user and item."""
    return LatestRatings(data.spark, output), _read_feed_stream(data)


def item_effects(data: Dataset, output: str) -> JobAndSource:
    """Incrementally update the global mean and item effects, starting from historical ratings."""
    return ItemEffects(data.ratings, output), _read_feed_stream(data)


def user_effects(data: Dataset, output: str) -> JobAndSource:
    """Incrementally update the effects of users in the rating feed."""
    return UserEffects(data.ratings, output), _read_feed_stream(data)


def score_requests(data: Dataset, output: str) -> JobAndSource:
    """Score requests with the full model fitted on historical ratings."""
    return RequestScoring(
        _load_or_fit_full_model(data, output), data.genres, output
    ), _read_request_stream(data)


def daily_error(data: Dataset, output: str) -> JobAndSource:
    """Monitor the daily error of the full model fitted on historical ratings."""
    return DailyError(_load_or_fit_full_model(data, output), output), _read_feed_stream(
        data
    )


def weekly_charts(data: Dataset, output: str) -> JobAndSource:
    """Maintain a weekly ranking of the top-rated films."""
    return WeeklyCharts(data.titles, output), _read_feed_stream(data)


def request_outcomes(data: Dataset, output: str) -> JobAndSource:
    """Match requests to subsequent ratings."""
    return RequestOutcomes(data.spark, output), arrivals(
        _read_request_stream(data), _read_feed_stream(data)
    )


SERVICES: dict[str, Service] = {
    "ingest_lines": ingest_lines,
    "latest_ratings": latest_ratings,
    "item_effects": item_effects,
    "user_effects": user_effects,
    "score_requests": score_requests,
    "daily_error": daily_error,
    "weekly_charts": weekly_charts,
    "request_outcomes": request_outcomes,
}


def _load_or_fit_full_model(data: Dataset, output: str) -> BiasModel:
    return load_or_fit_model(
        data.ratings, FULL_MODEL, files.join_path(output, "model"), data.genres
    )


def _read_feed_stream(data: Dataset) -> DataFrame:
    return read_parquet_stream(data.spark, data.location("rating_feed"), schemas.FEED)


def _read_request_stream(data: Dataset) -> DataFrame:
    return read_parquet_stream(
        data.spark, data.location("score_requests"), schemas.REQUESTS
    )
