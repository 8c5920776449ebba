"""Queries that run the :mod:`stargauge.streaming` jobs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.sources import files
from stargauge.sources.dataset import Dataset
from stargauge.sources.scratch import new_scratch_path
from stargauge.streaming import services
from stargauge.streaming.job import EventJob

# The entire feed is available at startup, so its size can be used to estimate the state size.
FEED_BYTES_PER_STATE_PARTITION = 32 << 20
LEAST_STATE_PARTITIONS = 4


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw rating lines as a stream and return one audit row per file."""
    return _run_available_now(services.ingest_lines, Dataset(spark, data_dir))


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and item, handling late and duplicate events."""
    return _run_available_now(services.latest_ratings, Dataset(spark, data_dir))


def stream_item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the historical regularized item effects with feed events."""
    return _run_available_now(services.item_effects, Dataset(spark, data_dir))


def stream_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update effects for users in the feed, using the item model fitted on historical ratings."""
    return _run_available_now(services.user_effects, Dataset(spark, data_dir))


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request as it arrives, including those with unknown users or items."""
    return _run_available_now(services.score_requests, Dataset(spark, data_dir))


def stream_daily_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full model's daily RMSE and coverage on the feed."""
    return _run_available_now(services.daily_error, Dataset(spark, data_dir))


def stream_weekly_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's ten top-rated items per week, with shrinkage for small samples."""
    return _run_available_now(services.weekly_charts, Dataset(spark, data_dir))


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to the first rating for its user and item within 24 hours, if any."""
    return _run_available_now(services.request_outcomes, Dataset(spark, data_dir))


def _run_available_now(service: services.Service, data: Dataset) -> DataFrame:
    job, source = service(data, new_scratch_path(data.spark, "stream"))
    if not isinstance(job, EventJob):
        return job.catch_up(source)
    feed_bytes = files.get_total_bytes(data.spark, data.location("rating_feed"))
    return job.catch_up(
        source, LEAST_STATE_PARTITIONS + feed_bytes // FEED_BYTES_PER_STATE_PARTITION
    )
