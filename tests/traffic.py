"""Helpers for measuring the shuffle, spill and output volume of Spark jobs."""

from collections import Counter
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stargauge.sources.scratch import materialize

N_RATINGS = 40_000


def measure_io(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Return the ``rows`` and ``bytes`` that ``action`` shuffles or writes, plus spilled bytes."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "")
    try:
        action()
    finally:
        sc.setJobGroup("", "")
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    io_metrics = Counter()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in filter(
        tracker.getStageInfo, {sid for job in jobs for sid in job.stageIds}
    ):
        stage = status_store.lastStageAttempt(stage_id)
        io_metrics["rows"] += stage.shuffleWriteRecords() + stage.outputRecords()
        io_metrics["bytes"] += (
            stage.shuffleWriteBytes() + stage.outputBytes() + stage.diskBytesSpilled()
        )
    return io_metrics


def create_large_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Create synthetic ratings and movies in a session that cannot broadcast users or movies."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    ratings = session.range(0, N_RATINGS, 1, 2).selectExpr(
        "pmod(xxhash64(id, 1), 2000) AS user_id",
        "pmod(xxhash64(id, 2), 800) AS item_id",
        "(1 + pmod(xxhash64(id, 3), 10)) / 2 AS rating",
        "timestamp_seconds(1451606400 + id * 6000) AS rated_at",
    )
    movies = session.range(0, 800, 1, 1).selectExpr(
        "id AS item_id",
        "concat('Film (', 1990 + id % 5, ')') AS title",
        "nullif(concat('Genre ', id % 7), 'Genre 0') AS genres",
    )
    return materialize(ratings), materialize(movies)
