"""Streaming jobs must match the batch result regardless of input order, batching and restarts."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stargauge import cli
from stargauge.models.bias import FULL_MODEL, BiasModel
from stargauge.queries import streams_sql
from stargauge.session import create_local_df, get_shuffle_partitions
from stargauge.sources.dataset import Dataset
from stargauge.streaming import services
from stargauge.streaming.effects import ItemEffects, UserEffects
from stargauge.streaming.ingest import LatestRatings, LineIngest
from stargauge.streaming.job import STATE_STORE_SETTING
from stargauge.streaming.monitoring import DailyError, WeeklyCharts
from stargauge.streaming.serving import RequestOutcomes, RequestScoring, arrivals
from stargauge.streaming.sources import read_parquet_stream
from stargauge.streaming.tables import BatchTable, sum_by
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import NEW_YEAR, SCHEMAS, write_dataset

FEED = ["rating_feed"]
CASES = {
    LineIngest: (["rating_lines"], streams_sql.STREAM_INGEST_LINES),
    LatestRatings: (FEED, streams_sql.STREAM_LATEST_RATINGS),
    ItemEffects: (FEED, streams_sql.STREAM_ITEM_EFFECTS),
    UserEffects: (FEED, streams_sql.STREAM_USER_EFFECTS),
    RequestScoring: (["score_requests"], streams_sql.STREAM_SCORE_REQUESTS),
    DailyError: (FEED, streams_sql.STREAM_DAILY_ERROR),
    WeeklyCharts: (FEED, streams_sql.STREAM_WEEKLY_TOP_ITEMS),
    RequestOutcomes: (["score_requests", *FEED], streams_sql.STREAM_REQUEST_OUTCOMES),
}


def run_with_a_crash(make_job, data: Dataset, tables: list[str], folder: Path):
    """Run a job on three shuffled batches, crashing and restarting after it writes the second."""

    def write_input_batch(batch_index: int) -> None:
        for name in tables:
            rows = pq.read_table(data.location(name))
            indices = np.random.default_rng(6).permutation(len(rows))[batch_index::3]
            (folder / name).mkdir(exist_ok=True)
            pq.write_table(rows.take(indices), folder / name / f"{batch_index}.parquet")

    def read_source():
        streams = [
            read_parquet_stream(data.spark, str(folder / n), SCHEMAS[n], 1)
            for n in tables
        ]
        return arrivals(*streams) if len(streams) > 1 else streams[0]

    def process_then_fail(batch, batch_id):
        type(failing_job).process(failing_job, batch, batch_id)
        if batch_id == 1:
            raise InterruptedError("the job was stopped")

    failing_job = make_job(str(folder / "output"))
    failing_job.process = process_then_fail
    write_input_batch(0)
    write_input_batch(1)
    with pytest.raises(StreamingQueryException, match="the job was stopped"):
        failing_job.catch_up(read_source())
    write_input_batch(2)
    return make_job(str(folder / "output")).catch_up(read_source()).toArrow()


@pytest.fixture(scope="module")
def outcomes(spark, odd, tmp_path_factory):
    data = Dataset(spark, odd.folder)
    model = BiasModel.fit(data.ratings, FULL_MODEL, attributes=data.genres)
    job_args = {
        ItemEffects: [data.ratings],
        UserEffects: [data.ratings],
        RequestScoring: [model, data.genres],
        DailyError: [model],
        WeeklyCharts: [data.titles],
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(
                run_with_a_crash,
                partial(job, *job_args.get(job, [spark])),
                data,
                tables,
                tmp_path_factory.mktemp("stream"),
            )
            for job, (tables, _) in CASES.items()
        }


@pytest.mark.parametrize("job", CASES)
def test_output_is_exactly_once_after_crash_and_restart(job, outcomes, odd):
    assert_matches_sql(outcomes[job].result(), CASES[job][1], odd.folder)


def test_text_files_are_ingested_on_arrival(spark, tmp_path):
    landing_dir = tmp_path / "rating_lines"
    landing_dir.mkdir()
    job, lines = services.ingest_lines(
        Dataset(spark, str(tmp_path)), str(tmp_path / "output")
    )
    query = job.start(lines, interval="100 milliseconds")
    input_files = {"a.dat": "1::2::4::0\nbad\n\n", "b.dat": "1::2::4::0\n1::3::2::0"}
    try:
        for name, text in input_files.items():
            (tmp_path / name).write_text(text)
            (tmp_path / name).rename(landing_dir / name)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    file_stats = job.result().drop("last_rated_at")
    assert_same_rows(file_stats, [("a.dat", 1, 1, 1, 4), ("b.dat", 0, 2, 0, 3)])
    assert_same_rows(job.quarantine.read(), [("a.dat", "field_count", "bad")])
    assert job.ratings.read().count() == 3
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_restarted_service_reuses_original_model_and_deduplicates_events(
    spark, tmp_path
):
    def make_tables(
        history_rating: float, event_ids: list[int]
    ) -> dict[str, list[tuple]]:
        feed = [(event_id, 1, 1, 5.0, NEW_YEAR, NEW_YEAR) for event_id in event_ids]
        return {"ratings": [(1, 1, history_rating, None)], "rating_feed": feed}

    data = Dataset(spark, str(tmp_path / "data"))
    output = str(tmp_path / "output")
    for run, tables in enumerate([make_tables(3.0, [1]), make_tables(0.5, [1, 2])]):
        write_dataset(tmp_path, tables)
        for name in SCHEMAS:
            Path(data.location(name)).mkdir(parents=True, exist_ok=True)
            (tmp_path / f"{name}.parquet").rename(
                Path(data.location(name), f"{run}.parquet")
            )
        options = ["--data", data.folder, "--output", output, "--state-partitions", "3"]
        cli.main(["stream", "--service", "daily_error", *options])

    job, _ = services.daily_error(data, output)
    assert_same_rows(job.result(), [(NEW_YEAR.date(), 2, 0, 2, 2.0)])
    assert len(list(Path(output, "checkpoint", "state", "0").glob("[0-9]*"))) == 3
    assert get_shuffle_partitions(spark) == 8


def test_append_only_table_is_compacted(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint", parts_per_merge=2)
    for batch_id in range(8):
        table.commit(spark.range(2), batch_id)

    assert len({Path(name).parent for name in table.read().inputFiles()}) == 1
    assert_same_rows(table.read(), [(0,), (1,)] * 8)


def test_compaction_and_replay_preserve_totals_and_files_from_earlier_runs(
    spark, tmp_path
):
    schema = "key string, n bigint"

    def commit_batches(batch_ids):
        table = BatchTable(
            spark, str(tmp_path), schema, sum_by("key"), parts_per_merge=2
        )
        for batch_id in batch_ids:
            table.commit(
                create_local_df(spark, [("k", 10**batch_id)], schema), batch_id
            )
        return table.read()

    assert commit_batches([]).isEmpty()
    assert_same_rows(commit_batches([0, 1]), [("k", 11)])
    assert_same_rows(commit_batches([1, 2, 2, 3, 3, 4, 5, 6]), [("k", 1_111_111)])
    assert (tmp_path / "0000000000-0000000000").exists()
    assert not (tmp_path / "0000000002-0000000002").exists()
