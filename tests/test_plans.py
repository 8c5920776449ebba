"""Tests for batch job outputs, failure recovery and idempotency."""

import random
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stargauge import cli
from stargauge.models.bias import ITEM, ITEM_MODEL, BiasModel
from stargauge.plans import deliveries
from stargauge.plans.preparation import DataCheckError, prepare
from stargauge.plans.report import write_report
from stargauge.queries import tuning_sql
from stargauge.session import create_local_df
from stargauge.sources import layered, schemas, snapshots
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import NEW_YEAR, create_ratings_df, zipped

EARLIER = NEW_YEAR - timedelta(days=1)
EXISTING_ROWS = [
    (1, 1, 2, EARLIER),
    (1, 1, 3, NEW_YEAR),
    (1, 2, 4, None),
    (2, 1, 5, NEW_YEAR),
    (3, 3, 1, None),
]
INCOMING_ROWS = [
    (1, 1, 1, NEW_YEAR),
    (1, 2, 4, EARLIER),
    (2, 1, 1, EARLIER),
    (4, 4, 2, EARLIER),
]
MERGED_ROWS = [*INCOMING_ROWS[:2], *EXISTING_ROWS[3:], INCOMING_ROWS[3]]


@pytest.fixture
def inputs(tmp_path):
    """Write small synthetic ratings and catalogue files and return their paths."""
    rng = random.Random(1)
    rows = [
        (rng.randrange(30), rng.randrange(12), rng.randint(1, 5), n) for n in range(400)
    ]
    rating_lines = ["::".join(map(str, row)) for row in rows]
    catalogue_lines = [f"{n}::Film {n}::Kind {n % 3}" for n in range(10)]
    (tmp_path / "ratings.dat").write_text("\n".join(["a header", *rating_lines]))
    (tmp_path / "movies.dat").write_text("\n".join(catalogue_lines))
    return str(tmp_path / "ratings.dat"), str(tmp_path / "movies.dat")


def test_restart_reuses_committed_splits_and_rewrites_partial_split(
    spark, inputs, tmp_path
):
    output = tmp_path / "out"
    with pytest.raises(FileNotFoundError):
        prepare(spark, str(tmp_path / "mistyped"), inputs[1], str(output))
    first = prepare(spark, *inputs, str(output))
    train = first.subsets["train"].toArrow()
    partial_dir = output / "train" / "v00000001"
    for path in [
        partial_dir / snapshots.COMMIT_MARKER,
        next(partial_dir.glob("*.parquet")),
    ]:
        path.unlink()

    second = prepare(spark, *inputs, str(output))
    assert_same_rows(second.subsets["train"], train)
    assert [path.parent.name for path in output.glob("*/v00000002")] == ["train"]

    test_user_id = second.subsets["test"].first().user_id
    train_without_user = second.subsets["train"].where(F.col("user_id") != test_user_id)
    with pytest.raises(DataCheckError, match="'test': 1"):
        replace(
            second, subsets={**second.subsets, "train": train_without_user}
        ).check_coverage()

    ratings_path = tmp_path / "ratings.dat"
    ratings_path.write_text(ratings_path.read_text().replace("::5::", "::1::"))
    with pytest.raises(DataCheckError, match="other inputs"):
        prepare(spark, *inputs, str(output))


def test_cli_runs_analysis_from_text_files(spark, inputs, tmp_path, capsys):
    output = tmp_path / "out"
    cli.main(
        [
            "analyse",
            "--ratings",
            inputs[0],
            "--catalogue",
            inputs[1],
            "--output",
            str(output),
        ]
    )

    assert "item_user_genre_tuned" in capsys.readouterr().out
    for name, n_rows in {
        "results": 6,
        "test_curves": 3 * 41,
        "validation_curve": 41,
    }.items():
        assert snapshots.read_table(spark, str(output / name)).count() == n_rows
    line_counts = snapshots.read_table(spark, str(output / "data" / "line_counts"))
    assert_same_rows(line_counts, [("ratings", 0, 400, 1), ("catalogue", 0, 10, 0)])


def test_cli_runs_analysis_and_training_from_zip(spark, inputs, tmp_path):
    members = {
        "set/r.dat": Path(inputs[0]).read_text(),
        "set/m.dat": Path(inputs[1]).read_text(),
    }
    (tmp_path / "set.zip").write_bytes(zipped(members))
    analyse_args = [
        "analyse",
        "--archives",
        f"{tmp_path}/set.zip",
        "--output",
        f"{tmp_path}/out",
    ]
    with pytest.raises(ValueError, match="missing_member"):
        cli.main(analyse_args)
    cli.main([*analyse_args, "--ratings", "set/r.dat", "--catalogue", "set/m.dat"])
    cli.main(
        ["train", "--data", f"{tmp_path}/out/data", "--model", f"{tmp_path}/model"]
    )
    file_args = ["--ratings", inputs[0], "--catalogue", inputs[1]]
    cli.main(["report", *file_args, "--output", f"{tmp_path}/report"])

    results_df, leaderboard_df = (
        snapshots.read_table(spark, f"{tmp_path}/{name}").where(
            "method = 'item_user_genre_tuned'"
        )
        for name in ("out/results", "report/leaderboard")
    )
    assert_same_rows(results_df, leaderboard_df.drop("step"))
    assert (
        BiasModel.load(spark, f"{tmp_path}/model").strength
        == results_df.first()["lambda"]
    )
    with pytest.raises(SystemExit, match="not both"):
        cli.main(["train", *file_args, "--data", "tables", "--model", "model"])


def test_cli_lists_and_runs_queries(tiny, tmp_path, capsys):
    cli.main(["queries"])
    assert "global_mean: The number of ratings" in capsys.readouterr().out

    cli.main(
        [
            "query",
            "--name",
            "global_mean",
            "--data",
            tiny.folder,
            "--output",
            str(tmp_path),
        ]
    )
    assert (
        snapshots.read_table(tiny.spark, str(tmp_path)).first().n
        == tiny.ratings.count()
    )


def test_report_writes_all_tables_and_overwrites_existing_output(tiny, tmp_path):
    snapshots.write_table(tiny.spark.range(5), str(tmp_path / "rankings"))
    write_report(tiny.ratings, tiny.catalogue, str(tmp_path))

    tables = {
        path.name: snapshots.read_table(tiny.spark, str(path))
        for path in tmp_path.iterdir()
    }
    row_counts = {name: table.count() for name, table in tables.items()}
    fixed_row_counts = {
        "rankings": 80,
        "histograms": 120,
        "activity_histogram": 50,
        "test_curves": 123,
        "validation_curve": 41,
        "leaderboard": 6,
        "regularization": 5,
        "popularity_trend": 80,
    }
    per_key_tables = {
        "item_effects",
        "user_effects",
        "genre_effects",
        "shrinkage",
        "popularity",
    }
    assert row_counts.keys() == fixed_row_counts.keys() | per_key_tables
    assert row_counts.items() >= fixed_row_counts.items() and all(row_counts.values())
    assert_matches_sql(tables["leaderboard"], tuning_sql.MODEL_LEADERBOARD, tiny.folder)
    assert_matches_sql(
        tables["validation_curve"], tuning_sql.FINAL_VALIDATION, tiny.folder
    )


def test_ratings_merge_is_idempotent(spark, tmp_path):
    deliveries.store_ratings(create_ratings_df(spark, EXISTING_ROWS), str(tmp_path))
    for actions in (
        ["updated"] * 2 + ["unchanged"] * 2 + ["inserted"],
        ["unchanged"] * 5,
    ):
        merged = deliveries.merge_into_ratings(
            create_ratings_df(spark, INCOMING_ROWS), str(tmp_path)
        )
        expected = [
            (*row, action) for row, action in zip(MERGED_ROWS, actions, strict=True)
        ]
        assert_same_rows(merged, expected)


def test_merge_writes_only_changed_rows_until_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layered, "MAX_LAYERS", 2)
    history = [(user, 1, 1, EARLIER) for user in range(5000)]
    deliveries.store_ratings(create_ratings_df(spark, history), str(tmp_path))
    table = deliveries.get_ratings_table(spark, str(tmp_path))
    with pytest.raises(InterruptedError), snapshots.new_version(
        spark, str(tmp_path)
    ) as folder:
        table.write_changes(create_ratings_df(spark, [(99, 1, 5, NEW_YEAR)]), folder)
        raise InterruptedError

    for rating, n_written in [(4, 10), (3, 10), (2, 5010), (5, 10)]:
        updates = [(user, 1, rating, NEW_YEAR) for user in range(10)]
        deliveries.merge_into_ratings(create_ratings_df(spark, updates), str(tmp_path))
        written_files = max(tmp_path.iterdir()).rglob("*.parquet")
        assert (
            sum(pq.read_metadata(path).num_rows for path in written_files) == n_written
        )
        assert_same_rows(table.read(), updates + history[10:])


def test_catalogue_merge_is_idempotent(spark, tmp_path):
    existing_df = create_local_df(
        spark, [(1, "A", None), (2, "B", "x")], schemas.CATALOGUE
    )
    updates_df = create_local_df(spark, [(1, "A", "")], schemas.CATALOGUE)
    snapshots.write_table(existing_df, str(tmp_path))
    for action in ("updated", "unchanged"):
        merged = deliveries.merge_into_catalogue(updates_df, str(tmp_path))
        assert_same_rows(merged, [(1, "A", "", action), (2, "B", "x", "unchanged")])


def test_incremental_item_model_update_matches_full_refit_and_is_idempotent(
    spark, tmp_path
):
    refitted = BiasModel.fit(create_ratings_df(spark, MERGED_ROWS), ITEM_MODEL)
    store = deliveries.ItemModelStore(spark, str(tmp_path))
    store.create(create_ratings_df(spark, EXISTING_ROWS))
    for _ in range(2):
        store.apply(create_ratings_df(spark, INCOMING_ROWS))
        assert_same_rows(store.model().effects[ITEM], refitted.effects[ITEM])
