"""Tests for model promotion after completed and interrupted retraining runs."""

import pytest

from stargauge import cli
from stargauge.models.registry import ModelRegistry
from stargauge.sources import files, snapshots
from tests.comparison import assert_same_rows
from tests.made_up import NEW_YEAR, write_dataset


@pytest.fixture
def retrain(spark, tmp_path):
    """Return a function that retrains on synthetic data and evaluates on a newer rating.

    The incoming batch updates the only existing rating from 1 to 5.
    """
    (tmp_path / "ratings.dat").write_text(
        f"junk\n1::1::5::{int(NEW_YEAR.timestamp())}\n"
    )
    (tmp_path / "movies.dat").write_text("1::Quay::Comedy\n")

    def run(holdout_rating):
        tables = {
            "ratings": [(1, 1, 1.0, NEW_YEAR)],
            "movies": [(1, "Quay", "Drama")],
            "rating_feed": [(1, 1, 1, holdout_rating, NEW_YEAR, NEW_YEAR)] * 2,
            "score_requests": [(1, 1, 1, NEW_YEAR), (2, None, 9, NEW_YEAR)],
        }
        batch_paths = f"{tmp_path}/ratings.dat", f"{tmp_path}/movies.dat"
        return cli.retrain(
            spark, write_dataset(tmp_path, tables), *batch_paths, f"{tmp_path}/models"
        )

    return run


def test_better_candidate_is_promoted_and_serves_requests(spark, retrain, tmp_path):
    assert_same_rows(
        retrain(4.0), [("current", 1, 1, 3, False), ("candidate", 1, 1, 1, True)]
    )

    scored = cli.predict(
        spark, str(tmp_path), f"{tmp_path}/models", f"{tmp_path}/scored"
    )
    assert_same_rows(scored.select("request_id", "prediction"), [(1, 5), (2, 5)])
    assert_same_rows(
        ModelRegistry(spark, f"{tmp_path}/models").serving().genres, [(1, "Comedy")]
    )


def test_tie_keeps_current_model(retrain):
    assert_same_rows(
        retrain(3.0), [("current", 1, 1, 2, True), ("candidate", 1, 1, 2, False)]
    )


def test_interrupted_promotion_keeps_current_model(
    spark, retrain, tmp_path, monkeypatch
):
    write_text = files.write_text
    registry = ModelRegistry(spark, f"{tmp_path}/models")

    def fail_on_decision_commit(session, location, text):
        if location.endswith(f"decision/v00000002/{snapshots.COMMIT_MARKER}"):
            raise InterruptedError
        write_text(session, location, text)

    monkeypatch.setattr(files, "write_text", fail_on_decision_commit)
    with pytest.raises(InterruptedError):
        retrain(4.0)
    assert (registry.serving().name, registry.serving().model.mu) == ("current", 1)

    retrain(4.0)
    assert (registry.serving().name, registry.serving().model.mu) == ("candidate", 5)
