"""Tests for prediction intervals, evaluated on held-out ratings."""

import numpy as np
import pytest
from stargauge.plans.training import train_interval_model
from stargauge.queries.jobs import prediction_intervals
from stargauge.queries.jobs_sql import FEED_PREDICTIONS
from tests.comparison import assert_matches_sql, assert_same_rows


def mean_interval_score(rating, lo, hi) -> float:
    """Return the mean interval score: width plus 20 times any distance outside the bounds."""
    return np.mean(
        hi - lo + 20 * (np.maximum(lo - rating, 0) + np.maximum(rating - hi, 0))
    )


@pytest.mark.parametrize("dataset", ["odd", "empty"])
def test_every_event_has_model_prediction_and_bounds_within_rating_scale(
    dataset, request
):
    data = request.getfixturevalue(dataset)
    actual = prediction_intervals(data.spark, data.folder)

    assert_matches_sql(actual.drop("lo", "hi"), FEED_PREDICTIONS, data.folder)
    assert actual.where("(0.5 <= lo AND lo <= hi AND hi <= 5) IS NOT TRUE").isEmpty()


def test_intervals_are_null_without_training_ratings(tiny, empty, tmp_path):
    locations = str(tmp_path / "model"), str(tmp_path / "out")
    actual = train_interval_model(empty.ratings, tiny.genres, tiny.events, *locations)[
        "ranges"
    ]
    assert_same_rows(
        actual.select("prediction", "lo", "hi").distinct(), [(None, None, None)]
    )
