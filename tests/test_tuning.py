import numpy as np
import pytest

from stargauge.models import tuning
from stargauge.models.bias import FULL_MODEL
from stargauge.operators import skew
from stargauge.queries.tuning import refine_lambda
from tests import brute_force
from tests.comparison import assert_same_rows


def test_lowest_breaks_ties_by_smallest_lambda_and_ignores_null_errors():
    assert tuning.lowest({0.0: None, 2.0: 0.5, 1.0: 0.5 + 1e-13, 3.0: 0.6}) == 1.0
    assert tuning.lowest({0.0: None}) is None


def test_job_count_does_not_grow_with_grid_size(tiny):
    sc = tiny.spark.sparkContext

    def count_jobs(grid_size: int) -> int:
        # Clear the cache so that both runs include hot key detection.
        skew._get_cached_salt.cache_clear()
        sc.setLocalProperty("spark.jobGroup.id", f"grid of {grid_size}")
        tuning.compute_error_curves(
            tiny.ratings, tiny.ratings, FULL_MODEL, tiny.genres, list(range(grid_size))
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"grid of {grid_size}"))

    assert 0 < count_jobs(41) <= count_jobs(3)


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
def test_refined_lambda_minimizes_rmse_over_search_range(dataset, request):
    data = request.getfixturevalue(dataset)
    train = data.ratings.toPandas()
    events = data.events.select("user_id", "item_id", "rating").toPandas()
    _, best_lambda, rmse = refine_lambda(data.spark, data.folder).first()

    assert 0 <= best_lambda <= 10
    assert rmse == pytest.approx(
        brute_force.item_user_rmse(train, events, best_lambda), abs=1e-11
    )
    candidates = np.clip(
        [*np.linspace(0, 10, 81), best_lambda - 1e-3, best_lambda + 1e-3], 0, 10
    )
    assert (
        rmse
        <= min(
            brute_force.item_user_rmse(train, events, candidate)
            for candidate in candidates
        )
        + 1e-11
    )


def test_refined_lambda_is_null_without_scored_events(empty):
    assert_same_rows(refine_lambda(empty.spark, empty.folder), [(0, None, None)])
