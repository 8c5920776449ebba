"""Verify that approximate queries match exact results within their error bounds."""

import random
from itertools import permutations

import pytest

from stargauge.operators.concordance import count_concordance
from stargauge.queries import evaluation, evaluation_sql, profiles, profiles_sql
from stargauge.session import create_local_df
from tests.comparison import TOLERANCE, assert_same_rows, run_sql


@pytest.mark.parametrize("dataset", ["small", "odd", "empty"])
def test_approx_user_counts_are_within_five_percent(dataset, request):
    data = request.getfixturevalue(dataset)
    estimated = profiles.approx_audience(data.spark, data.folder).toArrow()
    exact = run_sql(profiles_sql.EXACT_AUDIENCE, data.folder)

    assert_same_rows(estimated.drop_columns("n_users"), exact.drop_columns("n_users"))
    for row in exact.join(
        estimated, ["label", "period"], right_suffix="_estimate"
    ).to_pylist():
        assert row["n_users_estimate"] == pytest.approx(row["n_users"], rel=0.05, abs=2)


@pytest.mark.parametrize("dataset", ["small", "odd", "empty"])
def test_approx_error_quantiles_are_within_rank_bounds(dataset, request):
    data = request.getfixturevalue(dataset)
    estimates = evaluation.approx_error_quantiles(data.spark, data.folder).collect()
    bounds = run_sql(evaluation_sql.ERROR_QUANTILE_BOUNDS, data.folder).to_pylist()

    assert len(bounds) == 3 * len(estimates)
    by_genres = {row.genres: row for row in estimates}
    for bound in bounds:
        row = by_genres[bound["genres"]]
        assert row.n == bound["n"] and row.p50 <= row.p90 <= row.p99
        assert bound["lo"] - TOLERANCE <= row[bound["name"]] <= bound["hi"] + TOLERANCE


def test_bootstrap_intervals_agree_with_the_delta_method(small):
    intervals = evaluation.bootstrap_rmse_interval(small.spark, small.folder).toArrow()
    exact = run_sql(evaluation_sql.RMSE_STANDARD_ERRORS, small.folder)

    assert_same_rows(intervals.drop_columns(["lo", "hi"]), exact.drop_columns("se"))
    for row in intervals.join(exact.select(["method", "se"]), "method").to_pylist():
        assert 1.1 < (row["rmse"] - row["lo"]) / row["se"] < 3
        assert 1.1 < (row["hi"] - row["rmse"]) / row["se"] < 3


def test_bootstrap_returns_null_metrics_for_empty_input(empty):
    expected = [
        (method, 0, None, None, None) for method in ("mean", "item", "item_user")
    ]
    assert_same_rows(
        evaluation.bootstrap_rmse_interval(empty.spark, empty.folder), expected
    )


def test_concordance_matches_brute_force(spark):
    rng = random.Random(5)
    large_group = [
        (1, rng.randrange(70) / 7, rng.randrange(-60, 60) / 500) for _ in range(400)
    ]
    tied_group = [(2, 1, 0), (2, 1, 5)]
    df = create_local_df(
        spark, large_group + tied_group, "user int, truth double, score double"
    )

    pairs = [
        (high[2], low[2])
        for high, low in permutations(large_group, 2)
        if high[1] > low[1]
    ]
    expected = (
        1,
        len(pairs),
        sum(a > b for a, b in pairs),
        sum(a == b for a, b in pairs),
    )
    assert_same_rows(count_concordance(df, "user", "truth", "score"), [expected])
