"""Tests for histograms and trend smoothing."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stargauge.operators.histograms import (
    build_equal_width_histograms,
    build_fixed_bin_histogram,
)
from stargauge.operators.profiles import compute_item_profile
from stargauge.operators.smoothing import fit_smooth_trend
from stargauge.queries.profiles import popularity_trend
from stargauge.session import create_local_df
from tests.comparison import assert_same_rows


def create_values_df(spark, values):
    return create_local_df(spark, zip(values), "x double")


def fit_trend(spark, x, y):
    points = create_local_df(spark, zip(x, y, strict=True), "x double, y double")
    return fit_smooth_trend(points, "x", "y").toPandas()


def brute_force_spline(x, y, x_eval):
    """Fit a reference penalized spline using a truncated power basis and numerical integration."""
    x, x_eval = x / x.max(), x_eval / x.max()
    knots = np.quantile(np.unique(x), np.linspace(0, 1, 10))

    def compute_power_terms(points, power):
        truncated_powers = np.maximum(points[:, None] - knots, 0) ** power
        divided_diffs = (truncated_powers[:, :-1] - truncated_powers[:, -1:]) / (
            knots[-1] - knots[:-1]
        )
        return divided_diffs[:, :-1] - divided_diffs[:, -1:]

    def build_basis(points):
        return np.column_stack(
            [np.ones_like(points), points, compute_power_terms(points, 3)]
        )

    edges = np.interp(np.linspace(0, 9, 1801), range(10), knots)
    curvature = np.pad(
        6 * compute_power_terms((edges[1:] + edges[:-1]) / 2, 1), ((0, 0), (2, 0))
    )
    roughness = np.linalg.qr(curvature * np.sqrt(np.diff(edges))[:, None], mode="r")
    fits = []
    for penalty in np.geomspace(1e-12, 1e4, 400):
        inverse = np.linalg.pinv(
            np.vstack([build_basis(x), np.sqrt(penalty) * roughness])
        )
        hat_matrix = build_basis(x) @ inverse[:, : len(x)]
        dof = len(x) - np.trace(hat_matrix)
        rss = ((y - hat_matrix @ y) ** 2).sum()
        std_error = np.linalg.norm(build_basis(x_eval) @ inverse, axis=1) * np.sqrt(
            rss / dof
        )
        fits.append(
            (rss / dof**2, build_basis(x_eval) @ inverse[:, : len(x)] @ y, std_error)
        )
    return min(fits, key=lambda fit: fit[0])[1:]


def assert_matches_reference_spline(trend, x, y):
    fit, std_error = brute_force_spline(x, y, np.linspace(x.min(), x.max(), 80))
    assert list(trend.point) == list(range(1, 81))
    assert (abs(trend.fit - fit) < 0.05 * std_error).all()
    np.testing.assert_allclose(trend.hi - trend.fit, 1.96 * std_error, rtol=0.03)
    np.testing.assert_allclose(trend.fit - trend.lo, 1.96 * std_error, rtol=0.03)


def test_fixed_bins_include_their_upper_edge(spark):
    bins = build_fixed_bin_histogram(
        create_values_df(spark, [0, 5, 6, 250, 251, -1]), start=0, stop=250, step=5
    )

    assert bins.count() == 50
    assert_same_rows(
        bins.where(F.col("n") > 0), [(1, 0, 5, 2), (2, 5, 10, 1), (50, 245, 250, 1)]
    )


def test_equal_width_bins_are_centred_and_constant_column_has_one_bin(spark):
    varying_df = create_values_df(spark, [1, 3, 3 + 1e-12, 3.1, 7])
    constant_df = create_values_df(spark, [2, 2])
    assert_same_rows(
        build_equal_width_histograms(
            {"spread": varying_df, "flat": constant_df}, bins=4
        ),
        [
            ("spread", 1, 1, 3, 3),
            ("spread", 2, 3, 5, 1),
            ("spread", 3, 5, 7, 1),
            ("spread", 4, 7, 9, 0),
            ("flat", 1, 2, 2, 2),
        ],
    )


def test_trend_recovers_linear_relationship(spark):
    x = np.arange(1.0, 40) ** 3
    trend = fit_trend(spark, x, 2 + x / 1e5)

    for column in (trend.fit, trend.lo, trend.hi):
        np.testing.assert_allclose(column, 2 + trend.x / 1e5, atol=1e-6)


def test_trend_falls_back_to_linear_fit_with_few_distinct_points(spark):
    x, y = [1, 1, 2, 4, 9], [3, 2, 5, 1, 4]
    trend = fit_trend(spark, x, y)

    np.testing.assert_allclose(trend.fit, np.polyval(np.polyfit(x, y, 1), trend.x))
    assert fit_trend(spark, [1, 2], [3, 4]).lo.isna().all()
    assert fit_trend(spark, [1, 1], [3, 4]).empty


def test_nonlinear_trend_matches_reference_spline(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(1, 200, 500).astype(float)
    y = np.sin(x / 25) + rng.normal(0, 0.4, len(x))
    assert_matches_reference_spline(fit_trend(spark, x, y), x, y)


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
def test_popularity_trend_matches_reference_spline(dataset, request):
    data = request.getfixturevalue(dataset)
    items = compute_item_profile(data.ratings).toPandas()
    trend = popularity_trend(data.spark, data.folder).toPandas()
    assert_matches_reference_spline(
        trend, items.n.to_numpy(float), items.mean_rating.to_numpy()
    )
