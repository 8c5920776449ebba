"""Fit a smooth trend with a 95% confidence band to any number of points.

The curve is a natural cubic regression spline whose curvature is penalized at the strength that
minimizes generalized cross-validation (Wood, *Generalized Additive Models*, 2017, section 5.3).
Between two knots every basis function is a cubic, so a dozen power sums per interval are sufficient
statistics for the fit. Spark computes those, leaving a 10x10 system to solve on the driver.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.numeric import sum_columns
from stargauge.operators.ordering import exact_quantiles
from stargauge.session import create_local_df
from stargauge.sources.scratch import materialize_with_metrics

NUM_KNOTS = 10
CURVE_POINTS = 80
Z_SCORE_95 = 1.96
PENALTY_GRID_SIZE = 2000
TREND_SCHEMA = "point int, x double, fit double, lo double, hi double"

_POWERS = np.arange(4)


def fit_smooth_trend(
    df: DataFrame, x: str, y: str, size: int = CURVE_POINTS
) -> DataFrame:
    """Return the trend of ``y`` at ``size`` evenly spaced ``x`` values: ``point, x, fit, lo, hi``.

    Falls back to a least-squares line with fewer distinct ``x`` values than knots, and returns no
    rows with fewer than two. The band is null if there are no residual degrees of freedom.
    """
    spark = df.sparkSession
    stats_df, metrics = materialize_with_metrics(
        df.groupBy(F.col(x).cast("double").alias("x")).agg(
            F.count("*").alias("weight"),
            F.avg(y).alias("mean"),
            F.var_pop(y).alias("variance"),
        ),
        distinct=F.count("*"),
        centre=F.try_divide(F.sum(F.col("weight") * F.col("mean")), F.sum("weight")),
    )
    if metrics["distinct"] < 2:
        return create_local_df(spark, [], TREND_SCHEMA)
    num_intervals = NUM_KNOTS - 1 if metrics["distinct"] >= NUM_KNOTS else 1
    spline = NaturalSpline.through(
        np.array(exact_quantiles(stats_df, "x", num_intervals))
    )
    centred_df = stats_df.withColumn("mean", F.col("mean") - metrics["centre"])
    knot_values, covariance = _fit_penalized_spline(
        spline, *_build_normal_equations(centred_df, spline)
    )

    grid = np.linspace(spline.knots[0], spline.knots[-1], size)
    basis = spline.basis(grid)
    fit = metrics["centre"] + basis @ knot_values
    lo = hi = [None] * size
    if covariance is not None:
        margin = Z_SCORE_95 * np.sqrt(
            np.maximum(((basis @ covariance) * basis).sum(axis=1), 0)
        )
        lo, hi = fit - margin, fit + margin
    return create_local_df(
        spark, zip(range(1, size + 1), grid, fit, lo, hi), TREND_SCHEMA
    )


@dataclass(frozen=True, eq=False)
class NaturalSpline:
    """A natural cubic spline (zero curvature at both ends), parameterized by its knot values."""

    knots: np.ndarray
    # For each interval, the map from knot values to the coefficients of a cubic on [0, 1].
    cubics: np.ndarray
    # The squared norm of ``roughness @ knot_values`` is the integrated squared curvature.
    roughness: np.ndarray

    @classmethod
    def through(cls, knots: np.ndarray) -> "NaturalSpline":
        widths = np.diff(knots)
        identity = np.eye(len(knots))
        first_diffs = np.diff(identity, axis=0)
        slope_diffs = np.diff(first_diffs / widths[:, None], axis=0)
        gram = np.zeros((len(knots), len(knots)))
        for i, width in enumerate(widths):
            gram[i : i + 2, i : i + 2] += width / 6 * np.array([[2, 1], [1, 2]])
        interior_gram = gram[1:-1, 1:-1]
        curvature = np.pad(
            np.linalg.solve(interior_gram, slope_diffs), ((1, 1), (0, 0))
        )
        scale = widths[:, None] ** 2 / 6
        start = scale * curvature[:-1]
        end = scale * curvature[1:]
        cubics = np.stack(
            [identity[:-1], first_diffs - 2 * start - end, 3 * start, end - start],
            axis=1,
        )
        return cls(
            knots,
            cubics,
            np.linalg.solve(np.linalg.cholesky(interior_gram), slope_diffs),
        )

    def basis(self, x: np.ndarray) -> np.ndarray:
        """Return the design matrix that maps knot values to the spline's values at ``x``."""
        interval = np.searchsorted(self.knots[1:-1], x)
        normalized_x = (x - self.knots[interval]) / np.diff(self.knots)[interval]
        return np.einsum(
            "xp,xpk->xk", normalized_x[:, None] ** _POWERS, self.cubics[interval]
        )


def _build_normal_equations(
    stats_df: DataFrame, spline: NaturalSpline
) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Compute X'X, X'y, y'y and the point count from one row of power sums per knot interval."""
    knots = spline.knots.tolist()
    interval = sum_columns(
        [F.lit(0), *((F.col("x") > knot).cast("int") for knot in knots[1:-1])]
    )
    left = F.lit(knots)[F.col("interval")]
    right = F.lit(knots)[F.col("interval") + 1]
    weight, mean = F.col("weight"), F.col("mean")
    power_sums_df = (
        stats_df.withColumn("interval", interval)
        .withColumn("along", (F.col("x") - left) / (right - left))
        .groupBy("interval")
        .agg(
            F.array(*(F.sum(weight * F.pow("along", power)) for power in range(7))),
            F.array(
                *(F.sum(weight * mean * F.pow("along", power)) for power in range(4))
            ),
            F.sum(weight * (mean * mean + F.col("variance"))),
        )
    )
    xtx, xty, yty, n = 0.0, 0.0, 0.0, 0.0
    for interval_index, x_sums, xy_sums, yy_sum in power_sums_df.collect():
        cubic = spline.cubics[interval_index]
        xtx += cubic.T @ np.array(x_sums)[_POWERS[:, None] + _POWERS] @ cubic
        xty += cubic.T @ np.array(xy_sums)
        yty += yy_sum
        n += x_sums[0]
    return xtx, xty, yty, n


def _fit_penalized_spline(
    spline: NaturalSpline, xtx: np.ndarray, xty: np.ndarray, yty: float, n: float
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the knot values and their covariance at the penalty with the lowest GCV score.

    In a basis where X'X is the identity and the penalty is diagonal, each coefficient shrinks
    independently, so all penalties are scored at once.
    """
    whitening = np.linalg.inv(np.linalg.cholesky(xtx)).T
    _, singular_values, rotation = np.linalg.svd(
        np.pad(spline.roughness @ whitening, ((0, 2), (0, 0)))
    )
    to_knot_values = whitening @ rotation.T
    eigenvalues = np.append(singular_values[:-2] ** 2, [0, 0])
    coefficients = to_knot_values.T @ xty

    penalties = np.zeros(1)
    if len(eigenvalues) > 2:
        penalties = np.geomspace(
            1e8 / eigenvalues[-3], 1e-6 / eigenvalues[0], PENALTY_GRID_SIZE
        )
    shrinkage = 1 / (1 + penalties[:, None] * eigenvalues)
    unpenalized_rss = max(yty - coefficients @ coefficients, 0)
    rss = unpenalized_rss + (((1 - shrinkage) * coefficients) ** 2).sum(axis=1)
    residual_dof = n - shrinkage.sum(axis=1)
    if n <= 2:
        return to_knot_values @ coefficients, None
    best = np.argmin(rss / residual_dof**2)
    covariance = (
        (to_knot_values * shrinkage[best])
        @ to_knot_values.T
        * rss[best]
        / residual_dof[best]
    )
    return to_knot_values @ (shrinkage[best] * coefficients), covariance
