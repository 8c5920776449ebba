"""Tune the regularization strength and compare models by their held-out error."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.polynomial import chebyshev
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.hashing import pair_hash_int
from stargauge.functions.numeric import COMPARISON_DECIMALS
from stargauge.models.bias import (
    DEFAULT_STRENGTH,
    FULL_MODEL,
    ITEM_MODEL,
    ITEM_USER_MODEL,
    MEAN_MODEL,
    NO_REGULARIZATION,
    USER,
    Terms,
)
from stargauge.models.sweeps import STRENGTH_GRID, GridModel, Scenarios, prediction_rmse
from stargauge.operators.holdout import Splits
from stargauge.session import run_concurrently, create_local_df
from stargauge.sources.schemas import PAIR
from stargauge.sources.scratch import materialize
from stargauge.sources.sizing import ensure_parallelism

# Spark disables whole-stage codegen for a stage with more than 100 fields.
STRENGTHS_PER_PASS = 64

Score = tuple[float | None, float | None]

TUNED = "tuned"
# Methods compared in reports, as (terms, strength). The strength is fixed, TUNED or None (unused).
METHODS = {
    "mean": (MEAN_MODEL, None),
    "item": (ITEM_MODEL, NO_REGULARIZATION),
    "item_user": (ITEM_USER_MODEL, NO_REGULARIZATION),
    "item_user_genre": (FULL_MODEL, NO_REGULARIZATION),
    "item_user_tuned": (ITEM_USER_MODEL, TUNED),
    "item_user_genre_tuned": (FULL_MODEL, TUNED),
}
REGULARIZATION_METHODS = {
    "item_raw": (ITEM_MODEL, NO_REGULARIZATION),
    "item_regularized": (ITEM_MODEL, DEFAULT_STRENGTH),
    "item_tuned": (ITEM_MODEL, TUNED),
    "item_user_raw": (ITEM_USER_MODEL, NO_REGULARIZATION),
    "item_user_tuned": (ITEM_USER_MODEL, TUNED),
}
SCORE_SCHEMA = "method string, lambda double, rmse double"

NUM_FOLDS = 5
FOLD_SEED = 1986
INTEGER_STRENGTHS = tuple(map(float, range(11)))
INTERPOLATION_POINTS = 24


def lowest[Setting](errors: Mapping[Setting, float | None]) -> Setting | None:
    """Return the setting with the lowest error (the smallest on ties), or None if none has one."""
    scored = [
        (round(error, COMPARISON_DECIMALS), setting)
        for setting, error in errors.items()
        if error is not None
    ]
    return min(scored)[1] if scored else None


@dataclass(frozen=True)
class ErrorCurves:
    """Held-out RMSE at every strength, for a model and for each prefix of its terms."""

    spark: SparkSession
    n_scored: int
    rmse: Mapping[Terms, Mapping[float, float | None]]

    def best_strength(self, terms: Terms) -> float | None:
        return lowest(self.rmse[terms])

    def score(self, terms: Terms, strength: float | str | None) -> Score:
        """Return the strength and RMSE for one of the ``METHODS``."""
        errors = self.rmse[terms]
        if strength is None:
            return None, next(iter(errors.values()))
        resolved_strength = self.best_strength(terms) if strength == TUNED else strength
        return resolved_strength, errors.get(resolved_strength)

    def curve(self, terms: Terms) -> DataFrame:
        """Return one model's error curve: ``lambda, n_scored, rmse, is_best``."""
        best = self.best_strength(terms)
        rows = [
            (strength, self.n_scored, rmse, strength == best)
            for strength, rmse in self.rmse[terms].items()
        ]
        schema = "lambda double, n_scored bigint, rmse double, is_best boolean"
        return create_local_df(self.spark, rows, schema)

    def leaderboard(self) -> DataFrame:
        """Compare six models, from global mean to fully tuned: ``step, method, lambda, rmse``."""
        rows = [
            (step, name, *self.score(*METHODS[name]))
            for step, name in enumerate(METHODS, 1)
        ]
        return create_local_df(self.spark, rows, f"step int, {SCORE_SCHEMA}")

    def regularization_gains(self) -> DataFrame:
        """Compare raw and regularized item and item-user models: ``method, lambda, rmse``."""
        rows = [
            (name, *self.score(*method))
            for name, method in REGULARIZATION_METHODS.items()
        ]
        return create_local_df(self.spark, rows, SCORE_SCHEMA)


def compute_error_curves(
    train: DataFrame,
    held_out: DataFrame,
    terms: Terms,
    attributes: DataFrame | None = None,
    grid: Sequence[float] = STRENGTH_GRID,
    origin: DataFrame | None = None,
) -> ErrorCurves:
    """Fit on ``train`` at every strength and score the held-out rows whose keys are all known.

    If both were split from the same ``origin``, hot key detection runs only on that DataFrame.
    """
    models = [terms[:length] for length in range(len(terms) + 1)]
    rmse = {model: dict.fromkeys(map(float, grid)) for model in models}
    n_scored = 0
    for start in range(0, len(grid), STRENGTHS_PER_PASS):
        strengths = grid[start : start + STRENGTHS_PER_PASS]
        results = GridModel.errors(
            train, held_out, terms, strengths, attributes, origin
        )
        for slot, count, *errors in results:
            n_scored = count
            for model, error in zip(models, errors, strict=True):
                rmse[model][float(strengths[slot])] = error
    return ErrorCurves(train.sparkSession, n_scored, rmse)


def compute_test_curves(
    splits: Splits, terms: Terms, attributes: DataFrame | None
) -> ErrorCurves:
    """Compute the error curves of a model fitted on ``train`` and scored on ``test``."""
    drops_cold_start_rows = set(PAIR) <= {term.key for term in terms}
    held_out = splits.drawn_for_test if drops_cold_start_rows else splits.test
    return compute_error_curves(
        splits.train, held_out, terms, attributes, origin=splits.origin
    )


def compute_test_and_validation_curves(
    splits: Splits, genres: DataFrame
) -> tuple[ErrorCurves, ErrorCurves]:
    """Compute the full model's test curves and, refitting on ``dev``, its validation curves."""
    dev, validation = splits.dev, splits.validation
    test_curves, validation_curves = run_concurrently(
        genres.sparkSession,
        lambda: compute_test_curves(splits, FULL_MODEL, genres),
        lambda: compute_error_curves(
            dev, validation, FULL_MODEL, genres, origin=splits.origin
        ),
    )
    return test_curves, validation_curves


def validation_curve(
    test_curves: ErrorCurves, validation_curves: ErrorCurves
) -> DataFrame:
    """Return the full model's validation error per strength, flagging the minimum and tuned rows.

    ``is_minimum`` is optimistic because it was selected on the validation set itself. ``is_tuned``
    was selected on the test set beforehand and gives the error to expect on new data.
    """
    tuned_strength = F.lit(test_curves.best_strength(FULL_MODEL))
    return (
        validation_curves.curve(FULL_MODEL)
        .withColumnsRenamed({"n_scored": "n_validation", "is_best": "is_minimum"})
        .withColumn("is_tuned", F.col("lambda").eqNullSafe(tuned_strength))
    )


def cross_validate(
    ratings: DataFrame,
    grid: Sequence[float] = STRENGTH_GRID,
    n_folds: int = NUM_FOLDS,
    seed: int = FOLD_SEED,
) -> DataFrame:
    """Return the item-user model's mean, minimum and maximum RMSE across folds for each strength.

    All ratings of a user-item pair share a fold, so duplicates cannot leak into training.
    """
    fold = (pair_hash_int(seed, 8) % n_folds).cast("int").alias("fold")
    ratings_with_fold = materialize(
        ensure_parallelism(ratings).select(*PAIR, "rating", fold)
    )
    fold_scenarios = Scenarios("fold", range(n_folds), trains=operator.ne)
    model = GridModel.fit(
        ratings_with_fold, ITEM_USER_MODEL, grid, scenarios=fold_scenarios
    )
    metrics_by_slot = dict(
        model.score(ratings_with_fold)
        .groupBy("slot", "fold")
        .agg(F.count("*").alias("n"), prediction_rmse(ITEM_USER_MODEL).alias("rmse"))
        .groupBy("slot")
        .agg(F.struct(F.sum("n"), F.avg("rmse"), F.min("rmse"), F.max("rmse")))
        .collect()
    )
    empty_metrics = (0, None, None, None)
    metrics = {
        strength: metrics_by_slot.get(slot, empty_metrics)
        for slot, strength in enumerate(model.grid)
    }
    best = lowest(
        {strength: mean_rmse for strength, (_, mean_rmse, _, _) in metrics.items()}
    )
    return create_local_df(
        ratings.sparkSession,
        [(strength, *values, strength == best) for strength, values in metrics.items()],
        "lambda double, n_scored bigint, mean_rmse double, min_rmse double, max_rmse double, "
        "is_best boolean",
    )


def grid_search_strengths(
    train: DataFrame, held_out: DataFrame, grid: Sequence[float] = INTEGER_STRENGTHS
) -> DataFrame:
    """Return the item-user model's RMSE for every combination of item and user strength.

    A user's residual sum depends only on the item strength, so one sweep covers all combinations.
    """
    grid = list(map(float, grid))
    n_user = F.col(USER.support)
    user_residual_sum = F.col(USER.effect) * (n_user + F.col("lambda"))
    combinations = (
        GridModel.fit(train, ITEM_USER_MODEL, grid)
        .score(held_out)
        .withColumn("lambda_user", F.explode(F.lit(grid)))
        .withColumn(USER.effect, user_residual_sum / (n_user + F.col("lambda_user")))
        .groupBy("lambda", "lambda_user")
        .agg(F.count("*"), prediction_rmse(ITEM_USER_MODEL))
    )
    metrics = {
        (item_strength, user_strength): (0, None)
        for item_strength in grid
        for user_strength in grid
    }
    metrics |= {row[:2]: row[2:] for row in combinations.collect()}
    best = lowest({pair: rmse for pair, (_, rmse) in metrics.items()})
    return create_local_df(
        train.sparkSession,
        [(*pair, *values, pair == best) for pair, values in metrics.items()],
        "lambda_item double, lambda_user double, n_scored bigint, rmse double, is_best boolean",
    )


def refine_strength(
    train: DataFrame, held_out: DataFrame, max_strength: float = STRENGTH_GRID[-1]
) -> DataFrame:
    """Find the continuous strength in ``[0, max_strength]`` that minimizes the item-user RMSE.

    The squared error is a rational function of the strength with poles only at -1, -2, and so on.
    As a function of ``log(1 + strength)`` it is smooth enough that interpolating at 24 Chebyshev
    nodes matches it to rounding error. One sweep therefore finds the global minimum, whereas a
    bracketing search would refit the model at every step and could converge to a local minimum.
    """
    log_max = np.log1p(max_strength)
    nodes = (chebyshev.chebpts2(INTERPOLATION_POINTS) + 1) / 2 * log_max
    curves = compute_error_curves(
        train, held_out, ITEM_USER_MODEL, grid=np.expm1(nodes).tolist()
    )
    result = (0, None, None)
    if curves.n_scored:
        mse = np.square(list(curves.rmse[ITEM_USER_MODEL].values()))
        polynomial = chebyshev.Chebyshev.fit(nodes, mse, len(nodes) - 1)
        critical_points = np.clip(polynomial.deriv().trim().roots().real, 0, log_max)
        best = min([0, log_max, *critical_points], key=polynomial)
        result = (
            curves.n_scored,
            min(np.expm1(best), max_strength),
            np.sqrt(max(polynomial(best), 0)),
        )
    return create_local_df(
        train.sparkSession, [result], "n_scored bigint, lambda double, rmse double"
    )
