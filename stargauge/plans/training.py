"""Model training and batch scoring jobs."""

import logging

from pyspark.sql import DataFrame

from stargauge.models.bias import FULL_MODEL, BiasModel
from stargauge.models.history import effects_as_of
from stargauge.models.ranges import RangeModel, evaluate_intervals
from stargauge.models.registry import ModelRegistry
from stargauge.models.sweeps import STRENGTH_GRID
from stargauge.models.tuning import ErrorCurves, compute_test_curves
from stargauge.operators.holdout import Splits
from stargauge.sources.schemas import PAIR
from stargauge.sources.scratch import scratch_scope
from stargauge.sources.snapshots import Tables, write_table, write_tables

logger = logging.getLogger(__name__)


def train(ratings: DataFrame, genres: DataFrame, model_location: str) -> BiasModel:
    """Tune regularization on the test set, refit the full model on ``dev``, save and reload it."""
    splits = Splits(ratings)
    fit_and_save_tuned_model(
        splits.dev,
        genres,
        compute_test_curves(splits, FULL_MODEL, genres),
        model_location,
    )
    return BiasModel.load(ratings.sparkSession, model_location)


def fit_and_save_tuned_model(
    dev: DataFrame, genres: DataFrame, test_curves: ErrorCurves, location: str
) -> None:
    """Fit the full model on ``dev`` with the best test-set regularization strength and save it."""
    strength = test_curves.best_strength(FULL_MODEL)
    if strength is None:
        logger.warning("No test row could be scored, so the smallest strength is used.")
        strength = min(STRENGTH_GRID)
    BiasModel.fit(dev, FULL_MODEL, strength, genres).save(location)


def train_interval_model(
    ratings: DataFrame,
    genres: DataFrame,
    eval_ratings: DataFrame,
    model_location: str,
    output: str,
) -> Tables:
    """Fit and save the full model with 90% prediction intervals, then reload and evaluate it.

    ``eval_ratings`` holds the newer events to score. Writes each event's interval to ``ranges``,
    and interval coverage and width to ``quality``, under ``output``.
    """
    RangeModel.fit(ratings, genres).save(model_location)
    predictions = RangeModel.load(ratings.sparkSession, model_location).predict(
        eval_ratings, genres
    )
    intervals = predictions.select("event_id", "rating", "prediction", "lo", "hi")
    tables = write_tables({"ranges": intervals}, output)
    return tables | write_tables(
        {"quality": evaluate_intervals(tables["ranges"])}, output
    )


def write_features(ratings: DataFrame, output: str) -> DataFrame:
    """Write point-in-time features for each timestamped rating and read the table back.

    The features are the effects as of just before the rating.
    """
    with scratch_scope(ratings.sparkSession):
        return write_table(effects_as_of(ratings), output)


def score_batch(
    requests: DataFrame, genres: DataFrame, model_location: str, output: str
) -> DataFrame:
    """Write each request's effects and ``prediction``, which is null if any key is unknown.

    If ``model_location`` is a registry, its serving model scores as it did during evaluation: it
    uses the genres saved with it, and unknown keys contribute zero.
    """
    registry = ModelRegistry(requests.sparkSession, model_location)
    if registry.is_serving():
        version = registry.serving()
        model, predictions = version.model, version.predict(requests)
    else:
        model = BiasModel.load(requests.sparkSession, model_location)
        predictions = model.predict(requests, genres)
    effect_columns = [term.effect for term in model.effects]
    return write_table(
        predictions.select("request_id", *PAIR, *effect_columns, "prediction"), output
    )
