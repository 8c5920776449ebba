"""Queries for tuning the regularization strength and comparing models on held-out ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.numeric import double
from stargauge.models import tuning
from stargauge.models.bias import (
    FULL_MODEL,
    ITEM_MODEL,
    ITEM_USER_MODEL,
    MODEL_NAMES,
    NO_REGULARIZATION,
    BiasModel,
    Terms,
)
from stargauge.models.evaluation import overall_error
from stargauge.operators.holdout import Splits
from stargauge.session import create_local_df
from stargauge.sources.dataset import Dataset
from stargauge.sources.schemas import PAIR


def mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline test RMSE from predicting the training mean for every row."""
    splits = Splits(Dataset(spark, data_dir).ratings)
    mu = double(splits.train.agg(F.avg("rating")).first()[0])
    metrics_df = overall_error(splits.test.withColumn("prediction", mu))
    return metrics_df.select(mu.alias("mu"), "n", "rmse")


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularized item model's test RMSE, with row counts to verify full coverage."""
    splits = Splits(Dataset(spark, data_dir).ratings)
    return overall_error(BiasModel.fit(splits.train, ITEM_MODEL).predict(splits.test))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test rating with the predictions of the four unregularized models."""
    data = Dataset(spark, data_dir)
    splits = Splits(data.ratings)
    model = BiasModel.fit(splits.train, FULL_MODEL, NO_REGULARIZATION, data.genres)
    prediction_cols = {
        f"p_{name}": model.prediction(terms) for terms, name in MODEL_NAMES.items()
    }
    test_df = model.attach(splits.drawn_for_test, "inner")
    return test_df.withColumns(prediction_cols).select(
        *PAIR, "rating", *prediction_cols
    )


def sweep_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item model's test RMSE at strengths 0, 0.25, ..., 10."""
    return _get_test_error_curve(Dataset(spark, data_dir), ITEM_MODEL)


def sweep_item_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item-user model's test RMSE at shared strengths 0, 0.25, ..., 10."""
    return _get_test_error_curve(Dataset(spark, data_dir), ITEM_USER_MODEL)


def sweep_item_user_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full model's test RMSE at shared strengths 0, 0.25, ..., 10."""
    return _get_test_error_curve(Dataset(spark, data_dir), FULL_MODEL)


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest test RMSE and its strength for each model except the mean baseline."""
    curves = _get_test_error_curves(Dataset(spark, data_dir), FULL_MODEL)
    best_scores = [
        (name, *curves.score(terms, tuning.TUNED))
        for terms, name in MODEL_NAMES.items()
        if terms
    ]
    return create_local_df(spark, best_scores, tuning.SCORE_SCHEMA)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test RMSE of six models, from the mean baseline to the tuned full model."""
    return _get_test_error_curves(Dataset(spark, data_dir), FULL_MODEL).leaderboard()


def regularization_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test RMSE of the item and item-user models with and without regularization."""
    return _get_test_error_curves(
        Dataset(spark, data_dir), ITEM_USER_MODEL
    ).regularization_gains()


def final_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the full model on the dev set and compute its validation RMSE at every strength."""
    data = Dataset(spark, data_dir)
    return tuning.validation_curve(
        *tuning.compute_test_and_validation_curves(Splits(data.ratings), data.genres)
    )


def cross_validate_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item-user model's RMSE at every strength using five-fold cross-validation."""
    return tuning.cross_validate(Dataset(spark, data_dir).ratings)


def sweep_separate_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search item and user strengths over 0, 1, ..., 10, reporting RMSE on the feed."""
    data = Dataset(spark, data_dir)
    return tuning.grid_search_strengths(data.ratings, data.events)


def refine_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the real-valued strength in [0, 10] that minimizes the item-user model's feed RMSE."""
    data = Dataset(spark, data_dir)
    return tuning.refine_strength(data.ratings, data.events)


def _get_test_error_curves(data: Dataset, terms: Terms) -> tuning.ErrorCurves:
    splits = Splits(data.ratings)
    return tuning.compute_test_curves(
        splits, terms, data.genres if terms == FULL_MODEL else None
    )


def _get_test_error_curve(data: Dataset, terms: Terms) -> DataFrame:
    return (
        _get_test_error_curves(data, terms)
        .curve(terms)
        .withColumnRenamed("n_scored", "n_test")
    )
