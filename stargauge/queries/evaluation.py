"""Evaluate models trained on historical ratings against later ratings.

Unless stated otherwise, each query scores the feed events whose user and item are both known.
"""

from pyspark.sql import DataFrame, SparkSession

from stargauge.models import evaluation, extensions
from stargauge.models.bias import FULL_MODEL, ITEM_USER_MODEL, BiasModel
from stargauge.models.recommendations import recommend_by_effects
from stargauge.operators.joins import enrich_with_catalogue
from stargauge.operators.rankings import get_top_and_bottom_k
from stargauge.sources.dataset import Dataset
from stargauge.sources.scratch import materialize


def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest, predicting each year from earlier years only."""
    data = Dataset(spark, data_dir)
    return evaluation.backtest(data.ratings, data.genres)


def cold_start_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE on all events, including the cold-start users and items that holdouts exclude."""
    data = Dataset(spark, data_dir)
    return evaluation.error_by_novelty(_fit_full_model(data), data.events, data.genres)


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and regularized RMSE by the item's or user's number of training ratings."""
    data = Dataset(spark, data_dir)
    return evaluation.shrinkage_gain_by_support(data.ratings, data.events)


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed ratings in half-star bins."""
    data = Dataset(spark, data_dir)
    return evaluation.calibration(_fit_full_model(data).predict_known(data.events))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise ranking accuracy for each user against their later ratings."""
    data = Dataset(spark, data_dir)
    return evaluation.pairwise_accuracy(_fit_full_model(data), data.events)


def drifting_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten items by drift from predicted ratings, to flag stale effects."""
    data = Dataset(spark, data_dir)
    drifts = materialize(evaluation.item_drift(_fit_full_model(data), data.events))
    return enrich_with_catalogue(
        get_top_and_bottom_k(drifts, "item_id", "drift"), data.titles
    )


def recommendation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and later observed ratings for items recommended from the history."""
    data = Dataset(spark, data_dir)
    recommendations = recommend_by_effects(_fit_full_model(data), data.ratings)
    return evaluation.list_outcomes(recommendations, data.events)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of absolute training error per genre string."""
    data = Dataset(spark, data_dir)
    predictions = _fit_full_model(data).predict(
        data.ratings.drop("rated_at"), packed=True
    )
    return evaluation.error_quantiles(predictions, "genres")


def bootstrap_rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE for three models, with 95% confidence intervals from 200 user-level resamples."""
    data = Dataset(spark, data_dir)
    return evaluation.bootstrap_errors(
        BiasModel.fit(data.ratings, ITEM_USER_MODEL), data.events
    )


def popularity_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an item popularity effect and compare RMSE with and without it per popularity bucket."""
    data = Dataset(spark, data_dir)
    return extensions.popularity_gains(data.ratings, data.events)


def extra_effects_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE across choices of third effect: genres, release year, month, weekday or none."""
    data = Dataset(spark, data_dir)
    return extensions.third_effect_gains(data.ratings, data.events, data.catalogue)


def _fit_full_model(data: Dataset) -> BiasModel:
    return BiasModel.fit(data.ratings, FULL_MODEL, attributes=data.genres)
