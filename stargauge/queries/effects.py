"""Bias model effects, unregularized and at the default strength of 3, and their rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.models import diagnostics
from stargauge.models.bias import (
    DEFAULT_STRENGTH,
    FULL_MODEL,
    GENRES,
    ITEM,
    ITEM_MODEL,
    ITEM_USER_MODEL,
    NO_REGULARIZATION,
    USER,
    BiasModel,
)
from stargauge.models.extensions import genre_affinity
from stargauge.operators.holdout import Splits
from stargauge.operators.joins import enrich_with_catalogue
from stargauge.operators.profiles import count_by
from stargauge.operators.rankings import get_top_and_bottom_k
from stargauge.sources.dataset import Dataset
from stargauge.sources.schemas import PAIR


def residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's count and residual sum, sufficient to derive its effect at any strength."""
    return _items(Dataset(spark, data_dir).ratings, NO_REGULARIZATION).select(
        "item_id", "n", "residual_sum"
    )


def item_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviation of each item's mean rating from the global mean."""
    return _items(Dataset(spark, data_dir).ratings, NO_REGULARIZATION)


def item_bias_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's effect, regularized to shrink small-sample estimates toward zero."""
    return _items(Dataset(spark, data_dir).ratings, DEFAULT_STRENGTH).drop(
        "residual_sum"
    )


def user_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's effect after controlling for item effects."""
    return _users(Dataset(spark, data_dir), NO_REGULARIZATION)


def user_bias_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's regularized effect, fitted on the regularized item model's residuals."""
    return _users(Dataset(spark, data_dir), DEFAULT_STRENGTH)


def genre_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre string's effect after controlling for item and user effects."""
    return _genres(Dataset(spark, data_dir), NO_REGULARIZATION)


def genre_bias_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regularized genre string effects, fitted on the regularized item-user model's residuals."""
    return _genres(Dataset(spark, data_dir), DEFAULT_STRENGTH)


def shrinkage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's raw and regularized effect to show the shrinkage of low-support items."""
    return diagnostics.shrinkage(
        _items(Dataset(spark, data_dir).ratings, NO_REGULARIZATION)
    )


def join_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each item's raw row count to its effect and valid row count (null if no rows are valid)."""
    data = Dataset(spark, data_dir)
    raw_counts = count_by(data.raw_ratings, "item_id").withColumnRenamed("n", "n_rows")
    return raw_counts.join(
        _items(data.ratings, NO_REGULARIZATION).drop("residual_sum"), "item_id", "left"
    )


def attach_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to the regularized effects of its item, user and genre string."""
    data = Dataset(spark, data_dir)
    model = BiasModel.fit(data.ratings, FULL_MODEL, attributes=data.genres)
    with_effects = model.attach(data.ratings.select(*PAIR, "rating"), packed=True)
    return with_effects.select(*PAIR, "rating", "b_i", "b_u", "b_g")


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with the regularized item model's prediction, error and squared error."""
    ratings = Dataset(spark, data_dir).ratings
    return (
        BiasModel.fit(ratings, ITEM_MODEL)
        .predict(ratings)
        .select(*PAIR, "rating", "prediction")
        .withColumn("error", F.col("rating") - F.col("prediction"))
        .withColumn("squared_error", F.pow("error", 2))
    )


def extreme_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten items by raw effect, with counts that show their low support."""
    data = Dataset(spark, data_dir)
    return _rank_extreme_items(data.ratings, data.titles, NO_REGULARIZATION)


def extreme_items_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten items by raw effect on the training set, with rating counts."""
    data = Dataset(spark, data_dir)
    return _rank_extreme_items(
        Splits(data.ratings).train, data.titles, NO_REGULARIZATION
    )


def extreme_items_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten items by regularized effect."""
    data = Dataset(spark, data_dir)
    return _rank_extreme_items(data.ratings, data.titles, DEFAULT_STRENGTH)


def extreme_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten users by effect, with rating counts."""
    return get_top_and_bottom_k(
        user_bias(spark, data_dir).select("user_id", "b_u", "n"), "user_id", "b_u"
    )


def extreme_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten genre strings by effect, with rating counts."""
    return get_top_and_bottom_k(
        genre_bias(spark, data_dir).select("genres", "b_g", "n"), "genres", "b_g"
    )


def top_items_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items in each individual genre by regularized effect."""
    data = Dataset(spark, data_dir)
    rankings = diagnostics.top_items_by_genre(
        _items(data.ratings, DEFAULT_STRENGTH), data.catalogue
    )
    return rankings.select("label", "rank", "item_id", "title", "b_i", "n")


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's affinity for each individual genre they have rated."""
    data = Dataset(spark, data_dir)
    return genre_affinity(data.ratings, data.genres)


def _items(ratings: DataFrame, strength: float) -> DataFrame:
    return BiasModel.fit(ratings, ITEM_MODEL, strength).effects[ITEM].drop("total")


def _users(data: Dataset, strength: float) -> DataFrame:
    model = BiasModel.fit(data.ratings, ITEM_MODEL, strength)
    return model.next_effect(data.ratings, USER).drop("residual_sum")


def _genres(data: Dataset, strength: float) -> DataFrame:
    model = BiasModel.fit(data.ratings, ITEM_USER_MODEL, strength, data.genres)
    return model.next_effect(data.ratings, GENRES).drop("residual_sum")


def _rank_extreme_items(
    ratings: DataFrame, titles: DataFrame, strength: float
) -> DataFrame:
    ranked = get_top_and_bottom_k(_items(ratings, strength), "item_id", "b_i")
    return enrich_with_catalogue(ranked, titles).select(
        "side", "rank", "item_id", "title", "b_i", "n"
    )
