"""Summary statistics, distributions and data quality checks for the rating history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.models.bias import FULL_MODEL, NO_REGULARIZATION, USER, BiasModel
from stargauge.models.diagnostics import compute_histograms
from stargauge.models.feedback import feedback_by_year
from stargauge.operators import profiles
from stargauge.operators.smoothing import fit_smooth_trend
from stargauge.sources.dataset import Dataset


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of ratings and their mean."""
    ratings = Dataset(spark, data_dir).ratings
    return ratings.agg(F.count("*").alias("n"), F.avg("rating").alias("mu"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dataset counts, the mean rating and the RMSE of the global-mean baseline."""
    data = Dataset(spark, data_dir)
    return profiles.summarize_ratings(data.ratings, data.genres)


def key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of ratings behind every item, user and genre string."""
    data = Dataset(spark, data_dir)
    return profiles.count_support_by_key(data.ratings, data.genres)


def item_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's mean rating."""
    return profiles.compute_item_profile(Dataset(spark, data_dir).ratings).drop("n")


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated item's title, rating count and mean rating."""
    data = Dataset(spark, data_dir)
    profile = profiles.compute_item_profile(data.ratings).join(
        data.titles, "item_id", "left"
    )
    return profile.select("item_id", "title", "n", "mean_rating")


def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct rated items with titles. A holdout split keeps them all in the development set."""
    data = Dataset(spark, data_dir)
    items = data.ratings.select("item_id").distinct()
    return items.join(data.titles, "item_id", "left")


def histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin item means, user effects, user activity and genre effects into 30 equal-width bins each."""
    data = Dataset(spark, data_dir)
    model = BiasModel.fit(data.ratings, FULL_MODEL, NO_REGULARIZATION, data.genres)
    return compute_histograms(model, activity=model.effects[USER])


def histogram_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of ratings per user with bin edges 0, 5, ..., 250."""
    user_counts = profiles.count_by(Dataset(spark, data_dir).ratings, "user_id")
    return profiles.activity_histogram(user_counts)


def popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smooth trend of item mean rating against rating count, with a 95% confidence band."""
    return fit_smooth_trend(
        profiles.compute_item_profile(Dataset(spark, data_dir).ratings),
        "n",
        "mean_rating",
    )


def popularity_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate prior item effects with each year's rating counts, controlling for prior popularity."""
    return feedback_by_year(Dataset(spark, data_dir).ratings)


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows with each data quality issue that would distort a split or model fit."""
    data = Dataset(spark, data_dir)
    return profiles.count_quality_issues(data.raw_ratings, data.catalogue)


def approx_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count for each individual genre, per year and overall."""
    data = Dataset(spark, data_dir)
    return profiles.estimate_audiences(data.ratings, data.genres)
