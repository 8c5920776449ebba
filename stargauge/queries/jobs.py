"""End-to-end jobs from :mod:`stargauge.plans`. Each reads back and returns its main output table."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.models.bias import FULL_MODEL, BiasModel
from stargauge.plans import training
from stargauge.plans.analysis import analyse, analyse_exports
from stargauge.plans.preparation import prepare
from stargauge.plans.promotion import retrain
from stargauge.plans.report import (
    get_error_curves,
    write_report_from_files,
    write_report,
)
from stargauge.sources.dataset import Dataset, feed_events
from stargauge.sources.scratch import new_scratch_path


def prepare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ratings, write the four splits and return the size of each dataset."""
    data = Dataset(spark, data_dir)
    input_paths = data.location("rating_lines"), data.location("movie_lines")
    return prepare(spark, *input_paths, new_scratch_path(spark, "prepared")).sizes()


def run_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the input files, create both holdouts, tune the models and return their RMSE."""
    data = Dataset(spark, data_dir)
    input_paths = data.location("rating_lines"), data.location("movie_lines")
    return analyse(spark, *input_paths, new_scratch_path(spark, "analysis"))


def write_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all report tables for the rating history and return the rankings."""
    data = Dataset(spark, data_dir)
    tables = write_report(
        data.ratings, data.catalogue, new_scratch_path(spark, "report")
    )
    return tables["rankings"].drop("title")


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the full model, refit it on the development set, save it and return its coefficients."""
    data = Dataset(spark, data_dir)
    model = training.train(data.ratings, data.genres, new_scratch_path(spark, "model"))
    return model.coefficients()


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full model on the entire history, save it and batch-score all requests."""
    data = Dataset(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    BiasModel.fit(data.ratings, FULL_MODEL, attributes=data.genres).save(model_path)
    output_path = new_scratch_path(spark, "predictions")
    return training.score_batch(data.requests, data.genres, model_path, output_path)


def analyse_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the zipped exports from other sites, run the analysis and return each model's RMSE."""
    archives_path = Dataset(spark, data_dir).location("rating_archives")
    return analyse_exports(spark, archives_path, new_scratch_path(spark, "analysis"))


def report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report and a tuned model from the input files, and return the error curves."""
    data = Dataset(spark, data_dir)
    input_paths = data.location("rating_lines"), data.location("movie_lines")
    return get_error_curves(
        write_report_from_files(spark, *input_paths, new_scratch_path(spark, "report"))
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the full model with the incoming batch and promote it if it performs better.

    Return the current and candidate models' metrics on the feed, flagging the serving model.
    """
    data = Dataset(spark, data_dir)
    registry_path = new_scratch_path(spark, "registry")
    input_paths = data.location("rating_lines"), data.location("movie_lines")
    return retrain(
        data.ratings, data.genres, *input_paths, feed_events(data.feed), registry_path
    )


def point_in_time_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamped rating with the mean and item and user effects from earlier ratings."""
    ratings = Dataset(spark, data_dir).ratings
    return training.write_features(ratings, new_scratch_path(spark, "features"))


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed rating with the saved full model's prediction and a 90% prediction interval."""
    data = Dataset(spark, data_dir)
    output_paths = new_scratch_path(spark, "model"), new_scratch_path(spark, "ranges")
    return training.train_interval_model(
        data.ratings, data.genres, data.events, *output_paths
    )["ranges"]
