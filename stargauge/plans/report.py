"""Report job: build the tables for the charts and rankings of an analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.models import diagnostics, tuning
from stargauge.models.bias import (
    DEFAULT_STRENGTH,
    FULL_MODEL,
    GENRES,
    ITEM,
    NO_REGULARIZATION,
    USER,
    BiasModel,
    Term,
    with_shrunk_effect,
)
from stargauge.operators import profiles
from stargauge.operators.holdout import SAMPLE_SPECS, Splits
from stargauge.operators.joins import enrich_with_catalogue, union_all
from stargauge.operators.rankings import get_top_and_bottom_k
from stargauge.operators.smoothing import fit_smooth_trend
from stargauge.plans.analysis import build_curve_tables
from stargauge.plans.loading import load_delivery
from stargauge.plans.training import fit_and_save_tuned_model
from stargauge.session import run_concurrently
from stargauge.sources import files
from stargauge.sources.scratch import materialize, scratch_scope
from stargauge.sources.snapshots import Tables, write_tables


def write_report_from_files(
    spark: SparkSession,
    ratings_path: str,
    catalogue_path: str,
    output: str,
    archive_path: str | None = None,
) -> Tables:
    """Load delimited files and write the :func:`write_report` tables in one run.

    Also writes the inputs' ``line_counts`` and the tuned ``model``, ready for scoring, under
    ``output``. Nothing is reused, so a rerun reflects any change in the files. If ``archive_path``
    is set, the input paths name archive members.
    """
    with scratch_scope(spark):
        parsed = load_delivery(
            spark, ratings_path, catalogue_path, output, archive_path, SAMPLE_SPECS
        )
        return write_report(*parsed, output, files.join_path(output, "model"))


def write_report(
    ratings: DataFrame,
    catalogue: DataFrame,
    output: str,
    model_location: str | None = None,
) -> Tables:
    """Write each report table to its own directory under ``output`` and read the tables back.

    Effects are computed on the training set, and activity and popularity on the development set.
    The validation set is used only for scoring. A rerun overwrites every table. If
    ``model_location`` is set, the full model is saved there using the report's tuning results.
    """
    splits = Splits(ratings)
    train, dev = splits.train, splits.dev
    titles = catalogue.select("item_id", "title")
    genres = catalogue.select("item_id", "genres")
    effect_tables, error_tables, popularity_tables = run_concurrently(
        ratings.sparkSession,
        lambda: write_tables(_build_effect_tables(train, dev, titles, genres), output),
        lambda: write_tables(
            _build_error_tables(splits, genres, model_location), output
        ),
        lambda: write_tables(_build_popularity_tables(dev, titles), output),
    )
    return effect_tables | error_tables | popularity_tables


def get_error_curves(report: Tables) -> DataFrame:
    """Return the union of a report's three test curves and its ``final`` validation curve."""
    test_curves = report["test_curves"].select("model", "lambda", "n_scored", "rmse")
    final_curve = report["validation_curve"].select(
        F.lit("final"), "lambda", "n_validation", "rmse"
    )
    return test_curves.union(final_curve).withColumnRenamed("model", "curve")


def _build_effect_tables(
    train: DataFrame, dev: DataFrame, titles: DataFrame, genres: DataFrame
) -> Tables:
    model = BiasModel.fit(train, FULL_MODEL, NO_REGULARIZATION, genres)
    item_effects = model.effects[ITEM]
    activity = materialize(profiles.count_by(dev, "user_id"))
    rankings = [
        _build_ranking(term.name, model.effects[term], term, titles)
        for term in FULL_MODEL
    ]
    regularized = with_shrunk_effect(item_effects, ITEM, DEFAULT_STRENGTH)
    return {
        "item_effects": item_effects.join(titles, "item_id", "left"),
        "user_effects": model.effects[USER],
        "genre_effects": model.effects[GENRES],
        "shrinkage": diagnostics.shrinkage(item_effects).join(
            titles, "item_id", "left"
        ),
        "rankings": union_all(
            [*rankings, _build_ranking("item_regularized", regularized, ITEM, titles)]
        ),
        "histograms": diagnostics.compute_histograms(model, activity),
        "activity_histogram": profiles.activity_histogram(activity),
    }


def _build_error_tables(
    splits: Splits, genres: DataFrame, model_location: str | None
) -> Tables:
    test_curves, validation_curves = tuning.compute_test_and_validation_curves(
        splits, genres
    )
    if model_location:
        fit_and_save_tuned_model(splits.dev, genres, test_curves, model_location)
    return {
        **build_curve_tables(test_curves, validation_curves),
        "leaderboard": test_curves.leaderboard(),
        "regularization": test_curves.regularization_gains(),
    }


def _build_popularity_tables(dev: DataFrame, titles: DataFrame) -> Tables:
    profile = materialize(profiles.compute_item_profile(dev))
    trend = fit_smooth_trend(profile, "n", "mean_rating")
    return {
        "popularity": profile.join(titles, "item_id", "left"),
        "popularity_trend": trend,
    }


def _build_ranking(
    subject: str, effects: DataFrame, term: Term, titles: DataFrame
) -> DataFrame:
    ranked = get_top_and_bottom_k(
        effects.select(term.key, term.effect, "n"), term.key, term.effect
    )
    if term == ITEM:
        enriched = enrich_with_catalogue(ranked, titles)
    else:
        enriched = ranked.withColumn("title", F.lit(None).cast("string"))
    return enriched.select(
        F.lit(subject).alias("subject"),
        "side",
        "rank",
        F.col(term.key).cast("string").alias("label"),
        F.col(term.effect).alias("effect"),
        "n",
        "title",
    )
