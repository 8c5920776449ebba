"""The main job: from two delimited inputs to model scores and the final validation error."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.models import tuning
from stargauge.models.bias import FULL_MODEL, MODEL_NAMES
from stargauge.operators.holdout import Splits
from stargauge.operators.joins import stack
from stargauge.plans.loading import CATALOGUE_MEMBER, RATINGS_MEMBER, pool_exports
from stargauge.plans.preparation import (
    SUBSETS,
    TRAINING_SUBSETS,
    DataCheckError,
    prepare,
)
from stargauge.session import run_concurrently, create_local_df
from stargauge.sources import files
from stargauge.sources.scratch import scratch_scope
from stargauge.sources.snapshots import Tables, write_tables

REPORTED_METHODS = (
    "mean",
    "item",
    "item_user",
    "item_user_tuned",
    "item_user_genre_tuned",
)


def analyse(
    spark: SparkSession,
    ratings_path: str,
    catalogue_path: str,
    output: str,
    archive_path: str | None = None,
) -> DataFrame:
    """Run the full analysis and return its ``results``: ``method, lambda, rmse``.

    Writes the prepared ``data`` (reused on restart), ``test_curves``, ``validation_curve`` and
    ``results`` under ``output``. The ``final`` method reports the full model's lowest validation
    error. The validation curve also flags the previously tuned regularization strength.
    """
    prepared = prepare(
        spark,
        ratings_path,
        catalogue_path,
        files.join_path(output, "data"),
        archive_path,
    )
    return _write_results(spark, prepared.subsets, output)


def analyse_exports(
    spark: SparkSession,
    archive_path: str,
    output: str,
    ratings_member: str = RATINGS_MEMBER,
    catalogue_member: str = CATALOGUE_MEMBER,
) -> DataFrame:
    """Like :func:`analyse`, for combined zip exports from sites whose film metadata may conflict.

    Each rating keeps the genres from its own archive, so it is held out only if those genres also
    remain in the training set. Unreadable and incomplete archives are listed in ``skipped``, and
    rejected lines are counted in ``line_counts``. A rerun rereads the archives and overwrites every
    table.
    """
    with scratch_scope(spark):
        ratings = pool_exports(
            spark, archive_path, output, ratings_member, catalogue_member
        )
        splits = Splits(ratings, more_keys=["genres"])
        return _write_results(
            spark, {name: getattr(splits, name) for name in SUBSETS}, output
        )


def build_curve_tables(
    test_curves: tuning.ErrorCurves, validation_curves: tuning.ErrorCurves
) -> dict[str, DataFrame]:
    """Build ``test_curves`` for the three models with effects, and the ``validation_curve``."""
    curves_by_model = {
        name: test_curves.curve(terms) for terms, name in MODEL_NAMES.items() if terms
    }
    validation_df = tuning.validation_curve(test_curves, validation_curves)
    return {
        "test_curves": stack(curves_by_model, "model"),
        "validation_curve": validation_df,
    }


def _write_results(spark: SparkSession, subsets: Tables, output: str) -> DataFrame:
    test_curves, validation_curves = run_concurrently(
        spark,
        lambda: _score_subset(subsets, "test"),
        lambda: _score_subset(subsets, "validation"),
    )
    scores = [
        (name, *test_curves.score(*tuning.METHODS[name])) for name in REPORTED_METHODS
    ]
    scores.append(("final", *validation_curves.score(FULL_MODEL, tuning.TUNED)))
    results = create_local_df(spark, scores, tuning.SCORE_SCHEMA)
    tables = {**build_curve_tables(test_curves, validation_curves), "results": results}
    return write_tables(tables, output)["results"]


def _score_subset(subsets: Tables, subset_name: str) -> tuning.ErrorCurves:
    """Compute error curves on a holdout subset, raising if any row has no prediction."""
    holdout = subsets[subset_name]
    training = subsets[TRAINING_SUBSETS[subset_name]]
    curves = tuning.compute_error_curves(
        training, holdout, FULL_MODEL, origin=subsets["dev"]
    )
    if curves.n_scored != (n_rows := holdout.count()):
        raise DataCheckError(
            f"only {curves.n_scored} of {n_rows} {subset_name} rows were predicted"
        )
    return curves
