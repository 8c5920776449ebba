"""Retrain after an incoming batch and promote the new model only if it beats the current one."""

from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stargauge.functions.numeric import root_mean_square
from stargauge.models.bias import FULL_MODEL, ITEM, USER, BiasModel
from stargauge.models.registry import ModelRegistry, ModelVersion
from stargauge.models.tuning import lowest
from stargauge.operators import upserts
from stargauge.plans.loading import load_delivery
from stargauge.session import run_concurrently, create_local_df
from stargauge.sources.layered import upsert
from stargauge.sources.schemas import PAIR
from stargauge.sources.scratch import materialize, scratch_scope
from stargauge.sources.sizing import is_broadcastable

COMPARISON_SCHEMA = (
    "model string, n_train bigint, n_warm bigint, rmse double, serving boolean"
)


def retrain(
    history: DataFrame,
    genres: DataFrame,
    ratings_path: str,
    catalogue_path: str,
    eval_ratings: DataFrame,
    output: str,
) -> DataFrame:
    """Compare two full models on newer ``eval_ratings``, promote the better and return the metrics.

    ``current`` is trained on the latest rating per user and item in the valid rating ``history``,
    and ``candidate`` on the same data with the incoming files merged in. The candidate needs a
    lower RMSE at nine decimal places; a tie or an empty evaluation set keeps the current model.

    ``output`` is the :class:`ModelRegistry` location and also holds the batch's ``line_counts``.
    Until the comparison completes, ``current`` is served (on a rerun, the previously served model).
    """
    spark = history.sparkSession
    registry = ModelRegistry(spark, output)

    def fit_and_register(
        name: str, ratings: DataFrame, attributes: DataFrame
    ) -> ModelVersion:
        model = BiasModel.fit(ratings, FULL_MODEL, attributes=attributes)
        return registry.add(name, model, attributes)

    with scratch_scope(spark):
        current_ratings = materialize(upserts.latest_ratings(history))
        current_version = fit_and_register("current", current_ratings, genres)
        if not registry.is_serving():
            initial_comparison = [(current_version.name, None, None, None, True)]
            registry.promote(
                current_version,
                create_local_df(spark, initial_comparison, COMPARISON_SCHEMA),
            )

        incoming, catalogue = load_delivery(spark, ratings_path, catalogue_path, output)
        changeset = materialize(
            upserts.compute_rating_changes(current_ratings, incoming)
        )
        merged_genres = upsert(genres, catalogue, ["item_id"])
        merged_ratings = upsert(current_ratings, changeset, PAIR)
        if not is_broadcastable(changeset.select(*PAIR)):
            # An upsert this large shuffles the history, and fitting reads the result several times.
            merged_ratings = materialize(merged_ratings.select(*PAIR, "rating"))
        versions = [
            current_version,
            fit_and_register("candidate", merged_ratings, merged_genres),
        ]

        events = materialize(eval_ratings.select(*PAIR, "rating"))
        metrics = run_concurrently(
            spark,
            *(partial(_evaluate_release, version, events) for version in versions)
        )

    best_index = lowest({index: row.rmse for index, row in enumerate(metrics)}) or 0
    comparison = [(*row, index == best_index) for index, row in enumerate(metrics)]
    return registry.promote(
        versions[best_index], create_local_df(spark, comparison, COMPARISON_SCHEMA)
    )


def _evaluate_release(release: ModelVersion, events: DataFrame) -> Row:
    """Return a model's training row count, warm event count (known user and item) and RMSE."""
    (n_train,) = release.model.effects[ITEM].agg(F.sum("n")).first()
    metrics = release.predict(events).agg(
        F.lit(release.name).alias("model"),
        F.lit(n_train or 0).alias("n_train"),
        F.count_if(F.isnotnull(ITEM.support) & F.isnotnull(USER.support)).alias(
            "n_warm"
        ),
        root_mean_square(F.col("rating") - F.col("prediction")).alias("rmse"),
    )
    return metrics.first()
