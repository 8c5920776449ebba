"""Test each job's shuffle and write volume when neither users nor movies can be broadcast."""

import pytest

from stargauge.models.bias import FULL_MODEL, BiasModel
from stargauge.models.extensions import third_effect_gains
from stargauge.models.history import effects_as_of
from stargauge.models.joint import joint_effects
from stargauge.models.ranges import RangeModel
from stargauge.models.tuning import cross_validate, compute_error_curves
from stargauge.operators.concordance import count_concordance
from stargauge.operators.holdout import Splits
from stargauge.operators.spectral import compute_principal_components
from stargauge.plans.promotion import retrain
from stargauge.plans.report import write_report
from stargauge.plans.training import train
from stargauge.queries.effects import attach_effects
from stargauge.sources.scratch import materialize
from stargauge.sources.sizing import estimate_size_bytes
from tests.comparison import assert_same_rows
from tests.traffic import N_RATINGS, create_large_tables, measure_io


@pytest.fixture(scope="module")
def tables(spark):
    return create_large_tables(spark)


@pytest.fixture(scope="module")
def ratings(tables):
    return tables[0]


@pytest.fixture(scope="module")
def cells(ratings):
    interaction_expr = "double((user_id % 2 - 0.5) * (item_id % 2 - 0.5)) AS e"
    return materialize(
        ratings.selectExpr("user_id", "item_id", interaction_expr).distinct()
    )


def measure_io_per_rating(spark, action) -> float:
    """Return the number of rows that ``action`` shuffles or writes per rating."""
    return measure_io(spark, action)["rows"] / N_RATINGS


def test_joint_fit_iterations_do_not_shuffle_ratings(spark, ratings):
    assert measure_io_per_rating(spark, lambda: joint_effects(ratings).collect()) < 6


def test_pca_iterations_do_not_shuffle_matrix_entries(spark, cells):
    assert (
        measure_io_per_rating(
            spark, lambda: compute_principal_components(cells, 1).collect()
        )
        < 4
    )


@pytest.fixture(scope="module")
def genres(tables):
    return tables[1].drop("title")


def test_range_model_fit_does_not_materialize_ratings(spark, ratings, genres):
    assert measure_io_per_rating(spark, lambda: RangeModel.fit(ratings, genres)) < 8


def test_retrain_upserts_large_batch_into_history_once(
    spark, ratings, genres, tmp_path
):
    batch_path = tmp_path / "ratings.dat"
    movies_path = tmp_path / "movies.dat"
    # The incoming batch is synthetic test data.
    batch_path.write_text(
        "".join(
            f"{user_id}::{user_id % 800}::4::1800000000\n" for user_id in range(2000)
        )
    )
    movies_path.write_text("1::Film (1999)::Genre 1\n")
    retrain_args = (
        str(batch_path),
        str(movies_path),
        ratings.where("user_id < 20"),
        str(tmp_path / "registry"),
    )

    assert (
        measure_io_per_rating(spark, lambda: retrain(ratings, genres, *retrain_args))
        < 12
    )


def test_concordance_uses_multiple_partitions_for_post_shuffle_fanout(ratings):
    scored_df = ratings.selectExpr("user_id", "item_id AS truth", "rating AS score")

    assert (
        count_concordance(scored_df, "user_id", "truth", "score").rdd.getNumPartitions()
        > 1
    )


def test_cross_validation_does_not_reshuffle_user_sums(spark, ratings):
    results, user_sums_bytes = [], 2000 * 5 * 41 * 8
    io_metrics = measure_io(spark, lambda: results.append(cross_validate(ratings)))

    assert io_metrics["bytes"] < 1.5 * user_sums_bytes
    assert_same_rows(
        results[0], cross_validate(spark.read.parquet(*ratings.inputFiles()))
    )


def test_report_shuffles_ratings_twice_per_model(spark, tables, tmp_path):
    assert (
        measure_io_per_rating(spark, lambda: write_report(*tables, str(tmp_path))) < 10
    )


def test_full_model_sweep_shuffles_ratings_once_and_unpersists_them(
    spark, ratings, genres
):
    def compute_curves(df, attributes):
        return compute_error_curves(
            df, df.where("user_id < 20"), FULL_MODEL, attributes, [0, 3, 6]
        )

    results = []
    n_persisted_before = len(spark.sparkContext._jsc.getPersistentRDDs())
    assert (
        measure_io_per_rating(
            spark, lambda: results.append(compute_curves(ratings, genres))
        )
        < 3
    )
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == n_persisted_before

    broadcast_curves = compute_curves(spark.read.parquet(*ratings.inputFiles()), genres)
    assert results[0].rmse[FULL_MODEL] == pytest.approx(
        broadcast_curves.rmse[FULL_MODEL], abs=1e-12
    )


def test_effects_as_of_does_not_materialize_ratings(spark, ratings):
    assert measure_io_per_rating(spark, lambda: effects_as_of(ratings).toArrow()) < 3.5


def test_user_and_genre_effects_share_one_shuffle_and_match_broadcast(
    spark, ratings, genres
):
    def fit_and_attach(df):
        key_exprs = "nullif(user_id, 7) AS user_id", "nullif(item_id, 7) AS item_id"
        df = df.selectExpr(*key_exprs, "rating")
        return BiasModel.fit(df, FULL_MODEL, attributes=genres).attach(df).toArrow()

    results = []
    assert (
        measure_io_per_rating(spark, lambda: results.append(fit_and_attach(ratings)))
        < 5
    )
    assert_same_rows(
        results[0], fit_and_attach(spark.read.parquet(*ratings.inputFiles()))
    )


def test_training_shuffles_ratings_twice_per_fit(spark, ratings, genres, tmp_path):
    assert (
        measure_io_per_rating(spark, lambda: train(ratings, genres, str(tmp_path))) < 7
    )


def test_third_effects_reuse_user_effect_shuffle(spark, ratings, tables):
    def compute_gains(df):
        return third_effect_gains(df, df.where("user_id < 20"), tables[1]).toArrow()

    results = []
    assert (
        measure_io_per_rating(spark, lambda: results.append(compute_gains(ratings))) < 3
    )
    assert_same_rows(
        results[0], compute_gains(spark.read.parquet(*ratings.inputFiles()))
    )


@pytest.mark.parametrize("terms", [FULL_MODEL[:2], FULL_MODEL])
def test_sweep_fits_and_scores_in_one_pass_and_matches_broadcast(
    spark, ratings, genres, terms
):
    def compute_curves(df):
        # User 9's training rows all have a null item_id; user 11 and item 13 are holdout-only.
        df = df.selectExpr(
            "nullif(user_id, 7) AS user_id",
            "IF(user_id = 9 AND month(rated_at) > 3, NULL, nullif(item_id, 7)) AS item_id",
            "rating",
            "month(rated_at) <= 3 OR user_id = 11 OR item_id = 13 AS drawn",
        )
        return compute_error_curves(
            df.where("NOT drawn"), df.where("drawn"), terms, genres, [0, 3, 6]
        )

    results = []
    assert (
        measure_io_per_rating(spark, lambda: results.append(compute_curves(ratings)))
        < 0.5
    )

    broadcast_curves = compute_curves(spark.read.parquet(*ratings.inputFiles()))
    assert results[0].n_scored == broadcast_curves.n_scored > 0
    for model, expected_rmse in broadcast_curves.rmse.items():
        assert results[0].rmse[model] == pytest.approx(expected_rmse, abs=1e-12)


def test_ratings_with_split_keys_are_smaller_than_plain_copy(spark, ratings):
    assert measure_io(spark, lambda: Splits(ratings).origin)[
        "bytes"
    ] < estimate_size_bytes(ratings)


@pytest.mark.parametrize("genre", ["genres", "concat(genres, '|', item_id) AS genres"])
def test_packed_prediction_shuffles_few_rows_and_matches_unpacked(
    spark, ratings, genres, genre
):
    df = ratings.selectExpr(
        "nullif(user_id, 7) user_id", "nullif(item_id, 7) item_id", "rating"
    )
    train_df = df.where("NOT (user_id <=> 11 OR item_id <=> 13)")
    model = BiasModel.fit(
        train_df, FULL_MODEL, attributes=genres.selectExpr("item_id", genre)
    )

    results = []
    assert (
        measure_io_per_rating(
            spark, lambda: results.append(model.predict(df, packed=True).toArrow())
        )
        < 0.5
    )
    assert_same_rows(results[0], model.predict(df).select(results[0].column_names))


def test_attach_effects_does_not_shuffle_one_row_per_rating(spark, tables, tmp_path):
    for name, table in zip(("ratings", "movies"), tables, strict=True):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    with_effects_df = attach_effects(tables[0].sparkSession, str(tmp_path))
    results = []

    assert (
        measure_io_per_rating(spark, lambda: results.append(with_effects_df.toArrow()))
        < 0.5
    )
    assert_same_rows(results[0], attach_effects(spark, str(tmp_path)))


@pytest.mark.parametrize("terms", [FULL_MODEL[:2], FULL_MODEL])
def test_fit_shuffles_packed_ratings_and_matches_broadcast(
    spark, ratings, genres, terms
):
    def fit_coefficients(df):
        # All of user 9's ratings have a null item_id.
        key_exprs = (
            "nullif(user_id, 7) AS user_id",
            "IF(user_id = 9, NULL, item_id) AS item_id",
        )
        model = BiasModel.fit(df.selectExpr(*key_exprs, "rating"), terms, 0, genres)
        return model.coefficients().toArrow()

    results = []
    assert (
        measure_io_per_rating(spark, lambda: results.append(fit_coefficients(ratings)))
        < 0.5
    )
    assert_same_rows(
        results[0], fit_coefficients(spark.read.parquet(*ratings.inputFiles()))
    )
