"""Tests for the bias model, on a dataset small enough to compute effects as exact fractions."""

import pytest
from pyspark.sql import functions as F

from stargauge.models.bias import (
    FULL_MODEL,
    GENRES,
    ITEM,
    MODEL_NAMES,
    USER,
    BiasModel,
    Term,
)
from stargauge.models.tuning import compute_error_curves
from stargauge.session import create_local_df
from tests.comparison import assert_same_rows
from tests.made_up import create_ratings_df

GENRE_STRINGS = [
    (10, "Action|Comedy"),
    (20, "Drama"),
    (30, "Action|Comedy"),
    (40, "Comedy"),
]
TRAIN = [
    (1, 10, 5),
    (1, 20, 3),
    (1, 30, 4),
    (2, 10, 4),
    (2, 20, 2),
    (3, 10, 4.5),
    (3, 30, 3.5),
    (3, 40, 2),
]
TEST = [(2, 30, 3), (3, 20, 2.5), (1, 40, 3)]

EXPECTED_EFFECTS = {
    0: {
        ITEM: {10: 1, 20: -1, 30: 1 / 4, 40: -3 / 2},
        USER: {1: 5 / 12, 2: -1 / 2, 3: -1 / 12},
        GENRES: {"Action|Comedy": -1 / 30, "Drama": 1 / 24, "Comedy": 1 / 12},
    },
    3: {
        ITEM: {10: 1 / 2, 20: -2 / 5, 30: 1 / 10, 40: -3 / 8},
        USER: {1: 13 / 60, 2: -11 / 50, 3: -29 / 240},
        GENRES: {
            "Action|Comedy": 1097 / 4800,
            "Drama": -359 / 1500,
            "Comedy": -241 / 960,
        },
    },
}
# Test RMSE of the mean-only model and of the models with one, two and three effects.
EXPECTED_RMSE = {
    0: [0.707107, 0.721688, 0.369559, 0.315532],
    3: [0.707107, 0.495185, 0.404449, 0.381251],
}


@pytest.fixture(scope="module")
def genres(spark):
    return create_local_df(spark, GENRE_STRINGS, "item_id bigint, genres string")


@pytest.fixture(scope="module")
def models(spark, genres):
    train = create_ratings_df(spark, TRAIN)
    return {
        strength: BiasModel.fit(train, FULL_MODEL, strength, genres)
        for strength in EXPECTED_EFFECTS
    }


def test_multi_pass_sweep_matches_expected_rmse(spark, genres):
    train = create_ratings_df(spark, TRAIN)
    test = create_ratings_df(spark, TEST)
    curves = compute_error_curves(
        train, test, FULL_MODEL, genres, [step / 25 for step in range(76)]
    )

    for strength, expected in EXPECTED_RMSE.items():
        actual = [curves.rmse[terms][strength] for terms in MODEL_NAMES]
        assert actual == pytest.approx(expected, abs=1e-6)


def test_any_column_can_be_a_term(spark):
    parity = Term("parity", "is_odd", "b_p")
    ratings = create_ratings_df(spark, TRAIN).withColumn(
        "is_odd", F.col("user_id") % 2 == 1
    )

    effects = BiasModel.fit(ratings, [parity, ITEM], strength=0).effects[parity]
    assert_same_rows(effects.select("is_odd", "b_p"), [(True, 1 / 6), (False, -1 / 2)])


def test_save_load_round_trip(spark, models, tmp_path):
    models[3].save(str(tmp_path))
    assert_same_rows(
        BiasModel.load(spark, str(tmp_path)).coefficients(), models[3].coefficients()
    )


def test_load_raises_after_failed_save(spark, models, tmp_path):
    effects = dict(models[3].effects)
    effects[GENRES] = effects[GENRES].withColumn(
        "b_g", F.raise_error("lost").cast("double")
    )
    with pytest.raises(Exception, match="lost"):
        BiasModel(3.5, 3.0, effects).save(str(tmp_path))

    with pytest.raises(FileNotFoundError):
        BiasModel.load(spark, str(tmp_path))


def test_negative_regularization_strength_is_rejected(spark):
    with pytest.raises(ValueError, match="negative"):
        BiasModel.fit(create_ratings_df(spark, TRAIN), [ITEM], strength=-1)
