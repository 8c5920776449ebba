"""Tests for factorization and blending models, evaluated on held-out ratings."""

import numpy as np
import pandas as pd
import pytest

from stargauge.models.bias import FULL_MODEL, BiasModel
from stargauge.models.blend import BlendModel
from stargauge.models.recommendations import recommend_by_effects
from stargauge.queries import structure
from stargauge.session import create_local_df
from stargauge.sources import schemas
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.made_up import create_ratings_df


def error_ratio(scored: pd.DataFrame) -> float:
    """Return the ratio of prediction RMSE to baseline RMSE."""
    assert np.isfinite(scored.prediction).all()
    errors = [
        np.linalg.norm(scored.rating - scored[name])
        for name in ("prediction", "baseline")
    ]
    return errors[0] / errors[1]


def test_blend_model_learns_one_affinity_per_genre_label(spark):
    movies = [(item, None, f"label {item}") for item in range(500)]
    ratings = create_ratings_df(spark, [(1, item, 1 + item % 5) for item, *_ in movies])
    model = BlendModel.fit(ratings, create_local_df(spark, movies, schemas.CATALOGUE))

    assert len(model.likings.first().likings) == len(movies)


def test_items_in_same_cluster_have_correlated_residuals(small):
    clusters = structure.item_taste_groups(small.spark, small.folder).toPandas()
    residuals = brute_force.compute_residuals(small)
    user_counts = residuals.item_id.value_counts()

    assert (
        dict(zip(clusters.item_id, clusters.n_users))
        == user_counts[user_counts >= 20].to_dict()
    )
    assert set(clusters.taste_group) == set(range(1, 9))
    assert clusters.taste_group.value_counts().max() <= len(clusters) / 2
    joined = residuals.merge(clusters)
    pairs = joined.merge(joined, on=["user_id", "taste_group"]).query(
        "item_id_x != item_id_y"
    )
    assert (pairs.e_x * pairs.e_y).mean() >= 0.05


def test_recommends_next_unrated_items_when_top_pages_are_fully_rated(spark):
    ranked_ratings = [(0, item, 5 - item / 100) for item in range(200)]
    unrated_items = {63, 64, 130, 199}
    rows = ranked_ratings + [
        (1, item, rating)
        for _, item, rating in ranked_ratings
        if item not in unrated_items
    ]
    ratings = create_ratings_df(spark, rows)
    empty_genres = create_local_df(spark, [], "item_id bigint, genres string")

    recommendations = recommend_by_effects(
        BiasModel.fit(ratings, FULL_MODEL, 0, empty_genres), ratings
    )
    expected = [(1, rank, item) for rank, item in enumerate(sorted(unrated_items), 1)]
    assert_same_rows(recommendations.drop("prediction"), expected)
