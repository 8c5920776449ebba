"""Compare the distributed solvers with dense linear algebra reference solutions."""

import numpy as np
import pandas as pd
import pytest

from stargauge.models.cold_start import LabelModel
from stargauge.operators.spectral import compute_principal_components
from stargauge.queries import effects_sql, structure
from stargauge.queries.shared_sql import ITEM_LABELS
from stargauge.session import create_local_df
from stargauge.sources.dataset import Dataset
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import create_ratings_df


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
def test_joint_effects_match_exact_solution_within_tolerance(dataset, request):
    data = request.getfixturevalue(dataset)
    ratings = data.ratings.toPandas()
    one_hot = {
        "item": pd.get_dummies(ratings.item_id),
        "user": pd.get_dummies(ratings.user_id),
    }
    design = pd.concat(one_hot, axis=1).astype(float)
    x, mu = design.to_numpy(), ratings.rating.mean()
    expected = np.linalg.solve(
        x.T @ x + 3 * np.eye(x.shape[1]), x.T @ (ratings.rating - mu)
    )

    actual = structure.converged_effects(data.spark, data.folder).toPandas()
    assert len(actual) == len(expected)
    actual = actual.set_index(["subject", "id"]).loc[design.columns]
    np.testing.assert_array_equal(actual.n, x.sum(axis=0))
    np.testing.assert_allclose(actual.effect, expected, atol=1e-3, rtol=0)
    np.testing.assert_allclose(actual.adjusted_mean, mu + actual.effect)


def brute_force_expected_ratings(data: Dataset):
    item_ids = data.catalogue.toPandas().item_id
    effects = run_sql(effects_sql.ITEM_BIAS_REGULARIZED, data.folder).to_pandas()
    effects = effects.set_index("item_id").reindex(item_ids)
    labels = run_sql(f"WITH {ITEM_LABELS} FROM item_labels", data.folder).to_pandas()
    has_label = pd.crosstab(labels.item_id, labels.label).reindex(
        item_ids, fill_value=0
    )
    x = np.column_stack([np.ones(len(item_ids)), has_label])
    is_rated = effects.n.notna().to_numpy()
    penalty = np.diag([0] + [3] * has_label.shape[1])
    x_rated = x[is_rated]
    weights = np.linalg.solve(
        x_rated.T @ x_rated + penalty, x_rated.T @ effects.b_i[is_rated]
    )
    expected = data.ratings.toPandas().rating.mean() + x @ weights
    return zip(item_ids, effects.n.fillna(0).astype(int), expected, strict=True)


def test_high_cardinality_label_solver_matches_brute_force(spark, odd):
    data = Dataset(spark, odd.folder)
    actual = LabelModel.fit(data.ratings, data.genres, max_direct=0).expected_ratings(
        data.genres
    )
    assert_same_rows(actual, brute_force_expected_ratings(data))


def test_expected_rating_is_null_when_no_catalogue_item_is_rated(spark):
    genres = create_local_df(spark, [(1, "Drama")], "item_id bigint, genres string")
    model = LabelModel.fit(create_ratings_df(spark, [(1, 2, 4)]), genres)
    assert_same_rows(model.expected_ratings(genres), [(1, 0, None)])


def assert_are_leading_components(actual: pd.DataFrame, residuals: pd.DataFrame):
    matrix = residuals.pivot(index="user_id", columns="item_id", values="e")
    x = (matrix - matrix.mean()).fillna(0).to_numpy()
    true_shares = np.linalg.svd(x, compute_uv=False) ** 2 / (x**2).sum()
    k = min(10, np.linalg.matrix_rank(x))
    vectors = actual.pivot(index="item_id", columns="component", values="loading")
    shares = actual.drop_duplicates(["component", "variance_share"]).sort_values(
        "component"
    )

    assert list(vectors.index) == list(matrix.columns) and list(vectors) == list(
        range(1, k + 1)
    )
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(k), atol=1e-9)
    assert (vectors.max() >= -vectors.min()).all()
    explained = ((x @ vectors.to_numpy()) ** 2).sum(axis=0) / (x**2).sum()
    np.testing.assert_allclose(shares.variance_share, explained, rtol=1e-9)
    assert shares.variance_share.is_monotonic_decreasing
    assert explained.sum() >= 0.99 * true_shares[:k].sum()


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
def test_pca_explained_variance_is_close_to_exact_svd(dataset, request):
    data = request.getfixturevalue(dataset)
    actual = structure.principal_components(data.spark, data.folder).toPandas()
    assert_are_leading_components(actual, brute_force.compute_residuals(data))


def test_low_rank_matrix_has_fewer_components(spark):
    values = np.random.default_rng(4).normal(size=(4, 30))
    rows = [(user, item, e) for (user, item), e in np.ndenumerate(values)]
    df = create_local_df(spark, rows, "user_id bigint, item_id bigint, e double")
    assert_are_leading_components(
        compute_principal_components(df).toPandas(), df.toPandas()
    )
