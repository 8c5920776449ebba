import math
import random
from collections import defaultdict
from itertools import combinations

import pytest
from stargauge.operators.audiences import find_prefix_matches, find_similar_audiences
from stargauge.queries.structure import approx_shared_audiences
from stargauge.session import create_local_df
from tests.made_up import create_ratings_df


def generate_skewed_residuals(n_heavy_users: int) -> dict[int, dict[int, float]]:
    """Generate residuals by item and user. All users rate item 0; heavy users rate every item."""
    rng = random.Random(8)
    residuals = defaultdict(dict)
    for user in range(150):
        for item in (
            range(90) if user < n_heavy_users else [0, *rng.sample(range(1, 22), 3)]
        ):
            residuals[item][user] = 0.0 if item == 5 else rng.gauss(0, 1)
    return residuals


def create_residuals_df(spark, residuals: dict[int, dict[int, float]]):
    rows = [
        (user, item, e)
        for item, by_user in residuals.items()
        for user, e in by_user.items()
    ]
    return create_local_df(spark, rows, "user_id bigint, item_id bigint, e double")


@pytest.mark.parametrize("n_omnivores", [3, 10])
def test_prefix_matches_scale_linearly_despite_heavy_users(spark, n_omnivores):
    def count_matches(n_items: int) -> int:
        regular_rows = [
            (4 * item + offset, item) for item in range(n_items) for offset in range(8)
        ]
        heavy_rows = [
            (-1 - user, item) for item in range(n_items) for user in range(n_omnivores)
        ]
        df = create_local_df(
            spark, regular_rows + heavy_rows, "user_id bigint, item_id bigint"
        )
        return find_prefix_matches(df).count()

    assert 0 < count_matches(2000) <= 4.1 * count_matches(500)


def assert_overlap_recall(actual, ratings):
    audiences = ratings.toPandas().groupby("item_id").user_id.agg(frozenset)
    expected = {
        (item, other, len(left & right), len(left & right) / len(left | right))
        for (item, left), (other, right) in combinations(audiences.items(), 2)
        if min(len(left), len(right)) >= 10
        and 3 * len(left & right) >= len(left) + len(right)
    }
    actual = [tuple(row) for row in actual.collect()]
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.9 * len(expected)


@pytest.mark.parametrize("dataset", ["small", "odd", "empty"])
def test_shared_audiences_have_high_recall_and_exact_scores(dataset, request):
    data = request.getfixturevalue(dataset)
    assert_overlap_recall(
        approx_shared_audiences(data.spark, data.folder), data.ratings
    )


def test_finds_pairs_at_size_and_similarity_thresholds_with_heavy_user(shuffling):
    rows = []
    for pair in range(400):
        users = range(100 * pair + 1, 100 * pair + 14)
        rows += [(user, 2 * pair, 3) for user in [0, *users[:9]]]
        rows += [(user, 2 * pair + 1, 3) for user in [0, *users[3:]]]
    ratings = create_ratings_df(shuffling, rows + rows[:50])
    assert_overlap_recall(find_similar_audiences(ratings), ratings)


def test_items_with_identical_audiences_match_each_other_and_similar_items(spark):
    audiences = {item: range(12) if item % 3 else range(1, 14) for item in range(30)}
    rows = [(user, item, 3) for item, users in audiences.items() for user in users]
    ratings = create_ratings_df(spark, rows)
    assert_overlap_recall(find_similar_audiences(ratings), ratings)


def create_request_pairs_df(spark):
    """Create requests for hot, typical, rare and unknown items, with duplicates and null keys."""
    pairs = [
        (user, item)
        for user in range(0, 160, 7)
        for item in (0, 3, 3, 1 + user % 21, 60, 99)
    ]
    return create_local_df(
        spark, [*pairs, (None, 3), (7, None)], "user_id bigint, item_id bigint"
    )
