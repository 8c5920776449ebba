"""Tests for frequent itemsets, association rules and rank correlations."""

import random
from collections import Counter
from itertools import combinations

import pandas as pd
from pyspark.sql import functions as F

from stargauge.operators import associations
from stargauge.operators.correlation import (
    partial_correlation,
    compute_spearman_correlations,
)
from stargauge.session import create_local_df
from tests.comparison import assert_same_rows

LIKES_SCHEMA = "user_id bigint, item_id bigint"


def test_batched_frequent_itemsets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(associations, "SETS_AT_ONCE", 20)
    rng = random.Random(1)
    baskets = [
        sorted({-7, *rng.choices(range(9), range(1, 10), k=4)}) for _ in range(150)
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for n in range(1, 6)
        for itemset in combinations(basket, n)
    )
    likes = create_local_df(
        spark,
        [(user, item) for user, basket in enumerate(baskets) for item in basket],
        LIKES_SCHEMA,
    )

    actual = {
        tuple(items): n
        for items, n in associations.find_frequent_itemsets(likes, 8).collect()
    }
    assert actual == {items: n for items, n in counts.items() if n >= 8}
    assert max(map(len, actual)) > 3


def test_rules_require_min_support_and_confidence_threshold_is_inclusive(spark):
    baskets = [[9, 10, 2]] * 2 + [[9, 10]] * 2 + [[9], [7, 8]]
    rows = [(user, item) for user, basket in enumerate(baskets) for item in basket]
    likes = create_local_df(spark, rows * 2, LIKES_SCHEMA)

    rules = associations.mine_association_rules(likes, min_fans=1, one_in=3).where(
        "item_id != 9"
    )
    expected = [
        ("10", 2, 4, 2, 0.5, 1.5),
        ("9,10", 2, 4, 2, 0.5, 1.5),
        ("9", 10, 5, 4, 0.8, 1.2),
    ]
    assert_same_rows(
        rules, [*expected, ("2", 10, 2, 2, 1.0, 1.5), ("2,9", 10, 2, 2, 1.0, 1.5)]
    )


def test_spearman_averages_tied_ranks_and_is_null_for_constant_column(shuffling):
    rng = random.Random(2)
    xs = rng.choices(range(6), k=400)
    rows = [(1, x, rng.choice([-0.0, 0.0, x, rng.random()])) for x in xs]
    expected_rho = pd.DataFrame(rows)[[1, 2]].rank().corr().iloc[0, 1]
    rows += [(2, 5, 1.0), (2, 5, 2.0), (3, 1, 9.0), (3, 2, -9.0)]

    points = create_local_df(shuffling, rows, "g int, x bigint, y double")
    actual = compute_spearman_correlations(points, ["g"], {"rho": ("x", "y")})
    partial_corr = partial_correlation(F.lit(0.0), F.col("rho"), F.lit(0.0))
    expected_rows = [
        (1, 400, expected_rho, 0.0),
        (2, 2, None, None),
        (3, 2, -1.0, None),
    ]
    assert_same_rows(actual.withColumn("partial", partial_corr), expected_rows)
