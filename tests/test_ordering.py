import numpy as np
import pytest
from pyspark.sql import functions as F

from stargauge.operators import ordering
from stargauge.operators.rankings import get_top_and_bottom_k
from stargauge.session import create_local_df
from tests.comparison import assert_same_rows


@pytest.fixture
def many_ranges(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("session", ["spark", "many_ranges"])
def test_global_position_is_cumulative_weight_of_preceding_rows(session, request):
    df = request.getfixturevalue(session).range(500)
    actual = ordering.with_global_position(df, [F.desc("id")], weight=F.col("id") % 3)

    expected = [
        (n, sum(higher_id % 3 for higher_id in range(n + 1, 500))) for n in range(500)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("n_distinct", [1, 2, 7, ordering.MAX_COLLECTED_ROWS + 500])
def test_quantiles_are_exact_at_low_and_high_cardinality(many_ranges, n_distinct):
    df = many_ranges.range(n_distinct + 301).select(
        F.sqrt(F.col("id") % n_distinct).alias("x")
    )
    expected = np.quantile(
        np.sqrt(np.arange(n_distinct + 301) % n_distinct), np.linspace(0, 1, 10)
    )

    assert ordering.exact_quantiles(df, "x", 9) == pytest.approx(expected, rel=1e-12)


def test_ranking_ignores_rounding_error_and_breaks_ties_by_key_nulls_last(spark):
    rows = [(None, 0.3), ("b", 0.1 + 0.2), ("a", 0.3), ("Z", -1.0)]
    ranked = get_top_and_bottom_k(
        create_local_df(spark, rows, "key string, effect double"), "key", "effect", k=3
    )

    highest = [("highest", 1, "a"), ("highest", 2, "b"), ("highest", 3, None)]
    lowest = [("lowest", 1, "Z"), ("lowest", 2, "a"), ("lowest", 3, "b")]
    assert_same_rows(ranked.drop("effect"), highest + lowest)
