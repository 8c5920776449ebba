"""Tests for running totals and point-in-time effects computed from strictly earlier ratings."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from stargauge.models.history import effects_as_of
from stargauge.operators.running import Timeline
from tests.comparison import assert_same_rows
from tests.made_up import NEW_YEAR, create_ratings_df

START_MICROS = int(NEW_YEAR.timestamp()) * 10**6
FIRST, SECOND, THIRD = (
    NEW_YEAR + timedelta(microseconds=offset) for offset in range(3)
)


def test_effects_use_only_strictly_earlier_ratings(spark):
    expected = [
        (1, 1, 5, FIRST, 0, 0, None, 0, 0, None),
        (1, 2, 1, FIRST, 0, 0, None, 0, 0, None),
        (2, 1, 4.5, SECOND, 1, 0, 3, 0.5, 0, 3.5),
        (2, 1, 4.5, SECOND, 1, 0, 3, 0.5, 0, 3.5),
        (2, 2, 2, THIRD, 1, 2, 3.75, -0.6875, 0.4, 3.4625),
        (1, 3, 2, THIRD, 0, 2, 3.75, 0, 0, 3.75),
    ]
    ratings = create_ratings_df(
        spark, [row[:4] for row in expected[::-1]] + [(1, 1, 0.5, None)]
    )

    assert_same_rows(effects_as_of(ratings), expected)
    assert_same_rows(
        effects_as_of(ratings.where(F.col("rated_at") < THIRD)), expected[:4]
    )


@pytest.mark.parametrize("cuts", [[], [5], [-3, 0, 7, 7, 8, 8, 20, 99]])
@pytest.mark.parametrize("keys", [[], ["item_id"]])
def test_running_totals_are_independent_of_time_bucket_boundaries(spark, keys, cuts):
    rng = random.Random(5)
    offsets = [rng.choice([7, rng.randrange(30)]) for _ in range(1500)]
    rows = [
        (
            1,
            rng.choice([0, rng.randrange(50)]),
            rng.randint(1, 5),
            FIRST + (SECOND - FIRST) * offset,
        )
        for offset in offsets
    ]
    prior_ratings = (
        [
            other[2]
            for other in rows
            if other[3] < row[3] and (not keys or other[1] == row[1])
        ]
        for row in rows
    )
    expected = [
        (*row, len(prior), sum(prior))
        for row, prior in zip(rows, prior_ratings, strict=True)
    ]

    timeline = Timeline("rated_at", [START_MICROS + boundary for boundary in cuts])
    totals = timeline.totals_before(
        create_ratings_df(spark, rows), keys, "rating", ("n", "total")
    )
    assert_same_rows(totals, expected)


def test_skewed_item_and_timestamp_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 200_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, id, 7) AS item_id",
        "1.0D AS rating",
        "timestamp_seconds(if(id % 2 = 0, 0, id)) AS rated_at",
    )
    totals = Timeline.of(df, "rated_at").totals_before(
        df, ["item_id"], "rating", ("n", "sum")
    )
    partition_sizes = totals.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("load"), F.max("n")
    )

    assert max(row.load for row in partition_sizes.collect()) < 200_000 / 6
