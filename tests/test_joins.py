import pytest
from pyspark.sql import functions as F

from stargauge.operators.joins import Lookup, lookup
from stargauge.operators.skew import gather
from stargauge.sources.scratch import materialize
from tests.comparison import assert_same_rows

N_ROWS = 48_000


def create_skewed_df(session):
    """Create a DataFrame where 1/3 of the rows are duplicates of key 7 and 1/6 have a null key."""
    key = F.expr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id % 1000 END"
    )
    return session.range(0, N_ROWS, 1, 16).select(key.alias("key"))


def create_lookup_df(session):
    return session.range(800).select(
        F.nullif("id", F.lit(0)).cast("int").alias("key"), "id"
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(shuffling, how, null_safe):
    df = create_skewed_df(shuffling)
    lookup_df = create_lookup_df(shuffling)
    condition = F.expr("key <=> other" if null_safe else "key = other")
    expected = df.join(
        lookup_df.withColumnRenamed("key", "other"), condition, how
    ).drop("other")

    assert_same_rows(lookup(df, lookup_df, "key", how, null_safe), expected)


@pytest.mark.parametrize(
    "shuffle",
    [
        lambda df: lookup(df, create_lookup_df(df.sparkSession), "key"),
        lambda df: gather(df, ["key"]),
    ],
    ids=["lookup", "gather"],
)
def test_hot_keys_are_spread_across_partitions(spark, shuffle):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    shuffled = shuffle(create_skewed_df(session))

    partition_sizes = [
        n
        for _, n in shuffled.select(F.spark_partition_id()).groupBy(1).count().collect()
    ]
    assert sum(partition_sizes) == N_ROWS
    assert max(partition_sizes) < N_ROWS / 7


def test_lookup_table_is_broadcast_only_within_size_threshold(spark):
    df = create_skewed_df(spark)
    assert Lookup.choose(df, table_bytes=1 << 20).broadcast
    assert not Lookup.choose(df, table_bytes=1 << 30).broadcast


def test_small_input_prefilters_large_lookup_table_before_shuffle(spark):
    df = materialize(spark.range(795, 805).select(F.col("id").alias("key")))
    strategy = Lookup.choose(df, table_bytes=1 << 40)

    assert strategy.wanted_keys is not None
    expected = [(key, key if key < 800 else None) for key in range(795, 805)]
    assert_same_rows(strategy.join(df, create_lookup_df(spark)), expected)


def test_join_types_incompatible_with_salting_are_rejected(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(create_skewed_df(spark), create_lookup_df(spark), "key", "full")
