"""Exact frequent itemset and association rule mining, with no limit on itemset length.

Itemsets are mined level by level using count distribution (Agrawal and Shafer, 1996): user baskets
stay in their partitions, frequent itemsets are sent to the tasks in bounded batches, and only
counts are shuffled. Even a film liked by a third of all users therefore causes no task skew.
"""

import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators import basket_counts
from stargauge.operators.joins import lookup, union_all
from stargauge.sources.scratch import materialize, materialize_with_metrics, release

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(basket_counts)

SETS_AT_ONCE = 200_000


def mine_association_rules(
    likes: DataFrame,
    min_fans: int = 20,
    one_in: int = 1000,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return association rules as ``if_liked, item_id, n_if, n_both, confidence, lift``.

    ``likes`` is deduplicated on ``user_id, item_id``. An itemset is frequent if its support is at
    least ``min_fans`` users and at least ``1 / one_in`` of all users. Each member is the consequent
    of a rule whose antecedent, ``if_liked``, is the other ids, comma-separated in ascending order.
    """
    likes = materialize(likes.select("user_id", "item_id").distinct())
    n_users = likes.select("user_id").distinct().count()
    itemsets = find_frequent_itemsets(likes, max(min_fans, -(-n_users // one_in)))
    release(likes)
    singletons = itemsets.where(F.size("items") == 1).selectExpr(
        "items[0] AS item_id", "n AS n_item"
    )
    confidence = F.col("n_both") / F.col("n_if")
    rules = materialize(
        itemsets.select(
            "items", F.explode("items").alias("item_id"), F.col("n").alias("n_both")
        )
        .withColumn("items", F.array_remove("items", F.col("item_id")))
        .join(itemsets.withColumnRenamed("n", "n_if"), "items")
        .where(confidence >= min_confidence)
    )
    return lookup(rules, singletons, "item_id", "inner").select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("if_liked"),
        "item_id",
        "n_if",
        "n_both",
        confidence.alias("confidence"),
        (confidence * n_users / F.col("n_item")).alias("lift"),
    )


def find_frequent_itemsets(likes: DataFrame, min_support: int) -> DataFrame:
    """Materialize ``items, n`` for each sorted itemset liked by at least ``min_support`` users.

    ``likes`` must be unique per user and item. Baskets contain only frequent items, in ascending
    order of support, so an itemset can only be extended by the few items more frequent than all of
    its members.
    """
    item_counts = (
        likes.groupBy("item_id")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_support)
    )
    singletons, metrics = materialize_with_metrics(item_counts, n=F.count("*"))
    items_by_support = F.sort_array(F.collect_list(F.struct("n", "item_id")))[
        "item_id"
    ].alias("items")
    frequent_likes = lookup(likes, singletons, "item_id", "inner")
    baskets = materialize(
        frequent_likes.groupBy("user_id").agg(items_by_support).select("items")
    )
    levels = [singletons.select(F.array("item_id").alias("items"), "n")]
    n_itemsets = metrics["n"]
    while n_batches := math.ceil(n_itemsets / SETS_AT_ONCE):
        eligible_baskets = baskets.where(F.size("items") > len(levels))
        batch_id = F.pmod(F.xxhash64("items"), F.lit(n_batches))
        batches = [levels[-1].where(batch_id == i) for i in range(n_batches)]
        levels.append(
            union_all(
                _extend_itemsets(eligible_baskets, batch, min_support)
                for batch in batches
            )
        )
        n_itemsets = levels[-1].count()
    itemsets = materialize(union_all(levels).withColumn("items", F.sort_array("items")))
    release(singletons, baskets, *levels)
    return itemsets


def _extend_itemsets(
    baskets: DataFrame, sets: DataFrame, min_support: int
) -> DataFrame:
    """Materialize the frequent itemsets that extend an itemset in ``sets`` by one item."""
    itemset_array = sets.select("items").toArrow()["items"].combine_chunks()
    partial_counts = baskets.mapInArrow(
        lambda batches: basket_counts.count_extensions(batches, itemset_array),
        basket_counts.COUNTS_SCHEMA,
    )
    totals = partial_counts.groupBy("items", "item_id").agg(F.sum("n").alias("n"))
    extended_items = F.array_append("items", F.col("item_id")).alias("items")
    return materialize(
        totals.where(F.col("n") >= min_support).select(extended_items, "n")
    )
