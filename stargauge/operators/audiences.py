"""Jaccard similarity join on film audiences, using prefix filtering and exact verification.

Each audience is ordered by ascending user activity. Two audiences with a Jaccard similarity of at
least 0.5 share a user in the first third of the smaller one. Only prefix users generate candidate
pairs, so users who rate everything, and therefore sort last, generate no pairs that cannot qualify.
A short MinHash signature prunes most remaining candidates and is the only source of false
negatives: about 0.5% of pairs with a similarity of exactly 0.5. Films with identical audiences are
deduplicated to one canonical item before the search and verification.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.operators.joins import join_many_to_many, lookup
from stargauge.operators.ordering import sum_preceding_rows
from stargauge.operators.profiles import count_by
from stargauge.operators.skew import gather
from stargauge.sources.schemas import PAIR
from stargauge.sources.scratch import materialize, release

MIN_AUDIENCE_SIZE = 10
MIN_JACCARD_SIMILARITY = 0.5
# A signature packs four bits from each of 32 min-hashes. About 17 of them match at a Jaccard
# similarity of 0.5, and 2 match by chance.
SIGNATURE_WORDS, HASHES_PER_WORD = 2, 16
MIN_MATCHING_HASHES = 10


def find_similar_audiences(
    ratings: DataFrame, min_audience: int = MIN_AUDIENCE_SIZE
) -> DataFrame:
    """Return ``item_id, other_id, n_common, overlap`` for pairs with Jaccard similarity >= 0.5.

    A few qualifying pairs may be missed. The metrics of the returned pairs are exact.
    """
    user_items = materialize(ratings.select(*PAIR).distinct())
    items = materialize(_assign_canonical_items(user_items, min_audience))
    canonical_items = items.where(F.col("item_id") == F.col("original")).drop(
        "original"
    )
    interactions = materialize(lookup(user_items, canonical_items, "item_id", "semi"))
    release(user_items)
    candidates = materialize(
        find_prefix_matches(interactions)
        .where(_count_matching_hashes() >= MIN_MATCHING_HASHES)
        .select("item_id", "other_id", (F.col("n") + F.col("other_n")).alias("n_both"))
        .distinct()
    )
    self_pairs = canonical_items.select(
        "item_id",
        F.col("item_id").alias("other_id"),
        F.col("n").alias("n_common"),
        F.lit(1.0).alias("overlap"),
    )
    return _expand_canonical_pairs(
        materialize(_verify(candidates, interactions).unionByName(self_pairs)), items
    )


def find_prefix_matches(interactions: DataFrame) -> DataFrame:
    """Return a candidate film pair for each shared user that passes the prefix filter.

    The film with the smaller audience comes first. For a given film and user, ``room`` is the
    number of the film's users who are at least as active as that user.
    """
    activity = materialize(
        count_by(interactions, "user_id").toDF("user_id", "activity")
    )
    with_activity = materialize(lookup(interactions, activity, "user_id"))
    n = F.col("n")
    suffix_size = F.col("room")
    other_n = F.col("other_n")
    # Pre-aggregate by activity to keep each film's window partition small at any audience size.
    activity_levels = materialize(
        with_activity.groupBy("item_id", "activity")
        .count()
        .withColumn("n", F.sum("count").over(Window.partitionBy("item_id")))
        .withColumn(
            "room", n - sum_preceding_rows(F.col("count"), ["item_id"], ["activity"])
        )
        .where((F.col("activity") > 1) & (suffix_size >= MIN_JACCARD_SIMILARITY * n))
        .join(_compute_minhash_signatures(interactions), "item_id")
    )
    prefix_rows = lookup(
        with_activity, activity_levels, ["item_id", "activity"], "inner"
    )
    prefixes = materialize(prefix_rows.select(*PAIR, "n", "room", "signature"))
    release(activity, with_activity, activity_levels)

    short_prefixes = prefixes.where(_meets_jaccard_threshold(suffix_size, n + n))
    other_prefixes = prefixes.toDF(
        "user_id", "other_id", "other_n", "other_room", "other_signature"
    )
    is_smaller = (n < other_n) | (
        (n == other_n) & (F.col("item_id") < F.col("other_id"))
    )
    can_meet_threshold = _meets_jaccard_threshold(
        F.least(suffix_size, "other_room"), n + other_n
    )
    return join_many_to_many(short_prefixes, other_prefixes, "user_id").where(
        is_smaller & can_meet_threshold
    )


def _meets_jaccard_threshold(n_common: Column, size_sum: Column) -> Column:
    return n_common >= MIN_JACCARD_SIMILARITY * (size_sum - n_common)


def _compute_minhash_signatures(interactions: DataFrame) -> DataFrame:
    word_exprs = (
        " | ".join(
            f"shiftleft(min(xxhash64({word}, {slot}, user_id)) & 15, {4 * slot})"
            for slot in range(HASHES_PER_WORD)
        )
        for word in range(SIGNATURE_WORDS)
    )
    signature = F.expr(f"array({', '.join(word_exprs)})").alias("signature")
    return gather(interactions, ["item_id"]).groupBy("item_id").agg(signature)


def _count_matching_hashes() -> Column:
    """Count the min-hashes that are identical in a pair's two signatures."""
    count_exprs = []
    for word in range(SIGNATURE_WORDS):
        xor_expr = f"signature[{word}] ^ other_signature[{word}]"
        mismatch_expr = " | ".join(f"shiftright({xor_expr}, {bit})" for bit in range(4))
        count_exprs.append(
            f"bit_count(~({mismatch_expr}) & {int('1' * HASHES_PER_WORD, 16)}L)"
        )
    return F.expr(" + ".join(count_exprs))


def _verify(candidates: DataFrame, interactions: DataFrame) -> DataFrame:
    """Filter candidates by exact similarity, semi-joining the smaller audience to the larger."""
    n_common = F.col("n_common")
    return (
        lookup(interactions, candidates, "item_id", "inner")
        .join(
            interactions.withColumnRenamed("item_id", "other_id"),
            ["user_id", "other_id"],
            "semi",
        )
        .groupBy("item_id", "other_id", "n_both")
        .agg(F.count("*").alias("n_common"))
        .withColumn("overlap", n_common / (F.col("n_both") - n_common))
        .where(F.col("overlap") >= MIN_JACCARD_SIMILARITY)
        .drop("n_both")
    )


def _assign_canonical_items(interactions: DataFrame, min_audience: int) -> DataFrame:
    """Return each film's audience size ``n`` and ``original``, the lowest id with that audience."""
    checksums = (
        F.bit_xor(F.xxhash64(F.lit(seed), "user_id")) for seed in ("first", "second")
    )
    audiences = materialize(
        interactions.groupBy("item_id")
        .agg(F.count("*").alias("n"), F.concat_ws(":", *checksums).alias("audience"))
        .where(F.col("n") >= min_audience)
    )
    canonical_ids = audiences.groupBy("audience").agg(
        F.min("item_id").alias("original")
    )
    return lookup(audiences, canonical_ids, "audience").drop("audience")


def _expand_canonical_pairs(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Expand pairs of canonical items into all the film pairs they represent."""
    left = items.select(
        F.col("original").alias("item_id"), F.col("item_id").alias("left")
    )
    right = left.toDF("other_id", "right")
    left_expanded = materialize(lookup(left, pairs, "item_id", "inner"))
    return (
        lookup(left_expanded, right, "other_id", "inner")
        .where(
            (F.col("item_id") != F.col("other_id")) | (F.col("left") < F.col("right"))
        )
        .select(
            F.least("left", "right").alias("item_id"),
            F.greatest("left", "right").alias("other_id"),
            "n_common",
            "overlap",
        )
    )
