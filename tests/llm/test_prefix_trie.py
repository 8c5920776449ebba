"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from stargauge.llm.conversation_prefixes import build_conversation_prefixes
from stargauge.llm.kernels.node_table import PerfectHash
from stargauge.llm.prefix_trie import build_trie
from stargauge.session import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, with_conflicting_columns, split_words


def turns(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_conflicting_columns(create_local_df(spark, rows, schema))


def build_reference_trie(rows: list[tuple], empty_conv_ids: tuple = ()) -> list[tuple]:
    """Compute the expected statistics for each trie node from a dictionary keyed by prefix."""
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in empty_conv_ids})
    ids_by_prefix = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    turns_by_conv.pop(None, None)
    for conv_id in sorted(turns_by_conv):
        path = tuple(turn[2:] for turn in sorted(turns_by_conv[conv_id]))
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_words = defaultdict(int)
    nodes = []
    for path in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids = ids_by_prefix[path]
        leaf_counts[path] = max(leaf_counts[path], 1)
        if path:
            saved_words[path] += (len(conv_ids) - 1) * len(split_words(path[-1][1]))
            child_counts[path[:-1]] += 1
            leaf_counts[path[:-1]] += leaf_counts[path]
            saved_words[path[:-1]] += saved_words[path]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(turns_by_conv[conv_id]) == len(path)
        )
        digest = (
            hashlib.sha256(terminal_ids.encode()).hexdigest() if terminal_ids else None
        )
        counts = len(conv_ids), child_counts[path], leaf_counts[path], saved_words[path]
        nodes.append(
            (
                conv_ids[0],
                len(path),
                ids_by_prefix[path[:-1]][0] if path else None,
                *counts,
                digest,
            )
        )
    return nodes


def figures(trie):
    return trie.nodes.join(trie.end_digests(), "node", "left").drop("node", "parent")


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(size):
    keys = np.random.default_rng(size).integers(2**64, size=(size, 2), dtype=np.uint64)
    keys[::2, 0], keys[1::2, 1] = 7, 7
    table = PerfectHash(keys)

    assert np.array_equal(table.slots(keys)[table.order], np.arange(size))
    assert np.all(table.slots(keys ^ np.uint64(1)) == size)


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize(
    ("session", "shard_rows"), [("spark", 250_000), ("shuffling", 40)]
)
def test_nodes_match_reference_trie_regardless_of_shard_boundaries(
    session, shard_rows, request
):
    rng = random.Random(1)
    texts = ["hi", "hi there", "Hi", "well, so\tit goes"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "user", "bot"]),
            rng.choice(texts[: 1 + turn]),
        )
        for conv_id in range(-20, 150)
        for turn in range(rng.randrange(7))
    ]
    rows += [(conv_id, 0, "user", "same again") for conv_id in range(900, 1100)]
    for conv_id, length in ((200, 150), (201, 20), (202, 170), (203, 150)):
        rows += [(conv_id, 3 * turn, "user", texts[turn % 2]) for turn in range(length)]
    rng.shuffle(rows)

    trie = build_trie(
        turns(request.getfixturevalue(session), rows), shard_rows=shard_rows
    )
    assert_same_rows(figures(trie), build_reference_trie(rows))
    orphans_df = trie.nodes.join(
        trie.nodes.selectExpr("node AS parent"), "parent", "anti"
    )
    assert_same_rows(orphans_df.select("depth", "parent"), [(0, None)])


def test_handles_nulls_ties_duplicates_and_empty_conversations(spark):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, "long " * 50_000]
    column_values = [None, *range(60)], [None, -1, 0], [None, "", "user"], texts
    rows = [tuple(map(rng.choice, column_values)) for _ in range(150)]
    rows += [*rows[:30], (70, 0, "a", "b:c"), (71, 0, "a:b", "c"), (72, 0, "ab", ":c")]
    conversations_df = create_local_df(spark, zip([-5, -5, 70, None]), "conv_id bigint")

    assert_same_rows(
        figures(build_trie(turns(spark, rows), conversations_df)),
        build_reference_trie(rows, (-5,)),
    )


def test_repartitioned_short_conversations_are_aggregated_across_shards(shuffling):
    rng = random.Random(3)
    rows = [(*divmod(i, 4), "user", rng.choice("ab")) for i in range(100)]
    turns_df = turns(shuffling, rows).repartition("conv_id")

    trie = build_trie(turns_df, turns_df.select("conv_id").distinct())
    assert_same_rows(figures(trie), build_reference_trie(rows))


def test_skewed_conversation_is_split_across_shards(spark):
    turns_df = turns(
        spark, [(turn % 10 // 9, turn**2, "user", "more") for turn in range(5000)]
    )
    prefixes_df, _ = build_conversation_prefixes(turns_df, turns_df, 250)
    assert (
        max(row["count"] for row in prefixes_df.groupBy("shard").count().collect())
        < 500
    )


def test_empty_input_returns_no_nodes(spark):
    assert figures(build_trie(turns(spark, []))).isEmpty()
