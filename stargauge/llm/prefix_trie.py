"""Build a trie of conversation prefixes and count the tokens that prefix sharing would save.

Prefixes are sharded by conversation, so a first turn shared by millions of conversations is spread
across all shards. Each distinct prefix digest is a node, counted in the shard of its smallest
member. Each shard indexes its nodes with a minimal perfect hash, scatters the counts into flat
arrays and propagates them to parent nodes bottom-up. The per-shard totals are then summed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.llm.conversation_prefixes import (
    SEGMENT_KEYS,
    build_conversation_prefixes,
)
from stargauge.llm.kernels.list_digests import digest_lists
from stargauge.llm.kernels.node_table import SUBTREE_SUMS, count_shard
from stargauge.operators.joins import lookup, union_all
from stargauge.sources.scratch import materialize, release, eager_shuffle_cleanup

SHARD_ROWS = 250_000

_NODE_COLUMNS = ["node", "parent", "depth"]
_COUNT_COLUMNS = ["n_convs", "n_children", *SUBTREE_SUMS]
_SHARD_COUNTS_SCHEMA = "node binary, parent binary, " + ", ".join(
    f"{name} bigint" for name in ("depth", "conv_id", *_COUNT_COLUMNS)
)


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie stored as two DataFrames.

    ``nodes`` has one row per distinct sequence of leading turns. A node's *members* are the
    conversations that start with that prefix. The columns are:

    - ``node, parent``: digests of the node and its parent (null for the root's parent);
    - ``depth``: number of turns in the prefix;
    - ``conv_id, parent_conv_id``: smallest member id of the node and of its parent;
    - ``n_convs, n_children``: number of members and of children;
    - ``n_leaves``: number of leaves in the subtree, which includes the node itself;
    - ``saved_tokens``: words saved by processing each turn in the subtree once for all members.

    ``ends`` maps each ``conv_id`` to its terminal ``node`` and that prefix's ``shard``.
    """

    nodes: DataFrame
    ends: DataFrame

    def end_digests(self) -> DataFrame:
        """Return ``node, sha256``, hashing the ascending, comma-joined ids that end at each node.

        These conversations are exact duplicates, and their number is unbounded, so each shard
        builds its own id list and the lists are hashed incrementally.
        """
        id_list = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        shard_lists = self.ends.groupBy("node", "shard").agg(id_list.alias("piece"))
        sorted_lists = (
            shard_lists.repartition("node")
            .sortWithinPartitions("node", "shard")
            .drop("shard")
        )
        return sorted_lists.mapInArrow(digest_lists, "node binary, sha256 string")


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_rows: int = SHARD_ROWS,
) -> PrefixTrie:
    """Build a trie keyed on role and text from ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn`` (nulls first), then by role and text. A null role or text is
    treated as empty, and a duplicate row counts as another turn. Each ``conv_id`` in
    ``conversations`` is a member of the root even if it has no turns. Texts and conversations may
    be any length. Rows with a null ``conv_id`` are ignored, as are other columns. With no
    conversations, the trie is empty and has no root.
    """
    with eager_shuffle_cleanup(turns.sparkSession):
        known_conversations = turns.limit(0) if conversations is None else conversations
        prefixes, split_segments = build_conversation_prefixes(
            turns, known_conversations, shard_rows
        )
        distinct_nodes = materialize(
            prefixes.groupBy(*_NODE_COLUMNS, "n_tokens").agg(
                *(F.min(name).alias(name) for name in SEGMENT_KEYS),
                F.bool_and("is_last").alias("is_leaf"),
            )
        )
        # Count a node's tokens as saved for every member, then subtract the one-time cost.
        n_tokens, one = F.col("n_tokens"), F.lit(1)
        entries = _entries(prefixes, n_convs=one, saved_tokens=n_tokens).union(
            _entries(
                distinct_nodes,
                n_nodes=one,
                n_leaves=F.col("is_leaf"),
                saved_tokens=-n_tokens,
            )
        )
        # Materialize first: Spark 4.1 may group a union's sides separately if both were shuffled.
        split_entries = materialize(
            lookup(entries, split_segments, SEGMENT_KEYS, "semi")
        )
        nodes = materialize(
            entries.union(_cross_shard_adjustments(split_entries))
            .groupBy("shard")
            .applyInArrow(count_shard, _SHARD_COUNTS_SCHEMA)
            .groupBy(*_NODE_COLUMNS)
            .agg(
                F.min("conv_id").alias("conv_id"),
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            )
        )
        ends = materialize(prefixes.where("is_last").select("conv_id", "node", "shard"))
        release(prefixes, distinct_nodes, split_entries)
    return PrefixTrie(_with_parents(nodes), ends)


def _entries(df: DataFrame, **counts: Column) -> DataFrame:
    """Return each row's contribution to its node within its shard. Omitted counts default to 0."""
    count_names = ("n_convs", "n_nodes", *SUBTREE_SUMS)
    count_cols = (
        counts.get(name, F.lit(0)).cast("long").alias(name) for name in count_names
    )
    return df.select(*SEGMENT_KEYS, *_NODE_COLUMNS, *count_cols)


def _cross_shard_adjustments(entries: DataFrame) -> DataFrame:
    """Build entries that carry a split conversation's sums from later shards to earlier ones.

    The sums are added to the boundary node in the earlier shard. They are subtracted from the same
    node in the later shard, where other conversations may connect it to the root.
    """
    conv_window = Window.partitionBy("conv_id").orderBy("shard")
    following_window = conv_window.rowsBetween(1, Window.unboundedFollowing)
    boundaries = (
        entries.groupBy(*SEGMENT_KEYS)
        .agg(
            F.max_by(F.struct(*_NODE_COLUMNS), "depth").alias("last"),
            *(
                F.sum(F.sum(name)).over(following_window).alias(name)
                for name in SUBTREE_SUMS
            ),
        )
        .select("*", "last.*", F.lead("shard").over(conv_window).alias("next_shard"))
        .where(F.isnotnull("next_shard"))
    )
    boundaries_by_sign = {
        1: boundaries,
        -1: boundaries.withColumn("shard", F.col("next_shard")),
    }
    return union_all(
        _entries(df, **{name: sign * F.col(name) for name in SUBTREE_SUMS})
        for sign, df in boundaries_by_sign.items()
    )


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``, which can differ from ``conv_id`` only for multi-member parents."""
    shared_nodes = nodes.where(F.col("n_convs") > 1).selectExpr(
        "node AS parent", "conv_id AS smallest"
    )
    has_parent = F.col("depth") > 0
    return lookup(nodes, materialize(shared_nodes), "parent").select(
        "node",
        F.when(has_parent, F.col("parent")).alias("parent"),
        "conv_id",
        "depth",
        F.when(has_parent, F.coalesce("smallest", "conv_id")).alias("parent_conv_id"),
        *_COUNT_COLUMNS,
    )
