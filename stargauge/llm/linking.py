"""Compute connected components of similar sets from candidate buckets without materializing pairs.

Buckets are grouped by their minimum id, the *host*, so near-duplicates are compared once rather
than in every bucket they share. Each group is partitioned into blocks of bounded size, and a *tile*
is one block or a pair of blocks. Sets are shuffled to their tiles, where matches are counted and
candidates verified. Only the resulting edges are emitted.

The first iterations compare only within each block, which is enough to merge thousands of
near-duplicates. Blocks are then compared with each other only where their components differ. No
candidate is dropped: the components equal those of an all-pairs comparison within every bucket.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.components import connected_components
from stargauge.llm.kernels.tiles import Tiles, rebatch_by_tile
from stargauge.llm.prefixes import min_overlap
from stargauge.llm.text import use_small_batches
from stargauge.operators.joins import lookup
from stargauge.session import create_local_df, get_shuffle_partitions
from stargauge.sources.scratch import materialize, materialize_with_metrics, release

# Approximate block capacity in sets or shingles, whichever limit is reached first.
BLOCK_SETS = 2048
BLOCK_SHINGLES = 1 << 18
# Keep reassigning blocks while each iteration leaves at most this fraction of their components.
STALL = 0.8
# Comparing up to this many blocks with all others costs about as much as reassigning them.
FEW_BLOCKS = 3

_EDGES = "node bigint, root bigint"


@dataclass(frozen=True, eq=False)
class SimilarityLinker:
    """Links the ``sets`` (``id, shingles``) whose Jaccard similarity is at least ``threshold``.

    Candidates come from *postings*: distinct rows of ``bucket, id, n, position``, where ``n`` is
    the set size and the shingles before ``position`` can be ignored for that bucket. With adaptive
    ``prefixes``, a candidate pair is verified only if its prefixes share enough shingles.
    """

    sets: DataFrame
    threshold: Fraction
    prefixes: DataFrame | None = None

    def components(self, postings: DataFrame) -> DataFrame:
        """Return ``node, root`` for each linked non-root id. The root is the component's minimum."""
        roots = create_local_df(postings.sparkSession, [], _EDGES)
        members = self._members(postings)
        backlog = math.inf
        iteration = 0
        unmerged_count = F.sum(
            F.when(F.col("outer") > FEW_BLOCKS, F.col("components")).otherwise(0)
        )
        root_or_self = F.coalesce("root", "id")
        while True:
            groups, metrics = materialize_with_metrics(
                _find_unmerged_groups(members), backlog=unmerged_count
            )
            is_last = not metrics["backlog"] or metrics["backlog"] > STALL * backlog
            backlog = metrics["backlog"]
            iteration = iteration + 1
            if backlog is not None:
                assignments = _assign_blocks(
                    lookup(members, groups, "host", "inner"), iteration, is_last
                )
                links = self._in_tiles(
                    self._with_sets(assignments), Tiles.spanning_links, _EDGES
                )
                roots = (
                    roots
                    if links.isEmpty()
                    else connected_components(roots.union(links))
                )
                release(links)
            if is_last:
                release(members, groups)
                return roots
            pending = lookup(members, groups.where(F.col("blocks") > 1), "host", "semi")
            merged = lookup(pending, roots.toDF("id", "root"), "id", origin=members)
            merged = materialize(
                merged.withColumn("component", root_or_self).drop("root")
            )
            release(members, groups)
            members = merged

    def links(self, postings: DataFrame) -> DataFrame:
        """Return ``a_id, b_id, similarity`` for every linked pair. Output size can be quadratic."""
        members = self._members(postings)
        assignments = _assign_blocks(
            lookup(
                members, materialize(_find_unmerged_groups(members)), "host", "inner"
            )
        )
        schema = "a_id bigint, b_id bigint, similarity double"
        return self._in_tiles(
            self._with_sets(assignments), Tiles.all_links, schema
        ).distinct()

    def _members(self, postings: DataFrame) -> DataFrame:
        """Materialize one row per set and group in which the set may have a match."""
        overlap_ratio = self.threshold / (1 + self.threshold)
        n = F.col("n").cast("long")
        bucket_aggs = (
            F.min("id").alias("host"),
            F.min(n).alias("least"),
            F.sum(n).alias("total"),
        )
        buckets = materialize(
            postings.groupBy("bucket").agg(*bucket_aggs).where("total > least")
        )
        scaled_max_overlap = (n - F.col("position") + 1) * overlap_ratio.denominator
        members = materialize(
            lookup(postings, buckets, "bucket", "inner")
            .where(scaled_max_overlap >= (n + F.col("least")) * overlap_ratio.numerator)
            .where(F.col("total") - n >= min_overlap(self.threshold))
            .groupBy("host", "id", "n")
            .agg(
                F.min("position").alias("position"),
                F.collect_list("bucket").alias("buckets"),
            )
            .withColumn("component", F.col("id"))
        )
        release(buckets)
        return members if self.prefixes is None else self._screened(members)

    def _screened(self, members: DataFrame) -> DataFrame:
        """Drop the members that the prefix filter rules out.

        Unrelated sets often share one rare shingle. For single-block groups, prefix matches are
        counted up front to avoid shuffling full sets for these false positives.
        """
        groups = materialize(_find_unmerged_groups(members))
        single_block = _assign_blocks(
            lookup(members, groups.where(F.col("blocks") == 1), "host", "inner")
        )
        paired = self._in_tiles(
            single_block, Tiles.paired_members, "host bigint, id bigint"
        )
        multi_block = lookup(members, groups.where(F.col("blocks") > 1), "host", "semi")
        filtered = materialize(
            members.join(paired, ["host", "id"], "semi").unionByName(multi_block)
        )
        release(members, groups, paired)
        return filtered

    def _with_sets(self, members: DataFrame) -> DataFrame:
        return members.join(self.sets.select("id", "shingles"), "id")

    def _in_tiles(
        self,
        assignments: DataFrame,
        work: Callable[[Tiles], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Shuffle rows to tiles by ``block`` and ``partners``, apply ``work`` and materialize."""
        spark = assignments.sparkSession
        threshold = self.threshold
        if self.prefixes is not None:
            prefix_filters = self.prefixes.selectExpr(
                "id", "matches", "prefix.shingle AS prefix"
            )
            assignments = assignments.join(prefix_filters, "id")

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                result
                for tiles in rebatch_by_tile(batches, threshold)
                for result in work(tiles)
            )

        block_pair = F.least("block", "partner"), F.greatest("block", "partner")
        tile_columns = {
            "tile": F.xxhash64("host", *block_pair),
            "side": F.expr("int(sign(block - partner))"),
        }
        with use_small_batches(spark):
            return materialize(
                assignments.withColumn("partner", F.explode("partners"))
                .withColumns(tile_columns)
                .drop("partners")
                .repartition(get_shuffle_partitions(spark), "tile")
                .sortWithinPartitions("tile", "side")
                .mapInArrow(process_partition, schema)
            )


def _find_unmerged_groups(members: DataFrame) -> DataFrame:
    """Return ``host, main, outer, blocks`` for the groups that span multiple ``components``.

    ``blocks`` is the group's block count, of which ``outer`` hold the sets outside its largest
    (``main``) component. A group that fits in one block is not split.
    """

    def count_blocks(load: Column, count: Column) -> Column:
        return F.least(F.ceil(load / BLOCK_SHINGLES), count)

    weight = F.greatest("n", F.lit(BLOCK_SHINGLES // BLOCK_SETS))
    load = F.col("load")
    count = F.col("count")
    main = F.col("main")
    n_outer = count_blocks(load - main["load"], count - main["count"])
    fits_one_block = load <= BLOCK_SHINGLES
    return (
        members.groupBy("host", "component")
        .agg(F.sum(weight).alias("load"), F.count("*").alias("count"))
        .groupBy("host")
        .agg(
            F.max(F.struct("load", "count", "component")).alias("main"),
            *(F.sum(name).alias(name) for name in ("load", "count")),
            F.count("*").alias("components"),
        )
        .where(F.col("components") > 1)
        .select(
            "host",
            "components",
            main["component"].alias("main"),
            F.when(fits_one_block, 1).otherwise(n_outer).alias("outer"),
            F.when(fits_one_block, 1)
            .otherwise(n_outer + count_blocks(main["load"], main["count"]))
            .alias("blocks"),
        )
    )


def _assign_blocks(
    members: DataFrame, salt: int = 0, is_last: bool = True
) -> DataFrame:
    """Assign each member a ``block`` and the ``partners`` (blocks) to compare it with.

    A block's only partner is itself until the last iteration, which adds all required pairs.
    """
    member_hash = F.xxhash64("id", "host", F.lit(salt))
    n_outer = F.col("outer")
    n_blocks = F.col("blocks")
    if is_last:
        in_main = (F.col("component") == F.col("main")) & (n_blocks > n_outer)
        block = F.when(
            in_main, n_outer + F.pmod(member_hash, n_blocks - n_outer)
        ).otherwise(F.pmod(member_hash, n_outer))
        partners = F.sequence(
            F.lit(0), F.when(in_main, n_outer).otherwise(n_blocks) - 1
        )
    else:
        block = F.pmod(member_hash, n_blocks)
        partners = F.array(block)
    assignments = members.withColumns({"block": block, "partners": partners})
    return assignments.drop("components", "main", "outer", "blocks")
