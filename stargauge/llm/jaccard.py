"""Exact Jaccard similarity self-join on word shingles, using adaptive multi-match prefix filtering.

An initial frequency count prunes texts whose rarest shingles occur in no other text. The remaining
texts are indexed by :mod:`~stargauge.llm.prefixes`, and :mod:`~stargauge.llm.linking` uses that
index to find the connected components.

Exact duplicates count as one text. Texts and shingles are identified by 64-bit hashes.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.kernels.words import shingle_sets
from stargauge.llm.linking import SimilarityLinker
from stargauge.llm.prefixes import (
    build_adaptive_prefixes,
    to_exact_fraction,
    min_overlap,
    prefix_postings,
)
from stargauge.llm.text import apply_text_kernel, use_small_batches, text_key
from stargauge.llm.text_joins import lookup_for_texts
from stargauge.operators.joins import lookup
from stargauge.sources.scratch import materialize, release, eager_shuffle_cleanup

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# The initial frequency count samples the fraction of shingles in a prefix, plus this margin.
PROBE_MARGIN = 0.12


def similarity_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, component_size`` for every row of ``docs``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``. ASCII case is ignored, and a text shorter than a shingle counts as one shingle.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if
    every ``doc_id`` in it is null.

    Null texts and texts without words have no shingles and are never linked. Duplicate rows are
    linked to each other and preserved in the output. Texts are never truncated, at a cost of eight
    bytes per shingle. Other columns are ignored, and empty input produces empty output.
    """
    components = _assign_components(docs, shingle_words, to_exact_fraction(threshold))
    return components.select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one row, with all its columns, per component of :func:`similarity_components`.

    The row with the smallest ``doc_id`` is kept (nulls last). Documents without words are all kept.
    """
    components = _assign_components(docs, shingle_words, to_exact_fraction(threshold))
    representatives = materialize(
        components.where(F.isnotnull("size")).select("id", "first").distinct()
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), text_key().alias("id"))
    rows = lookup_for_texts(keyed_docs, representatives, "id")
    is_representative = (F.col("id") == F.col("first.id")) & F.expr(
        "row.doc_id <=> first.doc_id"
    )
    deduplicated = rows.where(is_representative).dropDuplicates(["id"])
    return rows.where(F.isnull("first")).union(deduplicated).select("row.*")


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id, other_id, similarity`` for each similar pair of distinct texts.

    Exact duplicates are represented by their smallest ``doc_id``, and the smaller id of each pair
    comes first.
    """
    with eager_shuffle_cleanup(docs.sparkSession), use_small_batches(docs.sparkSession):
        rows, linker, postings = _build_prefix_index(
            docs, shingle_words, to_exact_fraction(threshold)
        )
        links = materialize(linker.links(postings))
        min_doc_ids = materialize(
            rows.groupBy("id").agg(F.min("doc_id").alias("doc_id"))
        )
    pairs = links
    for side in "ab":
        pairs = lookup(
            pairs,
            min_doc_ids.toDF(f"{side}_id", side),
            f"{side}_id",
            "inner",
            origin=links,
        )
    return pairs.selectExpr(
        "least(a, b) AS doc_id", "greatest(a, b) AS other_id", "similarity"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id, id, n`` per row, with its component's ``size`` and ``first`` row, if any."""
    with eager_shuffle_cleanup(docs.sparkSession), use_small_batches(docs.sparkSession):
        rows, linker, postings = _build_prefix_index(docs, shingle_words, threshold)
        roots = linker.components(postings).toDF("id", "root")
        group_key = F.coalesce("root", "id").alias("group")
        members = materialize(
            lookup(rows, roots, "id").select(*rows.columns, group_key)
        )
        representative = F.min(
            F.struct(F.isnull("doc_id").alias("is_nameless"), "doc_id", "id")
        )
        groups = materialize(
            members.where(F.col("n") > 0)
            .groupBy("group")
            .agg(F.count("*").alias("size"), representative.alias("first"))
            .where(F.col("size") > 1)
        )
        release(rows, linker.sets, linker.prefixes)
    return lookup(members, groups, "group")


def _build_prefix_index(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, SimilarityLinker, DataFrame]:
    """Return ``doc_id, id, n`` per row, a linker for the texts, and their prefix postings."""

    def build_shingle_column(sample_fraction: float) -> Column:
        kernel = partial(shingle_sets, size=shingle_words, share=sample_fraction)
        return apply_text_kernel(
            kernel, "struct<n: bigint, shingles: array<bigint>>"
        ).alias("set")

    keyed_docs = docs.select("doc_id", "text", text_key().alias("id"))
    probe_fraction = min(1 - threshold + PROBE_MARGIN, 1.0)
    probes = materialize(
        keyed_docs.select("doc_id", "id", build_shingle_column(probe_fraction)).select(
            "doc_id", "id", "set.*"
        )
    )
    rows = materialize(probes.drop("shingles"))
    candidate_ids = materialize(_texts_with_shared_prefix(probes, threshold))
    release(probes)
    texts = lookup_for_texts(
        keyed_docs.select("id", "text"), candidate_ids, "id", "semi"
    ).distinct()
    sets = materialize(
        texts.select("id", build_shingle_column(1.0)).select("id", "set.shingles")
    )
    prefixes = build_adaptive_prefixes(sets, threshold)
    return (
        rows,
        SimilarityLinker(sets, threshold, prefixes),
        prefix_postings(prefixes, threshold),
    )


def _texts_with_shared_prefix(probes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``id`` of each text whose prefix may share a shingle with another text.

    A prefix made only of shingles unique to its text cannot match any other. A sample of the
    shingles (here, those with the lowest hashes) is enough to prove this, which avoids shuffling
    the full shingle sets for most of the corpus.
    """
    unique_counts = (
        probes.select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.max("id").alias("last"))
        .where(F.col("id") == F.col("last"))
        .groupBy("id")
        .agg(F.count("*").alias("own"))
    )
    texts = (
        probes.where(F.col("n") > 0)
        .select("id", "n")
        .distinct()
        .join(unique_counts, "id", "left")
    )
    max_overlap = F.col("n") - F.coalesce("own", F.lit(0))
    return texts.where(max_overlap >= min_overlap(threshold)).select("id")
