"""Cross-document deduplication of paragraphs and passages.

A text's *units* are its paragraphs and segments. Segments are overlapping, content-defined chunks
that ignore line breaks, so they detect a passage that was pasted into a longer paragraph or wrapped
into short lines. MinHash band collisions produce candidate pairs, which are verified by exact
Jaccard similarity. Each connected component is kept only in its first document. Buckets too large
for pairwise comparison are split by their members' rarest shingles (prefix filtering), which loses
no similar pairs.

Text is only removed around duplicate units. Exact matching just adjusts each removed span to the
true boundaries of the duplicate. Units, passages and shingles are identified by their hashes.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.kernels import collisions, passages
from stargauge.llm.kernels.passages import Banding
from stargauge.llm.linking import SimilarityLinker
from stargauge.llm.prefixes import (
    build_adaptive_prefixes,
    to_exact_fraction,
    prefix_postings,
)
from stargauge.llm.text import apply_text_kernel, use_small_batches, sanitized_text
from stargauge.llm.text_joins import fits_broadcast, lookup_for_texts
from stargauge.operators.joins import lookup
from stargauge.session import get_core_count
from stargauge.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    eager_shuffle_cleanup,
)

# Approximate number of band or passage keys that a task holds at a time.
KEYS_PER_PARTITION = 1 << 20
# Approximate bytes of text per unit.
BYTES_PER_UNIT = 48

_EVIDENCE_SCHEMA = """struct<ids: array<bigint>,
    sets: array<struct<id: bigint, groups: array<bigint>, shingles: array<bigint>>>,
    passages: array<bigint>>"""
_PACKED_SCHEMA = "part bigint, keys array<bigint>, doc_ids array<bigint>"
_RANGES_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_DEDUPLICATED_SCHEMA = (
    f"struct<text: string, removed: {_RANGES_SCHEMA}, n_banded: bigint>"
)


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Choose LSH ``(bands, rows)`` so a pair at the threshold collides with probability ``recall``.

    Uses as many rows per band as ``max_hashes`` allows, since that reduces false positives.
    """
    for rows in range(max_hashes, 0, -1):
        miss_prob = 1 - threshold**rows
        bands = math.ceil(math.log(1 - recall, miss_prob)) if 0 < miss_prob < 1 else 1
        if miss_prob < 1 and bands * rows <= max_hashes:
            return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot give a recall of {recall} at {threshold}"
    )


def deduplicate_passages(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    max_hashes: int = 16,
) -> DataFrame:
    """Remove paragraphs and passages that duplicate those in earlier documents.

    A paragraph is a line of at least ``min_words`` words. A unit is a duplicate if a chain of
    similar units links it to a document with a smaller ``doc_id``. Duplicate units are removed
    where they cover at least ``min_words`` consecutive words. This includes any run of
    ``min_words`` words that also occurs in an earlier document. Matching ignores ASCII case.

    Returns ``doc_id, text, n_removed_words, removed, n_banded_words``. ``removed`` lists
    zero-based, end-exclusive word ranges. ``n_banded_words`` counts the removed words inside
    duplicate units; the rest lie at the boundaries of the removed spans.

    Shorter duplicates and duplicates within a document are kept. Rows that share a ``doc_id`` are
    not deduplicated against each other, and rows with a null ``doc_id`` pass through unchanged.
    Null text stays null. Texts are never truncated, and processing one takes about 50 times its
    size in memory. Other columns are ignored, and empty input gives empty output.
    """
    if min_words < shingle_words:
        raise ValueError(f"a repeat of {min_words} words is shorter than a shingle")
    spark = docs.sparkSession
    share = to_exact_fraction(threshold)
    banding = Banding(
        min_words, shingle_words, share, *tune_bands(threshold, recall, max_hashes)
    )
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with eager_shuffle_cleanup(spark), use_small_batches(spark):
        band_collisions = materialize(
            _find_band_collisions(docs.where(F.isnotnull("doc_id")), banding)
        )
        joined = lookup_for_texts(docs, band_collisions, "doc_id")
        # Materialize after a shuffle join, so only the candidate texts are shuffled again.
        joined = joined if fits_broadcast(band_collisions) else materialize(joined)
        candidates = joined.where(F.isnotnull("marks"))
        extract_evidence = partial(passages.evidence, banding=banding)
        extracted = candidates.select(
            "doc_id",
            apply_text_kernel(extract_evidence, _EVIDENCE_SCHEMA, "marks").alias(
                "found"
            ),
        )
        evidence, metrics = materialize_with_metrics(
            extracted.select("doc_id", "found.*"), n=F.sum(F.size("passages"))
        )
        first_seen = _first_seen_passages(evidence, metrics["n"] or 0)
        edits = materialize(
            _find_duplicate_units(evidence, share).join(first_seen, "doc_id", "left")
        )
        release(evidence)
    unchanged = joined.where(F.isnull("marks")).withColumn(
        "cut", F.lit(None).cast(_DEDUPLICATED_SCHEMA)
    )
    combined = unchanged.drop("marks").unionByName(
        _apply_edits(candidates, edits, banding)
    )
    removed = F.coalesce("cut.removed", F.array().cast(_RANGES_SCHEMA))
    n_removed = F.aggregate(
        removed, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return combined.select(
        "doc_id",
        F.when(F.size(removed) > 0, F.col("cut.text"))
        .otherwise(F.col("text"))
        .alias("text"),
        n_removed.alias("n_removed_words"),
        removed.alias("removed"),
        F.coalesce("cut.n_banded", F.lit(0)).alias("n_banded_words"),
    )


def _find_band_collisions(docs: DataFrame, banding: Banding) -> DataFrame:
    """Return ``doc_id, marks`` for documents containing a unit with an LSH band collision."""
    (n_bytes,) = docs.agg(F.sum(F.octet_length("text"))).first()
    n_bands = (n_bytes or 0) / BYTES_PER_UNIT * banding.bands
    texts = docs.select(sanitized_text().alias("text"), "doc_id")
    pack_fn = partial(collisions.pack_bands, banding=banding)
    return _search_partitions(texts, n_bands, pack_fn, collisions.find_collisions).toDF(
        "doc_id", "marks"
    )


def _find_duplicate_units(evidence: DataFrame, share: Fraction) -> DataFrame:
    """Return each document's unit ``ids`` whose component first appears in an earlier document."""
    shingle_sets = evidence.select(F.inline("sets"))
    large_bucket_sets = shingle_sets.where(
        F.array_contains("groups", collisions.LARGE_BUCKET_GROUP)
    ).drop("groups")
    large_bucket_sets = materialize(large_bucket_sets.distinct())
    prefixes = build_adaptive_prefixes(large_bucket_sets, share)
    small_bucket_sets = shingle_sets.withColumn(
        "groups", F.array_remove("groups", collisions.LARGE_BUCKET_GROUP)
    )
    small_bucket_sets = small_bucket_sets.where(F.size("groups") > 0)
    bucket_postings = small_bucket_sets.selectExpr(
        "explode(groups) AS bucket", "id", "size(shingles) AS n", "1 AS position"
    )
    postings = materialize(
        prefix_postings(prefixes, share).unionByName(bucket_postings.distinct())
    )
    # The upper 32 bits of each hash are enough to distinguish the few shingles in a pair.
    truncated_hashes = F.transform(
        "shingles", lambda shingle: F.shiftright(shingle, 32).cast("int")
    )
    linker = SimilarityLinker(
        small_bucket_sets.drop("groups")
        .union(large_bucket_sets)
        .withColumn("shingles", truncated_hashes),
        share,
    )
    roots = linker.components(postings).toDF("id", "root")
    units = evidence.select("doc_id", F.explode("ids").alias("id"))
    component = F.coalesce("root", "id").alias("component")
    members = materialize(lookup(units, roots, "id").select("doc_id", "id", component))
    release(large_bucket_sets, prefixes, postings)
    first_docs = materialize(
        members.groupBy("component").agg(F.min("doc_id").alias("first"))
    )
    duplicates = lookup(members, first_docs, "component", "inner").where(
        F.col("doc_id") > F.col("first")
    )
    return duplicates.groupBy("doc_id").agg(F.collect_set("id").alias("ids"))


def _first_seen_passages(evidence: DataFrame, n_passages: int) -> DataFrame:
    """Return, for each document, the passages that first occur in it.

    Tracking first occurrences instead of duplicates avoids a skewed join on passages that
    thousands of documents may share.
    """
    kernels = collisions.pack_passages, collisions.find_own_passages
    first_seen = _search_partitions(
        evidence.select("doc_id", "passages"), n_passages, *kernels
    )
    return first_seen.toDF("doc_id", "own")


def _search_partitions(
    df: DataFrame, n_keys: float, pack_fn: Callable, search_fn: Callable
) -> DataFrame:
    """Pack keys into partitions, search each partition, and group the results by document."""
    n_parts = max(
        math.ceil(n_keys / KEYS_PER_PARTITION), get_core_count(df.sparkSession)
    )
    return (
        df.mapInArrow(partial(pack_fn, n_parts=n_parts), _PACKED_SCHEMA)
        .groupBy("part")
        .applyInArrow(lambda partition: search_fn(partition, n_parts), _PACKED_SCHEMA)
        .groupBy("part")
        .applyInArrow(collisions.list_by_document, "doc_id bigint, found array<bigint>")
    )


def _apply_edits(docs: DataFrame, edits: DataFrame, banding: Banding) -> DataFrame:
    """Apply edits and return ``doc_id, text, cut``. Texts without edits are not sent to Python."""
    deduplicated = apply_text_kernel(
        partial(passages.cut, banding=banding), _DEDUPLICATED_SCHEMA, "ids", "own"
    )
    text_columns = {
        "whole": F.col("text"),
        "text": F.when(F.isnotnull("ids"), F.col("text")),
    }
    joined = lookup(docs.select("doc_id", "text"), edits, "doc_id").withColumns(
        text_columns
    )
    return joined.select("doc_id", deduplicated.alias("cut"), "whole").toDF(
        "doc_id", "cut", "text"
    )
