"""Size-bounded sampling of labelled texts for classifier training."""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stargauge.functions.hashing import uniform
from stargauge.llm.text import text_key, sanitized_text
from stargauge.operators.joins import lookup
from stargauge.session import create_local_df
from stargauge.sources.scratch import materialize, materialize_with_metrics, release

MAX_TEXTS = 8_000
MAX_BYTES = 20_000_000


@dataclass(frozen=True)
class Sample:
    """Full texts with their tags and labels. ``prior`` is the log odds over all labelled texts."""

    texts: pa.Array
    tags: pa.Array
    labels: np.ndarray
    prior: float


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = MAX_TEXTS,
    max_bytes: int = MAX_BYTES,
    tags: Column | None = None,
) -> Sample:
    """Collect up to ``max_texts`` distinct texts totalling at most ``max_bytes``.

    Each class gets half of both budgets. ``labels`` has ``doc_id, label``. Labels other than 0 and
    1 are ignored, and conflicts are resolved by majority vote, with ties going to 1. Sampling is by
    text hash, so it is independent of ids, row order and partitioning.
    """
    doc_labels = materialize(
        labels.where(F.col("label").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("int")).alias("label"))
    )
    size = F.octet_length(sanitized_text()).alias("size")
    doc_keys = materialize(docs.select("doc_id", text_key().alias("key"), size))
    examples, counts = materialize_with_metrics(
        lookup(doc_keys, doc_labels, "doc_id", "inner")
        .groupBy("key", "size")
        .agg(F.round(F.avg("label")).cast("int").alias("label")),
        positive=F.count_if(F.col("label") == 1),
        negative=F.count_if(F.col("label") == 0),
    )
    # Downsample each class to about twice its quota, so few keys are collected to the driver.
    class_count = F.when(F.col("label") == 1, counts["positive"]).otherwise(
        counts["negative"]
    )
    downsampled = examples.where(uniform("key") * class_count < max_texts)
    candidates = downsampled.orderBy(uniform("key")).take(4 * max_texts)
    sampled_keys = create_local_df(
        docs.sparkSession,
        _take_within_budget(candidates, max_texts // 2, max_bytes // 2),
        "key bigint, label int",
    )
    tags = F.array().cast("array<string>") if tags is None else tags
    sample_table = (
        docs.select(
            text_key().alias("key"), sanitized_text().alias("text"), tags.alias("tags")
        )
        .join(F.broadcast(sampled_keys), "key")
        .groupBy("key", "label", "text")
        .agg(F.min("tags").alias("tags"))
        .toArrow()
        .sort_by("key")
    )
    release(doc_labels, doc_keys, examples)
    texts, tags, sample_labels = (
        sample_table[name].combine_chunks() for name in ("text", "tags", "label")
    )
    pa.default_memory_pool().release_unused()
    prior = math.log((counts["positive"] + 1) / (counts["negative"] + 1))
    return Sample(texts, tags, sample_labels.to_numpy(), prior)


def _take_within_budget(
    candidates: list[Row], max_texts: int, max_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(key, label)``, in order, for each text that fits its label's remaining budget."""
    n_texts, n_bytes = Counter(), Counter()
    for key, size, label in candidates:
        if n_texts[label] < max_texts and n_bytes[label] + size <= max_bytes:
            n_texts[label] += 1
            n_bytes[label] += size
            yield key, label
