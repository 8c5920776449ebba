import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stargauge.llm.filter_audit import (
    DuplicateFilter,
    audit_filters,
    count_subset_survivors,
)
from stargauge.llm.kernels.popcount import positional_popcounts
from stargauge.llm.text import sanitized_text
from stargauge.session import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents


def brute_force_audit(
    failures: list[set], is_labelled: list[bool], filter_names: str
) -> list[tuple]:
    """Compute the expected audit for one group by applying the filters in every possible order."""
    rows, shapley = [], Counter()
    for order in permutations(filter_names):
        remaining = set(range(len(failures)))
        for step, name in enumerate(order, 1):
            failing = {
                doc
                for doc, failed_filters in enumerate(failures)
                if name in failed_filters
            }
            removed, remaining = remaining & failing, remaining - failing
            shapley[name] += len(removed)
            counts = (
                len(remaining),
                len(removed),
                len(failing - removed),
                failures.count({name}),
            )
            rows.append(
                (
                    "".join(order),
                    step,
                    *counts,
                    sum(is_labelled[doc] for doc in removed),
                    name,
                )
            )
    return [(*row[:-1], shapley[row[-1]], row[-1]) for row in rows]


def test_positional_popcounts_match_naive_bit_counts():
    lengths = np.array([1, 62, 63, 64, 1000, 126, 2])
    words = np.random.default_rng(1).integers(2**32, size=lengths.sum())
    words[-128:] = 2**32 - 1

    segments = np.split(words[:, None] >> np.arange(32) & 1, lengths.cumsum()[:-1])
    assert np.array_equal(
        positional_popcounts(words, lengths), [bits.sum(axis=0) for bits in segments]
    )


def test_audit_matches_brute_force_for_every_filter_order(shuffling):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdxyz", k=rng.randrange(5))) for _ in range(500)]
    texts += ["ab"] * 300 + EDGE_CASE_TEXTS * 2 + ["long " * 100_000]
    ids = [None, *range(900)]
    rows = [
        (rng.choice(ids), text, rng.choice([None, "", "en", "en", "fr"]))
        for text in texts
    ]
    rows += rows[:20]
    good_ids = [*rng.choices(ids, k=400), None]
    filters = {letter: F.col("text").contains(letter) for letter in "abcd"}
    filters["e"] = DuplicateFilter(sanitized_text())

    def get_failed_filters(doc_id: int | None, text: str | None) -> set[str]:
        same_text_ids = [
            i for i, other, _ in rows if i is not None and (other or "") == (text or "")
        ]
        is_duplicate = doc_id is not None and min(same_text_ids) < doc_id
        return set(text or "") & set("abcd") | ({"e"} if is_duplicate else set())

    expected = []
    for lang in ("", "en", "fr"):
        lang_rows = [row[:2] for row in rows if (row[2] or "") == lang]
        is_labelled = [
            doc_id is not None and doc_id in good_ids for doc_id, _ in lang_rows
        ]
        audit = brute_force_audit(
            [get_failed_filters(*row) for row in lang_rows], is_labelled, "abcde"
        )
        expected += [(lang, *row) for row in audit]
    labels = {"good": create_local_df(shuffling, zip(good_ids), "doc_id bigint")}
    assert_same_rows(
        audit_filters(documents(shuffling, rows), filters, "lang", labels), expected
    )


def test_audit_supports_two_filters_with_long_names_and_no_labels(spark):
    docs = documents(spark, enumerate(["a", "a", "b", "ab", "c"]))
    filters = {
        "has_a": F.col("text").contains("a"),
        "has_b": F.col("text").contains("b"),
    }

    assert count_subset_survivors(docs, filters, "source").collect() == [
        ("web", [5, 2, 3, 1], [])
    ]
    audit = audit_filters(docs, filters, separator=" > ").where("step = 2")
    expected = [("has_a > has_b", 1, 3), ("has_b > has_a", 2, 5)]
    assert_same_rows(audit.select("filter_order", "removed", "shapley"), expected)


def test_empty_input_returns_empty_audit(spark):
    assert audit_filters(
        documents(spark, []), {"copy": DuplicateFilter(sanitized_text())}
    ).isEmpty()


def test_rejects_more_than_five_filters(spark):
    with pytest.raises(ValueError, match="1 to 5 filters"):
        audit_filters(documents(spark, []), dict.fromkeys("abcdef", F.lit(True)))
