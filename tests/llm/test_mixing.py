import random
from collections import Counter

import numpy as np
import pytest

from stargauge.llm import mixing, text_joins
from tests.comparison import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, split_words


def compute_expected_targets(
    sizes: dict, weights=(3, 1, 2), scale=1.5, max_rate=2
) -> dict:
    """Allocate source targets by weight, cap them at max_rate, and redistribute the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    pending = {
        source: weights[i % len(weights)] for i, source in enumerate(sorted_sources)
    }
    targets = {}
    while pending:
        per_weight = (scale * sum(sizes.values()) - sum(targets.values())) / sum(
            pending.values()
        )
        capped = [
            src
            for src, weight in pending.items()
            if per_weight * weight > max_rate * sizes[src]
        ]
        for source in capped or list(pending):
            targets[source] = min(
                per_weight * pending.pop(source), max_rate * sizes[source]
            )
    return targets


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(21)
    counts = {
        "hot": 900,
        "Z": 60,
        "é": 200,
        "\uffff": 300,
        "😀": 150,
        "": 80,
        None: 120,
    }
    records = [
        ("w " * int(rng.lognormvariate(4, 1)), source)
        for source, n in counts.items()
        for _ in range(n)
    ]
    records += [("a copy " * 10, "hot")] * 2000 + [
        ("w " * 20_000, "hot"),
        (None, "blank"),
    ]
    records += [(text, "Z") for text in EDGE_CASE_TEXTS]
    return [
        (doc_id or None, text, None, source)
        for doc_id, (text, source) in enumerate(records)
    ]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return mixing.plan_mix(documents(spark, rows), (3, 1, 2), 1.5, 2).toArrow()


def test_each_source_is_close_to_its_capped_target(rows, plan):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))

    assert plan.num_rows == len(rows)
    for source, target in compute_expected_targets(sizes).items():
        source_rows = [row for row in plan.to_pylist() if row["source"] == source]
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        assert all(
            row["target"] == pytest.approx(target, rel=1e-12) for row in source_rows
        )
        assert all(
            abs(row["copies"] - row["rate"]) < 1 and row["copies"] <= 2
            for row in source_rows
        )
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            target, rel=2e-5
        )
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, rel=1e-3
        )


def test_uncapped_rates_are_exponentially_tilted_by_size(plan):
    uncapped = plan.to_pandas().query("0.01 < rate < 2")
    tilts = (np.log(uncapped.rate / 1.5) / uncapped["size"]).groupby(uncapped.source)
    assert (tilts.max() - tilts.min() < 1e-5).all() and tilts.mean().abs().max() > 1e-4


def test_plan_is_independent_of_row_order_and_partitioning(shuffling, rows, plan):
    docs = documents(shuffling, rows[::-1]).repartition(5)
    assert_same_rows(mixing.plan_mix(docs, (3, 1, 2), 1.5, 2), plan)


def test_mix_upsamples_and_drops_whole_rows_with_duplicate_input(spark):
    unique_row = (1, "a", "en", "x")
    duplicate_row = (2, "b", "en", None)
    unweighted_row = (3, "c", "en", "y")
    docs = documents(
        spark, [unique_row] + [duplicate_row] * 1999 + [unweighted_row] * 1000
    )

    mixed_df = mixing.mix(docs, {"x": 5, None: 1})
    assert mixed_df.columns == docs.columns
    counts = dict(mixed_df.groupBy("doc_id").count().collect())
    assert counts == {1: 2, 2: pytest.approx(2998, abs=4)}


def test_mix_matches_plan_with_broadcast_disabled(shuffling, rows, plan):
    mixed_df = mixing.mix(documents(shuffling, rows), (3, 1, 2), 1.5, 2)
    expected = [
        (row["doc_id"], row["copies"]) for row in plan.to_pylist() if row["copies"]
    ]
    assert_same_rows(mixed_df.groupBy("doc_id").count(), expected)


def test_skewed_cell_is_mixed_exactly_without_shuffle_under_small_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(text_joins, "MAX_BROADCAST_BYTES", 8000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8000")
    docs = documents(
        session, [(doc_id, "word", "en", "web") for doc_id in range(20_000)]
    )

    mixed_df = mixing.mix(docs, [1], 1.3)
    assert mixed_df.count() == 26_000
    assert (
        "hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_empty_mix(spark):
    assert mixing.mix(documents(spark, []), (3, 1, 2), 1.5).isEmpty()
