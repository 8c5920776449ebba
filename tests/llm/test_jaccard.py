import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from stargauge.llm import jaccard, linking
from stargauge.llm.kernels.tiles import Tiles
from stargauge.llm.prefixes import build_adaptive_prefixes
from stargauge.session import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    find_connected_components,
    generate_text,
    get_shingles,
)


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate near-duplicates around the thresholds, an edit chain and small-vocabulary texts."""
    rng = random.Random(2)
    base = generate_text(rng, 150)
    footer = generate_text(rng, 30)
    long_text = generate_text(rng, 30_000)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    texts = [
        replace_random_words(rng, base, rng.randrange(7)) for _ in range(70)
    ] + edit_chain
    texts += [f"{generate_text(rng, rng.randrange(8))} {footer}" for _ in range(50)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 25))) for _ in range(60)]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 50),
        base.upper(),
        "ONE",
        "Ö x",
        "ö x",
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


def brute_force_similar_pairs(
    texts: list, size: int, threshold: float
) -> list[tuple[int, int, float]]:
    sets = [
        (doc_id, shingles)
        for doc_id, text in enumerate(texts)
        if (shingles := get_shingles(text, size))
    ]
    scored_pairs = (
        (i, j, Fraction(len(a & b), len(a | b)))
        for (i, a), (j, b) in combinations(sets, 2)
    )
    return [
        (i, j, float(score))
        for i, j, score in scored_pairs
        if score >= Fraction(str(threshold))
    ]


@pytest.mark.parametrize(
    ("session", "size", "threshold"), [("shuffling", 3, 0.9), ("spark", 5, 0.8)]
)
def test_similarity_components_match_brute_force(session, size, threshold, request):
    texts = generate_near_duplicate_texts()
    edges = [pair[:2] for pair in brute_force_similar_pairs(texts, size, threshold)]
    roots = find_connected_components(range(len(texts)), edges)
    component_sizes = Counter(roots.values())

    docs = documents(request.getfixturevalue(session), enumerate(texts))
    assert_same_rows(
        jaccard.similarity_components(docs, size, threshold),
        [
            (i, len(get_shingles(texts[i], size)), root, component_sizes[root])
            for i, root in roots.items()
        ],
    )


def test_finds_all_similar_pairs_including_at_threshold(spark):
    at_threshold = ["a b c d e f g h i j k l", "a b c d e f g h i j k"]
    texts = [*at_threshold, *dict.fromkeys(generate_near_duplicate_texts())]
    expected = brute_force_similar_pairs(texts, 3, 0.9)

    assert (0, 1, 0.9) in expected
    assert_same_rows(
        jaccard.find_similar_pairs(documents(spark, enumerate(texts)), 3, 0.9), expected
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    original_in_tiles = linking.SimilarityLinker._in_tiles
    partner_counts = []

    def spy_in_tiles(linker, assignments, *args):
        partner_counts.append(
            assignments.selectExpr("coalesce(sum(size(partners)), 0)").first()[0]
        )
        return original_in_tiles(linker, assignments, *args)

    monkeypatch.setattr(linking.SimilarityLinker, "_in_tiles", spy_in_tiles)
    monkeypatch.setattr(linking, "BLOCK_SETS", 20)
    base = generate_text(rng, 200)
    docs = documents(
        spark, enumerate(replace_random_words(rng, base, 1) for _ in range(600))
    )

    assert {
        row.component_id for row in jaccard.similarity_components(docs).collect()
    } == {0}
    assert sum(partner_counts) < 5 * 600


def test_tile_verifies_only_unconnected_pairs_with_enough_prefix_overlap():
    def count_links_and_verifications(prefixes: list) -> tuple[int, int]:
        rows = [
            {
                "tile": 0,
                "side": 0,
                "component": i,
                "n": 20,
                "position": 1,
                "buckets": [0],
            }
            | {"matches": 2, "prefix": prefix, "shingles": list(range(20))}
            for i, prefix in enumerate(prefixes)
        ]
        tiles = Tiles(pa.Table.from_pylist(rows), Fraction(9, 10))
        return len(*tiles.spanning_links()), tiles.n_verified

    assert count_links_and_verifications([[0, 1]] * 500) == (499, 499)
    assert count_links_and_verifications([[0, 1], [0, 2], [0, 3], [0, 1]]) == (1, 1)


def test_clusters_templated_documents_without_materializing_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(5)
    original_materialize = linking.materialize
    row_counts = []

    def spy_materialize(df):
        row_counts.append((materialized := original_materialize(df)).count())
        return materialized

    monkeypatch.setattr(linking, "materialize", spy_materialize)
    monkeypatch.setattr(linking, "BLOCK_SETS", 100)
    template = [generate_text(rng, 19) for _ in range(15)]
    texts = [
        " ".join(f"{part} {rng.choice('wxyz')}" for part in template)
        for _ in range(500)
    ]
    roots = find_connected_components(
        range(500), [pair[:2] for pair in brute_force_similar_pairs(texts, 3, 0.9)]
    )

    actual = jaccard.similarity_components(documents(spark, enumerate(texts)), 3, 0.9)
    assert_same_rows(actual.select("doc_id", "component_id"), roots.items())
    assert 1 < len(set(roots.values())) < 450 and max(row_counts) < 10 * 500


def test_adaptive_prefix_extends_over_rare_shingles_only(spark):
    common_shingles = list(range(1000, 1017))
    rows = [(n, list(range(20))) for n in (0, 1)] + [
        (n, [50, 51, 52, *common_shingles]) for n in (2, 3)
    ]
    rows += [(n, common_shingles) for n in range(4, 300)]
    sets = create_local_df(spark, rows, "id bigint, shingles array<bigint>")

    # The first set's candidate costs are 48.3, 48 and 49 for 3, 4 and 5 required matches.
    prefixes = build_adaptive_prefixes(sets, Fraction(9, 10)).where("id IN (0, 2)")
    assert_same_rows(
        prefixes.selectExpr("id", "matches", "size(prefix)"), [(0, 4, 6), (2, 1, 3)]
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(4)
    first, second, third = (generate_text(rng, 100) for _ in range(3))
    expected = [(1, first), (None, second), (5, third), (6, ""), (7, ""), (8, None)]
    duplicates = [
        (1, first),
        (None, first),
        (2, replace_random_words(rng, first, 1)),
        (None, second),
        (5, first),
    ]

    deduplicated = jaccard.drop_near_duplicates(documents(spark, duplicates + expected))
    assert_same_rows(deduplicated, documents(spark, expected))


def test_empty_input_returns_no_components(spark):
    assert jaccard.similarity_components(documents(spark, [])).isEmpty()
