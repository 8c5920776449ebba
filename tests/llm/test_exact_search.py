import math

import numpy as np
import pytest

from stargauge.llm.exact_search import exact_top_k
from stargauge.llm.kernels.score_lists import ScoreLists, Vectors
from tests.comparison import assert_same_rows
from tests.llm.made_up import embeddings


def brute_force_top_k(
    rows: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    quantized = {
        i: [math.floor(64 * float(np.float32(x))) for x in vec]
        for i, vec in rows.items()
    }
    expected = []
    for query_id in query_ids:
        scores = {
            i: sum(x * y for x, y in zip(quantized[query_id], vec))
            for i, vec in quantized.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)
        ]
    return expected


def search(spark, rows: dict[int, list], query_ids: list[int], **options):
    vectors = embeddings(spark, rows.items())
    return exact_top_k(
        vectors.where(vectors.vec_id.isin(query_ids)), vectors, **options
    )


@pytest.mark.parametrize("n_lists", [2, 5])
def test_top_k_matches_brute_force_across_blocks_with_ties(spark, n_lists):
    rng = np.random.default_rng(1)
    matrix = np.vstack([rng.normal(0, 0.2, (1200, 13)), rng.normal(0, 0.01, (400, 13))])
    matrix = rng.permutation(np.vstack([matrix, np.tile(matrix[0], (800, 1))]))
    rows = dict(enumerate(matrix.tolist(), -100))
    query_ids = list(range(-100, 2300, 40))

    actual = search(spark, rows, query_ids, n_lists=n_lists, block_bytes=20_000)
    assert_same_rows(actual, brute_force_top_k(rows, query_ids, 20))


def test_threshold_finds_best_match_missing_from_per_list_top_k():
    single_dim_leaders = [[100 - n, -100] for n in range(5)] + [
        [-100, 100 - n] for n in range(5)
    ]
    shard = Vectors(
        np.arange(13), np.array([*single_dim_leaders, [60, 40], [49, 49], [50, 10]])
    )
    score_lists = ScoreLists(Vectors(np.array([99]), np.array([[1, 1]])), shard, 2)
    assert 10 not in score_lists.heads(5).columns

    entries = score_lists.collect(np.array([100]))
    assert (
        list(entries.columns) == list(range(11))
        and not entries.reported.all(axis=1).any()
    )
    assert score_lists.resolve(entries)[10] == 100


def test_tight_cutoff_prunes_most_candidates_without_losing_top_k():
    matrix = np.random.default_rng(2).normal(0, 8, (4100, 64)).astype(np.int64)
    queries = Vectors(-np.arange(1, 101), matrix[:100])
    shard = Vectors(np.arange(4000), matrix[100:])
    scores = queries.matrix @ shard.matrix.T
    cutoffs = np.sort(scores)[:, -5]

    entries = (score_lists := ScoreLists(queries, shard, 2)).collect(cutoffs)
    resolved = score_lists.resolve(entries)
    assert np.array_equal(resolved, scores[entries.rows, entries.columns])
    assert np.sum(resolved >= cutoffs[entries.rows]) == np.sum(
        scores >= cutoffs[:, None]
    )
    assert len(resolved) < 0.05 * scores.size


@pytest.mark.parametrize("size", [300.0, 3e6])
def test_scores_are_exact_beyond_float_precision(spark, size):
    matrix = np.random.default_rng(3).normal(size=(60, 4)) * [size, 0.1, 0.1, 0.1]
    matrix[:, 0] = np.sign(matrix[:, 0]) * size
    rows = dict(enumerate(matrix.tolist()))
    assert_same_rows(
        search(spark, rows, [0, 1], k=7), brute_force_top_k(rows, [0, 1], 7)
    )


def test_raises_when_scores_overflow_int64():
    large_vectors = Vectors(np.arange(2), np.full((2, 3), 2**40))
    with pytest.raises(OverflowError, match="smaller scale"):
        ScoreLists(large_vectors, large_vectors, 2)


def test_ignores_invalid_vectors_but_keeps_zero_empty_and_short_vectors(spark):
    valid = {
        0: [1.0, -0.01],
        1: [-2.0, 1.0],
        2: [0.0, 0.0],
        3: [],
        4: [0.5],
        5: [1.0, 1.0, 9.0],
    }
    invalid = [None, [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    rows = [*valid.items(), *valid.items(), (None, [9.0, 9.0]), *enumerate(invalid, 10)]

    actual = exact_top_k(embeddings(spark, rows), embeddings(spark, rows))
    assert_same_rows(actual, brute_force_top_k(valid, list(valid), 20))


def test_empty_or_single_vector_input_returns_no_rows(spark):
    single_df = embeddings(spark, [(0, [1.0])])
    empty_df = embeddings(spark, [])
    for queries, vectors in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert exact_top_k(queries, vectors).isEmpty()
