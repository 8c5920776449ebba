import math

import numpy as np
import pyarrow as pa

from stargauge.llm import chi_square, neighbours
from stargauge.llm.kernels import projected_search
from stargauge.llm.kernels.hits import TopKHits
from stargauge.llm.kernels.projected_search import (
    ProjectedSearch,
    Shard,
    as_matrix,
    index_shard,
)
from stargauge.llm.neighbours import nearest_neighbours
from tests.comparison import assert_same_rows
from tests.llm.made_up import embeddings


def generate_clustered_vectors(n_clusters: int, noise_std: float) -> np.ndarray:
    """Generate unit vectors in clusters of 50."""
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(n_clusters, 32)).repeat(50, axis=0)
    vectors += rng.normal(0, noise_std, vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def search_one_shard(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[TopKHits, int]:
    """Search one shard and return the top-k hits and the number of inner products computed."""
    search = ProjectedSearch(k, 12, chi_square.quantile(0.95, 12), 0)
    points, query_points = (
        search.project(pa.array(matrix.tolist())) for matrix in (vectors, queries)
    )
    rows = index_shard(
        pa.table({"ids": [[i] for i in range(len(vectors))], "point": points})
    )
    ids = np.ravel(rows["ids"].to_pylist())
    shard = Shard(ids, vectors[ids], as_matrix(rows["point"]), rows["leaf"].to_numpy())
    hits = TopKHits(k, np.full(len(queries), -np.inf))
    shard.search(queries, as_matrix(query_points), hits, search.limit)
    return hits, shard.n_products


def test_recall_against_brute_force_across_shards_and_blocks(spark):
    rng = np.random.default_rng(7)
    matrix = rng.normal(size=(3000, 32)) * rng.uniform(0.7, 1.3, size=(3000, 1))
    matrix = matrix.astype(np.float32).astype(np.float64)
    vectors = embeddings(spark, enumerate(matrix.tolist()))

    queries = vectors.where("vec_id % 20 = 0")
    actual = nearest_neighbours(
        queries, vectors, shard_rows=1000, block_rows=60
    ).toPandas()
    recalls = []
    for query_id, hits in actual.sort_values("rank").groupby("query_id"):
        scores = matrix @ matrix[query_id]
        scores[query_id] = -np.inf
        assert (
            list(hits["rank"]) == list(range(1, 21))
            and hits.score.is_monotonic_decreasing
        )
        assert np.allclose(hits.score, scores[hits.vec_id], rtol=1e-12)
        recalls.append(np.isin(np.argsort(-scores)[:20], hits.vec_id).mean())
    assert len(recalls) == 150 and np.mean(recalls) >= 0.95


def test_early_stopping_prunes_most_clustered_vectors(monkeypatch):
    monkeypatch.setattr(projected_search, "LEAF_SIZE", 32)
    queries = (vectors := generate_clustered_vectors(100, 0.2))[::50]

    hits, n_products = search_one_shard(queries, vectors, 10)
    pairs = set(zip(hits.rows, hits.members, strict=True))
    nearest = np.argsort(-queries @ vectors.T)[:, :10]
    assert (
        np.mean(
            [(row, vec_id) in pairs for (row, _), vec_id in np.ndenumerate(nearest)]
        )
        > 0.95
    )
    assert n_products < 0.1 * len(queries) * len(vectors)


def test_each_inner_product_is_computed_once_when_nothing_is_pruned():
    vectors = np.random.default_rng(10).normal(size=(2000, 64))
    hits, n_products = search_one_shard(vectors[:30], vectors, len(vectors))
    assert n_products == len(hits.rows) == 30 * len(vectors)


def test_queries_probe_few_cells_as_clustered_data_grows(spark, monkeypatch):
    original_visit = neighbours._Index.visit
    probe_counts = []

    def counting_visit(index, queries, block_rows):
        probe_counts[-1] += queries.selectExpr("explode(cells)").count()
        return original_visit(index, queries, block_rows)

    monkeypatch.setattr(neighbours._Index, "visit", counting_visit)
    for matrix in (
        generate_clustered_vectors(40, 0.03),
        generate_clustered_vectors(160, 0.03),
    ):
        probe_counts.append(0)
        vectors = embeddings(spark, enumerate(matrix.tolist()))
        actual_df = nearest_neighbours(
            vectors.where("vec_id % 20 = 0"), vectors, shard_rows=250
        )
        pairs = set(actual_df.select("query_id", "vec_id").collect())
        nearest = np.argsort(-matrix[::20] @ matrix.T)[:, 1:21]
        assert (
            np.mean(
                [
                    (20 * row, vec_id) in pairs
                    for (row, _), vec_id in np.ndenumerate(nearest)
                ]
            )
            > 0.95
        )
    # Searching every cell for every query would take 800 and 12,800 probes, respectively.
    assert probe_counts[0] < 200 and probe_counts[1] < 6 * probe_counts[0]


def test_oversized_cell_and_skewed_queries_are_split_without_losing_hits(shuffling):
    matrix = generate_clustered_vectors(20, 0.03).astype(np.float32).astype(np.float64)
    query_matrix = matrix[[*range(0, 1000, 50), *[7] * 200]]
    queries = embeddings(shuffling, enumerate(query_matrix.tolist(), 5000))
    vectors = embeddings(shuffling, enumerate(matrix.tolist()))

    size_options = {"shard_rows": 30, "block_rows": 10, "sample_rows": 128}
    actual_df = nearest_neighbours(
        queries, vectors, k=3, confidence=0.999999, **size_options
    )
    nearest = np.ndenumerate(np.argsort(-query_matrix @ matrix.T)[:, :3])
    assert_same_rows(
        actual_df.drop("score"),
        [(5000 + row, i + 1, vec_id) for (row, i), vec_id in nearest],
    )


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (2, [3.0, 5.0]),
        (3, [1.0] * 3),
    ]
    vectors = embeddings(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )

    actual_df = nearest_neighbours(vectors.where("vec_id NOT IN (1, 2)"), vectors)
    assert_same_rows(actual_df, [(0, 1, 2, 3.0), (0, 2, 1, -2.0)])


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    vector = np.random.default_rng(9).normal(size=64).tolist()
    vectors = embeddings(spark, [(vec_id, vector) for vec_id in range(700)])

    actual_df = nearest_neighbours(
        vectors.where("vec_id = 1"), vectors, k=3, shard_rows=300
    )
    assert_same_rows(actual_df.drop("score"), [(1, 1, 0), (1, 2, 2), (1, 3, 3)])


def test_empty_vector_table_returns_no_rows(spark):
    assert nearest_neighbours(
        embeddings(spark, [(0, [1.0])]), embeddings(spark, [])
    ).isEmpty()
