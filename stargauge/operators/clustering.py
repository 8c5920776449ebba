"""Spherical k-means whose result does not depend on how the points are partitioned."""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.numeric import sum_columns, round_for_comparison
from stargauge.operators.ordering import Order

NUM_INIT_CANDIDATES = 200
MAX_ITERATIONS = 20

logger = logging.getLogger(__name__)


def cluster_by_cosine_similarity(points: DataFrame, order_by: Order, k: int) -> Column:
    """Return the cluster id, from 1 to ``k``, of each unit vector in ``direction``.

    ``points`` must be materialized. Centroids are initialized by farthest-first traversal of the
    first few points in ``order_by`` order. Each iteration updates them to the mean direction of
    their assigned points. If they have not converged after ``MAX_ITERATIONS``, a warning is logged
    and the last centroids are used.
    """
    candidate_rows = (
        points.orderBy(*order_by).select("direction").take(NUM_INIT_CANDIDATES)
    )
    if not candidate_rows:
        return F.lit(1)
    candidates = np.array([row.direction for row in candidate_rows])
    centroids = candidates[:1].copy()
    while len(centroids) < k:
        max_similarity = (candidates @ centroids.T).max(axis=1)
        centroids = np.vstack([centroids, candidates[max_similarity.round(9).argmin()]])

    sum_expr = F.array(
        *(F.sum(F.col("direction")[dim]) for dim in range(centroids.shape[1]))
    )
    for _ in range(MAX_ITERATIONS):
        previous_centroids = centroids.copy()
        for cluster_id, vector_sum in (
            points.groupBy(_find_nearest_centroid(centroids)).agg(sum_expr).collect()
        ):
            centroids[cluster_id - 1] = np.divide(
                vector_sum, np.linalg.norm(vector_sum) or 1
            )
        if np.allclose(centroids, previous_centroids):
            break
    else:
        logger.warning("The groups were still moving after %d steps.", MAX_ITERATIONS)
    return _find_nearest_centroid(centroids)


def _find_nearest_centroid(centroids: np.ndarray) -> Column:
    def cosine_similarity(centroid: Column) -> Column:
        terms = (
            centroid[dim] * F.col("direction")[dim] for dim in range(centroids.shape[1])
        )
        return round_for_comparison(sum_columns(terms))

    similarities = F.transform(F.lit(centroids.tolist()), cosine_similarity)
    return F.array_position(similarities, F.array_max(similarities)).cast("int")
