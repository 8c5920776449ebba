"""Compute the top principal components of a sparse user-by-item matrix X.

Uses subspace iteration (Halko, Martinsson and Tropp, 2011): a block of item vectors is multiplied
by X'X until its explained variance converges. Matrix entries are not reshuffled between iterations.
All vectors stay distributed; only square matrices of the block size are collected to the driver.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.hashing import uniform
from stargauge.operators import kernels
from stargauge.operators.blocks import in_blocks
from stargauge.operators.joins import lookup
from stargauge.session import create_local_df
from stargauge.sources.scratch import materialize, materialize_with_metrics, release

NUM_COMPONENTS = 10
# Extra vectors in the block, which greatly speed up convergence of the top components.
NUM_OVERSAMPLES = 14
# Stop when the relative change in explained variance times the iteration count falls below this.
CONVERGENCE_TOLERANCE = 0.005
# Directions whose squared norm is below this fraction of the largest are treated as rounding error.
ZERO_TOLERANCE = 1e-13
COMPONENT_SCHEMA = (
    "component int, item_id bigint, loading double, variance_share double"
)


def compute_principal_components(
    entries: DataFrame, k: int = NUM_COMPONENTS
) -> DataFrame:
    """Return each item's ``loading`` on up to ``k`` components, with their ``variance_share``.

    ``entries`` is a materialized table with one value ``e`` per user and item. Each matrix column
    is mean-centred over its observed entries; missing entries stay zero. Signs are normalized so
    that each component's largest-magnitude loading is positive.
    """
    item_stats, metrics = materialize_with_metrics(
        entries.groupBy("item_id").agg(
            F.avg("e").alias("centre"), (F.var_pop("e") * F.count("*")).alias("squares")
        ),
        squares=F.sum("squares"),
    )
    if (metrics["squares"] or 0) < ZERO_TOLERANCE:
        return create_local_df(entries.sparkSession, [], COMPONENT_SCHEMA)
    centred = lookup(entries, item_stats.drop("squares"), "item_id").select(
        "user_id", "item_id", (F.col("e") - F.col("centre")).alias("e")
    )
    block_size = k + NUM_OVERSAMPLES
    basis = _initialize_vectors(item_stats, metrics["squares"], block_size)
    variance = 0.0
    product = basis
    with in_blocks(centred, origin=entries) as matrix:
        for iteration in count(1):
            product, prev_product = materialize(matrix.through_users(basis)), product
            release(prev_product)
            singular_values, transform = _compute_orthonormal_transform(
                _compute_gram_matrix(product, block_size)
            )
            basis, block_size = _multiply_by_matrix(product, transform), len(
                singular_values
            )
            prev_variance, variance = variance, singular_values[:k].sum()
            if (
                abs(variance - prev_variance) * iteration
                < CONVERGENCE_TOLERANCE * variance
            ):
                break

        basis = materialize(basis)
        release(product)
        _, correction = _compute_orthonormal_transform(
            _compute_gram_matrix(basis, block_size)
        )
        covariance = _compute_gram_matrix(matrix.to_users(basis), block_size)
    eigenvalues, eigenvectors = np.linalg.eigh(correction.T @ covariance @ correction)
    top_indices = np.argsort(-eigenvalues)[:k]
    variance_shares = (eigenvalues[top_indices] / metrics["squares"]).tolist()
    return _to_loadings(
        _multiply_by_matrix(basis, correction @ eigenvectors[:, top_indices]),
        variance_shares,
    )


def _initialize_vectors(
    item_stats: DataFrame, total_squares: float, block_size: int
) -> DataFrame:
    """Seed the block with the highest-variance columns, plus noise so no direction is missed."""
    top_item_ids = [
        row.item_id
        for row in item_stats.orderBy(F.desc("squares"), "item_id").take(block_size)
    ]

    def initialize_entry(index: Column) -> Column:
        is_seed_item = F.get(F.lit(top_item_ids), index).eqNullSafe(F.col("item_id"))
        noise = (uniform("item_id", index) - 0.5) * F.sqrt(
            F.col("squares") / total_squares
        )
        return is_seed_item.cast("double") + noise

    indices = F.sequence(F.lit(0), F.lit(block_size - 1))
    return item_stats.select(
        "item_id", F.transform(indices, initialize_entry).alias("vector")
    )


def _compute_gram_matrix(vectors: DataFrame, block_size: int) -> np.ndarray:
    partial_grams = vectors.select("vector").mapInArrow(
        kernels.partial_gram, "row bigint, vector array<double>"
    )
    sum_exprs = ", ".join(f"sum(vector[{index}])" for index in range(block_size))
    rows = (
        partial_grams.groupBy("row")
        .agg(F.expr(f"array({sum_exprs})").alias("vector"))
        .collect()
    )
    return np.array([row.vector for row in sorted(rows)])


def _compute_orthonormal_transform(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's singular values, descending, and the matrix that orthonormalizes it."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    nonzero_indices = np.flatnonzero(eigenvalues > ZERO_TOLERANCE * eigenvalues[-1])[
        ::-1
    ]
    singular_values = np.sqrt(eigenvalues[nonzero_indices])
    return singular_values, eigenvectors[:, nonzero_indices] / singular_values


def _multiply_by_matrix(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<double>")
    def multiply(column: pa.Array) -> pa.Array:
        return kernels.as_vectors(kernels.as_matrix(column) @ matrix)

    return vectors.withColumn("vector", multiply("vector"))


def _to_loadings(vectors: DataFrame, variance_shares: list[float]) -> DataFrame:
    entries = [F.col("vector")[index] for index in range(len(variance_shares))]
    signs = (
        F.when(F.max(entry) >= -F.min(entry), 1.0).otherwise(-1.0) for entry in entries
    )
    materialized, metrics = materialize_with_metrics(
        vectors, **{str(i): expr for i, expr in enumerate(signs)}
    )
    index = F.col("slot")
    sign = F.lit([metrics[str(i)] for i in range(len(variance_shares))])[index]
    return materialized.select(
        "item_id", F.posexplode("vector").alias("slot", "entry")
    ).select(
        (index + 1).alias("component"),
        "item_id",
        (sign * F.col("entry")).alias("loading"),
        F.lit(variance_shares)[index].alias("variance_share"),
    )
