"""Validation and deduplication of embeddings for vector search."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id, embedding`` for rows with no null or non-finite values.

    Deduplicates by ``vec_id``, keeping the lexicographically greatest valid vector.
    """
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    return (
        df.where(F.isnotnull("vec_id") & is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )
