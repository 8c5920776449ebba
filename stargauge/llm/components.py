"""Connected components, computed by relinking edges until every component is a star graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.operators.joins import Lookup
from stargauge.sources.scratch import materialize_with_metrics, release

_BYTES_PER_EDGE = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node. The root is the component's smallest node.

    ``edges`` has two columns of ids or digests. Self-loops, duplicates and edges with a null
    endpoint are ignored. In each iteration, every node takes its smallest neighbour as its parent.
    The parent edge is relinked to the grandparent (pointer jumping), and every other edge to the
    parents of its endpoints. The edge count never grows, path lengths halve in each iteration, and
    no task needs all edges of a node.
    """
    src, dst = (F.col(name) for name in edges.columns)
    distinct_edges = (
        edges.where(src != dst).select(*_order_endpoints(src, dst)).distinct()
    )
    edges, metrics = materialize_with_metrics(
        distinct_edges, n=F.count("*"), moved=F.count("*")
    )
    while metrics["moved"]:
        relinked, metrics = materialize_with_metrics(
            _relink_to_parents(edges.drop("moved"), metrics["n"]),
            n=F.count("*"),
            moved=F.count_if("moved"),
        )
        release(edges)
        edges = relinked
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _relink_to_parents(edges: DataFrame, n_edges: int) -> DataFrame:
    parents = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("parent")
    )
    joined = edges
    for endpoint in ("high", "low"):
        join_strategy = Lookup.choose(edges.select(endpoint), n_edges * _BYTES_PER_EDGE)
        joined = join_strategy.join(
            joined, parents.toDF(endpoint, f"{endpoint}_parent")
        )
    is_parent_edge = F.col("low") == F.col("high_parent")
    new_high = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
    moved = ~is_parent_edge | F.col("low_parent").isNotNull()
    return (
        joined.select(
            *_order_endpoints(new_high, F.coalesce("low_parent", "low")),
            moved.alias("moved"),
        )
        .where(F.col("high") != F.col("low"))
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def _order_endpoints(src: Column, dst: Column) -> tuple[Column, Column]:
    return F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
