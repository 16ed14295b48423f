"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.operators.skew import salted_join
from barlytics.workspace import materialize


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add the minimum of ``node`` and all its neighbours to each ``(node, other)`` edge."""
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("other")).alias("least")
    )
    return salted_join(edges, min_neighbours, ["node"], spread_by="other")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter("other > node")
    return larger_neighbours.selectExpr("other AS node", "least AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(edges)
        .select(source.alias("node"), F.col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("degree")
    )
    return degrees.filter("end = 0 AND degree > 1").isEmpty()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node to the minimum node of its component, as ``(node, root)``.

    ``edges`` must have two columns. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until each component is a star. The edge count never grows, and a path graph
    converges in a logarithmic number of steps.
    """
    src_col, dst_col = edges.columns
    edges = materialize(
        edges.select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("other"),
        )
        .filter("node != other")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("other", "root")
