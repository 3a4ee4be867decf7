"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from paceline.llm.storage import materialize_summary


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the minimum node in its component.

    ``edges`` has columns ``node`` and ``root``, with ``root < node``. Each step uses only min
    aggregations and joins, which Spark pre-aggregates and splits, so no single task needs all the
    edges of a large component.
    """
    edges = materialize_summary(edges.select("node", "root").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize_summary(
            _small_star_step(_large_star_step(edges)).distinct(), "edges"
        )
    return edges


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = edges.join(
        materialize_summary(min_neighbours, "least-neighbours"), "root", "left"
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = edges.join(materialize_summary(min_neighbours, "least-neighbours"), "node")
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.where("has_root AND n > 1").count() == 0
