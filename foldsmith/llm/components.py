"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from foldsmith.llm.frames import join_group_aggregates
from foldsmith.session import checkpoint_frame


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node id in its ``component``, omitting those root nodes.

    ``input_edges`` has two columns of node ids. The edge count never grows, the iteration count is
    logarithmic in the longest path, and a node's neighbours are aggregated rather than collected.
    """
    src, dst = input_edges.columns
    edges = input_edges.where(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("component")
    )
    while True:
        edges = checkpoint_frame(_small_star_step(_large_star_step(edges)))
        if _is_star_forest(edges):
            return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("lowest"))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "component")
    joined_df = join_group_aggregates(edges, min_neighbours, "component", "left")
    return joined_df.select("node", coalesce("lowest", "component").alias("component"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    node_if_min_edge = when(col("component") == col("lowest"), col("node"))
    return (
        join_group_aggregates(edges, _min_neighbours(edges), "node")
        .select(
            coalesce(node_if_min_edge, "component").alias("node"),
            col("lowest").alias("component"),
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (node, points)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("any(points) AND count(*) > 1 AS unsettled")
    )
    return not nodes.where("unsettled").count()
