"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and a path of n edges converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.operators.joins import HotKeys, join_lookup
from gradelake.scratch import IterationStore


def component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node of its connected component.

    ``input_edges`` has two columns, the endpoints of an undirected edge. Roots themselves and
    isolated nodes are omitted.
    """
    endpoint_cols = input_edges.columns
    store = IterationStore()
    oriented_edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = store.save(oriented_edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = store.save(_small_star(_large_star(edges), HotKeys(edges, ["high"])))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges, "low")
    joined_df = join_lookup(edges, min_neighbours, ["low"], "left", spread_by=["high"])
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges, "high")
    joined_df = join_lookup(edges, min_neighbours, ["high"], spread_by=["low"], hot=hot)
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
