"""Distributed connected components using alternating large-star and small-star contractions.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never increases the
edge count and converges in few iterations, even on long chains. A node's neighbours are only ever aggregated to their
minimum, so high-degree nodes are not a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.llm.documents import materialise
from haulcast.operators.joins import join_dimension


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component. Edges must have ``high > low``."""
    edges = materialise(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)).distinct())
    return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return (
        join_dimension(edges, min_neighbours, ["low"])
        .select("high", F.coalesce("smallest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    return join_dimension(edges, min_neighbours, ["high"]).selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter("is_high = 1 AND degree > 1").count() == 0
