"""Distributed connected components for graphs that scale with the input data.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
It converges in about log n iterations, and the number of edges never grows. Each iteration is checkpointed to the
shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_explain.functions.columns import col, stack
from spark_explain.plans.layout import cut_lineage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    endpoints = [col(name) for name in edge_list.columns]
    edges = edge_list.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    ).filter("node != root")
    while True:
        edges = cut_lineage(edges.distinct())
        min_neighbours = cut_lineage(_min_neighbours(edges))
        if min_neighbours.filter("degree > 1").count() == 0:
            return edges
        edges = _small_star(_large_star(edges, min_neighbours))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour (``lowest``) and ``degree`` of each node that has a smaller neighbour."""
    adjacency = edges.select(
        stack([("node", "root"), ("root", "node")], ["node", "neighbour"])
    )
    node_stats = adjacency.groupBy("node").agg(
        F.min("neighbour").alias("lowest"), F.count("*").alias("degree")
    )
    return node_stats.filter("lowest < node")


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood.

    Both join inputs are materialised, so Spark can split the skewed partitions of high-degree nodes.
    """
    joined = edges.join(
        min_neighbours.select(col("node").alias("root"), "lowest"), "root", "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), "node"
    )
    return joined.selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
