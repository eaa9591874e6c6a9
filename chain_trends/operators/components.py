"""Connected components of a large undirected graph, as DataFrame rounds.

The alternating large-star / small-star method (Kiveris et al., 2014,
"Connected Components in MapReduce and Beyond") turns every component into
a star around its least node in O(log^2 n) rounds.  Each round is a few
aggregations and joins keyed by node, with map-side partial minima, so a
hub node costs one partial row per task.  Every round is checkpointed to
the session's reliable checkpoint folder, which cuts the growing lineage
and lets a lost executor be replaced without replaying earlier rounds.

Nodes are ``(graph, node)`` pairs: components never cross graphs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chain_trends.session import shared_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("graph", F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select("graph", F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbor of ``u`` to the least node of ``u``'s closed neighborhood."""
    sym = _both_ways(edges)
    least = sym.groupBy("graph", "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        sym.where(F.col("v") > F.col("u"))
        .join(least, ["graph", "u"])
        .select("graph", F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link ``u`` and its smaller neighbors to the least of them."""
    lower = _both_ways(edges).where(F.col("v") < F.col("u"))
    least = lower.groupBy("graph", "u").agg(F.min("v").alias("m"))
    linked = lower.join(least, ["graph", "u"]).select("graph", F.col("v").alias("a"), F.col("m").alias("b"))
    own = least.select("graph", F.col("u").alias("a"), F.col("m").alias("b"))
    return linked.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def _normalized(edges: DataFrame) -> DataFrame:
    """Edges as ``a > b`` without repeats or self-loops, the shape both star steps keep."""
    return edges.select(
        "graph", F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``graph, node, component`` for every node of ``edges`` (``graph, a, b``); the component is its least node."""
    shared_root(edges.sparkSession)
    current = _normalized(edges).checkpoint()
    edges_before, settled = current.count(), False
    while not settled:
        step = _small_star(_large_star(current)).checkpoint()
        edges_now = step.count()
        # Edges are distinct, so equally many without a new one are the same edges.
        settled = edges_now == edges_before and step.join(current, ["graph", "a", "b"], "left_anti").isEmpty()
        current, edges_before = step, edges_now
    leaves = current.select("graph", F.col("a").alias("node"), F.col("b").alias("component"))
    centers = current.select("graph", F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return leaves.unionByName(centers).distinct()
