"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (longs ``a``, ``b``) the smallest node reachable from it.

    Returns ``node`` and ``component``.  Edges are rewired to ever smaller neighbours, first from each
    node's larger neighbours and then from its smaller ones, until every node points at its component's
    smallest node; the number of rounds grows with the logarithm of the graph.  No neighbourhood is
    gathered: each step is a minimum per node and a join, which splits hubs.  Self-loops are allowed.
    """
    nodes = F.explode(F.array("a", "b")).alias("node")
    lone = edges.filter("a = b").select(F.col("a").alias("node"))
    current = stored(_directed(edges.filter("a <> b")), "components")
    state = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        centres = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(centres, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _directed(large)
        centres = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(centres, "a")
        current = stored(
            _directed(
                small.select("a", F.col("m").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
            ),
            "components",
        )
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    found = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    alone = lone.join(current.select(nodes), "node", "left_anti").select("node", F.col("node").alias("component"))
    return found.unionByName(roots.distinct()).unionByName(alone.distinct())


def _directed(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
