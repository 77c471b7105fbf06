"""Connected components of an undirected graph with the large-star / small-star method.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014): alternate
two local rewrites of the edge set until it stops changing; the result is a set of
stars whose centre is the smallest node of each component. Each round is a few
joins with grouped minimums. Those are stored before they are joined: against a plain
table, adaptive execution can split the edges of a hub over several tasks. The number
of rounds grows with the logarithm of the graph size, not its diameter. Every round's edge set is materialized on shared storage to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("x"), F.col("b").alias("y")).unionByName(
        edges.select(F.col("b").alias("x"), F.col("a").alias("y")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    mins = cut_lineage(both.groupBy("x").agg(F.min("y").alias("_my")), "minimums")
    centre = F.least(F.col("x"), F.col("_my"))
    return (both.where(F.col("y") > F.col("x")).join(mins, "x")
            .select(F.col("y").alias("a"), centre.alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = _both_ways(edges).where(F.col("y") < F.col("x"))
    mins = cut_lineage(down.groupBy("x").agg(F.min("y").alias("_my")), "minimums")
    moved = (down.join(mins, "x").where(F.col("y") != F.col("_my"))
             .select(F.col("y").alias("a"), F.col("_my").alias("b")))
    return moved.unionByName(mins.select(F.col("x").alias("a"), F.col("_my").alias("b"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: ``component`` is the smallest node of the node's component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``a`` and ``b`` of the same
    orderable type (structs compare field by field). Self-loops are ignored.
    """
    current = cut_lineage(edges.where(F.col("a") != F.col("b"))
                          .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct(), "components")
    size = current.count()
    while True:
        nxt = cut_lineage(_small_star(_large_star(current)), "components")
        # converged when the new edge set has the old size and every new edge is old
        check = (nxt.join(current.withColumn("_old", F.lit(1)), ["a", "b"], "left")
                 .agg(F.count(F.lit(1)).alias("n"), F.count("_old").alias("kept")).first())
        if check["n"] == size and check["kept"] == size:
            break
        current, size = nxt, check["n"]
    # In the final stars every non-centre node has exactly one edge, to its centre.
    centre = _both_ways(current).groupBy("x").agg(F.min("y").alias("_c"))
    return (nodes.select("node").distinct().join(centre, nodes["node"] == centre["x"], "left")
            .select("node", F.least(F.col("node"), F.coalesce(F.col("_c"), F.col("node")))
                    .alias("component")))
