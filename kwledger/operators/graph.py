"""Connected components of an undirected graph, as DataFrame rounds.

Alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), which converge in O(log^2 n)
rounds. Each step is a grouped min and a join keyed by node, so no node's
neighbour list is ever gathered into one task. Lineage is cut every round with
a reliable checkpoint in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwledger.session import work_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    linked = both.join(low, "u")
    out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        low.select("u", F.col("m").alias("v"))
    )
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node of its component.

    `nodes` has a column `node`; `edges` has columns `u` and `v` (self-loops are
    ignored). Returns columns node, cluster.
    """
    spark = nodes.sparkSession
    work_dir(spark)
    current = (
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every non-root node has one edge, to its root.
    roots = current.groupBy("u").agg(F.min("v").alias("root"))
    return nodes.select("node").distinct().join(roots, F.col("node") == F.col("u"), "left").select(
        "node", F.least(F.coalesce("root", "node"), F.col("node")).alias("cluster")
    )
