"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollstar.llm.storage import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("a").alias("other"))
    )).alias("e")).select("e.*")


def _step(edges: DataFrame, keep) -> DataFrame:
    """Links neighbours of each node to the smallest node of its neighbourhood; ``keep`` selects them."""
    least = edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    linked = edges.join(least, "node")
    return linked.where(keep).select(F.col("other").alias("b"), F.col("least").alias("a")).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), ids of one ordered type.

    The component is its smallest node. Null ends are dropped; repeated edges and loops
    change nothing, but a node that only has a loop isn't listed. The number of steps
    grows with the logarithm of the longest path.
    """
    edges = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    edges = stored(edges, "edges")
    before = None
    while True:
        # Large star: larger neighbours go to the smallest neighbour. Small star: smaller ones and the node itself do.
        large = _step(_both_ways(edges), F.col("other") > F.col("node"))
        large = large.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node").select(F.col("least").alias("a"), F.explode(F.array("other", "node")).alias("b")).where("a <> b").distinct()
        edges = stored(small, "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(edges.select("a", "a").distinct())
        before = state
