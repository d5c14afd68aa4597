"""Connected components of an undirected graph, as rounds of joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketnest.llm.texts import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for each node that has an edge.

    ``edges`` has the comparable columns a and b. Each round links every node's larger
    neighbours, then its smaller ones, to the smallest node it knows, and saves the edges;
    after a number of rounds that grows with the logarithm of the graph, every node hangs
    directly below its component's smallest node. Only minima are gathered per node, so a
    node with very many edges needs no task of its own. Returns node and component.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    before = None
    while True:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = around.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = edges.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = stored(edges.select("e.*").where("a <> b").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
