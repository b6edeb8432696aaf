"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelflow.llm.tables import written


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, written out: the join that follows then
    shuffles the links themselves, and Spark splits a node that very many of them share."""
    return written(edges.groupBy("a").agg(F.min("b").alias("low")), "lowest-neighbours")


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` holds pairs (a, b) in any direction; returns (node, root) for every linked node but the roots.

    The root is the smallest node of the component.  Each pass hooks larger
    neighbours to a node's smallest neighbour, then smaller ones, which halves
    the depth at least; the links of the last pass form one star per component.
    Nothing but a count and a checksum reaches the driver.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = written(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        low = _lowest(large)
        small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
