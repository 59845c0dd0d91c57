"""Connected components of a graph of links, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.storage import stored


def _to_least(edges: DataFrame) -> DataFrame:
    """Each row (u, v) with ``m``, the least of u and all its neighbours."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for nodes of ``edges`` (a, b).

    Nodes that are smallest themselves have no row. Every round first links
    the larger neighbours of each node, then the smaller ones, to the least of
    them, until nothing changes; the rounds grow with the logarithm of the
    longest path. Each ends in a written table.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smaller = _to_least(larger)
        edges = stored(smaller.select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionByName(smaller.select("u", F.col("m").alias("v"))).where("u <> v").distinct(), "links")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
