"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.llm.storage import stored


def smallest_neighbours(edges: DataFrame) -> DataFrame:
    return stored(edges.groupBy("a").agg(F.min("b").alias("low")), "neighbours")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node it is connected to.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours.  This takes a number of rounds that grows with
    the logarithm of the graph's size, and never gathers a node's neighbours in one place.
    Returns ``node`` and ``component``.  Edges of a node to itself and with nulls are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(smallest_neighbours(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        edges = stored(larger.distinct(), "edges")
        lows = smallest_neighbours(edges)
        smaller = edges.join(lows, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.union(lows.select("a", F.col("low").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
