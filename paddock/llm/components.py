"""Connected components of an undirected graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .common import staged


def components(links: DataFrame) -> DataFrame:
    """Columns node, component: the smallest node that links (a, b) reach.

    Alternates two steps until nothing changes: link every node's larger
    neighbours to its smallest neighbour, then its smaller ones.  The number of
    links never grows, and rounds grow with the logarithm of the graph.  Minima
    are aggregated before they are joined back, so that a node with very many
    neighbours is no single group.
    """
    edges = staged(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        outward = (both.where("b > a").join(least, "a")
                   .select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = staged(outward.where("a <> b").distinct(), "links")
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        inward = edges.join(least, "a").select(
            F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
        edges = staged(inward.union(least.select("a", F.col("least").alias("b")))
                       .where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
