"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with over any number of steps.

    ``links`` has ``a`` and ``b``.  Each pass ties every node's neighbours to its least
    neighbour, first the larger ones, then the smaller ones, which at least halves long
    chains; it ends when a pass changes nothing.  Links stay a table throughout.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        # Larger neighbours, and the node itself, point to the least of all.
        larger = (
            both.join(_least_neighbour(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        )
        # Each node now points down; its smaller neighbours join the least of them.
        least = _least_neighbour(larger)
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = smaller.union(least.select("a", "least")).distinct().checkpoint()
