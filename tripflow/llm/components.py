"""Connected components of a large graph, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links every a's neighbours b, and a itself, to the smallest of them all."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(least, "a").select("a", "b", "m")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b), except roots: the smallest reachable node.

    Each round links the larger neighbours of every node, then the smaller ones, to the
    smallest neighbour, until only stars remain; the number of rounds grows with the
    logarithm of the longest chain. A node's neighbours are only aggregated and joined,
    which Spark combines early and splits where one node has very many.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _to_smallest(large)
        links = stored(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(small.select("a", F.col("m").alias("b"))).where("a <> b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
