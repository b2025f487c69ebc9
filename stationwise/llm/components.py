"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.llm.common import checkpointed


def _to_smallest(links: DataFrame, smallest: DataFrame) -> DataFrame:
    return links.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``; nodes share a root if a path joins them.

    Each round hangs every node's larger neighbours, then its smaller ones, under its smallest
    neighbour. Both steps keep the components as they are, and long chains shrink to stars in
    a number of rounds that grows with the logarithm of their length. Nothing gathers a node's
    neighbours in one place: a round is two aggregates and two joins. The root is the smallest
    node of its component.
    """
    links = checkpointed(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = _to_smallest(both.where("b > a"), low).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = _to_smallest(large, low).where("a <> b").unionAll(low.select("a", F.col("low").alias("b")))
        links = checkpointed(small.distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionAll(stars.select(F.col("root").alias("node"), "root").distinct())
