"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrank.llm.store import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select("x.*")


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours, and the node itself, to the smallest of them all."""
    around = _both_ways(links) if larger else links
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = around.join(smallest, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
    return moved.where("a > b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of node ids; direction, repeats and self-links don't matter.
    Returns ``node`` and ``root`` for every node that isn't its own root. Each round is a
    few joins on node ids whose result is stored; the number of rounds grows with the
    logarithm of the longest chain. An empty input gives an empty result.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = stored(_contract(_contract(links, larger=True), larger=False), "links")
