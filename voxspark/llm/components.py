"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxspark.llm.frames import cut


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or not larger) neighbours to the smallest node around it."""
    both = links.select("a", "b")
    if larger:
        both = both.union(links.select("b", "a"))
    root = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    if larger:
        moved = both.join(root, "a").where("b > a").select(F.col("m").alias("a"), "b")
    else:
        moved = both.join(root, "a").select(F.col("m").alias("a"), "b").union(root.select(F.col("m"), "a"))
    return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """node, component for every node of links (a, b); component is the smallest node reachable.

    Alternates large-star and small-star steps, so the number of rounds grows with the logarithm of
    the longest chain. All state stays in distributed tables; a round's table is written once.
    """
    now = cut(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        mark = tuple(now.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first())
        if mark == seen or not mark[0]:
            break
        seen = mark
        now = cut(_stars(_stars(now, True), False))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
