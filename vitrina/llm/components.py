"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root (the smallest node it reaches) of every node in ``edges`` (a, b: long).

    Alternates two steps until nothing changes: each node hangs its larger neighbours
    on its smallest neighbour, then each node hangs itself and its smaller neighbours
    on the smallest of those.  Minima are aggregated before the shuffle, and only
    three sums reach the driver per step.
    """
    links = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a != b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.filter("a != b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        links = saved(larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .filter("a != b").union(lowest).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007),
                        F.sum(F.xxhash64("b", "a") % 998_244_353)).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = now
