"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of ``links`` (columns ``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its smaller
    ones, to the smallest of them. Links shrink to stars in a number of turns that grows with the logarithm
    of the longest path. No node's links are gathered in one place. Each turn is checkpointed.
    """
    shared_dir(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    links = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("least").alias("b"))
        larger = larger.unionByName(least.where(F.col("least") < a).select("a", F.col("least").alias("b"))).where(a != b).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where(b != F.col("least")).select(b.alias("a"), F.col("least").alias("b"))
        links = smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(a.alias("node"), b.alias("root")).unionByName(links.select(b.alias("node"), b.alias("root")).distinct())
