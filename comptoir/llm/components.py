"""Connected components of a link table, by joins that shrink every tree of links to a star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.work import cut


def _towards_smallest(pairs: DataFrame, only_smaller: bool) -> DataFrame:
    """Each node hands its neighbours (all the larger ones, or itself and the smaller ones) to the smallest of them."""
    if only_smaller:
        sided = pairs
    else:
        sided = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = sided.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
    met = sided.join(least, "high")
    if only_smaller:
        moved = met.select(F.col("low").alias("high"), F.col("least").alias("low")).where("high > low")
        return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()
    return met.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """(id, component): for every id in ``links`` (columns a, b) the smallest id that its links lead to.

    Two alternating steps move links towards the smallest neighbour until nothing changes; the number of rounds
    grows with the logarithm of the longest chain, and no step gathers the neighbours of one id.
    """
    pairs = cut(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    mark = None
    while True:
        seen = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if seen == mark or not seen[0]:
            break
        mark = seen
        pairs = cut(_towards_smallest(_towards_smallest(pairs, only_smaller=False), only_smaller=True))
    roots = pairs.select(F.col("low").alias("id")).distinct()
    return pairs.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component")))
