"""Connected components of a link table by union-find in rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.config import materialize


def components(links: DataFrame) -> DataFrame:
    """(id, component) for each id of the links (a, b); component is the smallest id reachable.

    Each round hangs every node's larger neighbours, and then its smaller ones, below
    its smallest neighbour, until nothing changes. The number of rounds grows with the
    logarithm of the number of ids. Hubs are safe: minima are taken before the shuffle,
    and the joins can split a large key.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = now
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.where("low < a").select("a", "low"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low)
        edges = materialize(small.where("a <> b").distinct())
