"""Connected components of a graph given as pairs of 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (``a``, ``b``) with the smallest id it is connected to, as ``node`` and ``root``.

    Every round hangs the greater neighbours of a node under the smallest one,
    then the smaller ones, until all that is left are stars.  Minima are
    reduced before rows move, and each round is checkpointed.
    """
    shared_dir(edges.sparkSession)
    now = (edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        now = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        least = now.groupBy("a").agg(F.min("b").alias("root"))
        hung = now.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).filter("a != b")
        now = hung.union(least.select("a", F.col("root").alias("b"))).distinct().checkpoint()
        state = tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
