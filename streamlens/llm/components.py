"""Connected components of very large graphs, in DataFrame operations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (a, b) with ``component``, the smallest node it is linked to over any number of links.

    Returns (node, component).  Each round ties a node's larger neighbours, then its
    smaller ones, to the smallest of them; the number of rounds grows with the
    logarithm of the longest chain.  Loops are dropped; a link may come in either
    direction and any number of times.
    """
    tied = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := tied.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = tied.union(tied.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        tied = stored(small.union(least.select("a", "m")).distinct(), "links")
    return tied.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tied.select("b", "b").distinct())
