"""As-of joins: each row of one table with the last row of another one up to its time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.ordered import Running, add_order_buckets, running


def as_of_join(left: DataFrame, right: DataFrame, key: str, at: str, tie: str, out: str = "found", buckets: int | None = None) -> DataFrame:
    """All rows of ``left``, each with the last row of ``right`` for its ``key`` as the struct ``out``.

    That row has the largest ``at`` not above the left row's, and of several such the
    largest ``tie``.  ``out`` is null where there is none.  Rows of ``right`` without a key
    or time match nothing; rows of ``left`` without one find nothing.

    Both tables are put in one order, in which a running maximum carries the right rows
    on: no pairs are formed, and a key with most of the rows is cut into pieces.
    """
    found = F.struct(at, tie, *[c for c in right.columns if c not in (key, at, tie)])
    known = right.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        key, F.col(at).alias("_at"), F.lit(0).alias("_side"), F.col(tie).cast("bigint").alias("_tie"), found.alias("_right"))
    asked = left.select(key, F.col(at).alias("_at"), F.lit(1).alias("_side"), F.xxhash64(*left.columns).alias("_tie"), F.struct(*left.columns).alias("_left"))
    order = ["_at", "_side", "_tie"]
    every = add_order_buckets(known.unionByName(asked, allowMissingColumns=True), [key], order, buckets)
    joined = running(every, [key], order, [Running("_found", "max", F.col("_right"))])
    return joined.where("_side = 1").select("_left.*", F.col("_found").alias(out))
