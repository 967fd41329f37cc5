"""Placing rows on tasks: by key, round robin, or all in one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_by_key(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Bring all rows of a key to the same task (hash partitioning on the key).

    A hot key lands in one task; keyed work that must scale past that uses
    the order-bucket operators instead of a plain key partitioning.
    """
    return df.repartition(partitions, key) if partitions else df.repartition(key)


def spread_evenly(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows over ``partitions`` tasks round robin, ignoring keys."""
    return df.repartition(partitions)


def to_single_task(df: DataFrame) -> DataFrame:
    """All rows in one task; only for a small final result (such as a top-k list)."""
    return df.coalesce(1)


def with_task_index(df: DataFrame, out: str = "task") -> DataFrame:
    """Tag each row with the index of the partition that holds it."""
    return df.withColumn(out, F.spark_partition_id())
