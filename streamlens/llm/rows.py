"""Carrying the input's columns through Python stages, whatever their names and values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


def small_batches(spark: SparkSession) -> None:
    """Hand Python stages frames of about 8 MB, so that long texts don't fill a worker's memory.

    The setting holds for the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def renamed(df: DataFrame) -> DataFrame:
    """``df`` with its columns renamed in_0, in_1, ... so that no name can clash."""
    return df.toDF(*(f"in_{i}" for i in range(len(df.columns))))


def sealed(df: DataFrame) -> DataFrame:
    """As :func:`renamed`, with long integers as text: pandas would round those of a column with nulls."""
    small_batches(df.sparkSession)
    own = renamed(df)
    return own.select(*(F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, LongType) else f.name for f in own.schema.fields))


def column(df: DataFrame, name: str) -> str:
    """The sealed name of a column of ``df``."""
    return f"in_{df.columns.index(name)}"


def opened(out: DataFrame, df: DataFrame, new: Sequence[str]) -> DataFrame:
    """The sealed columns with the names and types they have in ``df``, then the ``new`` ones.

    An input column named like a new one (in any case) gives way to it; sealed
    columns that ``out`` no longer has are left out.
    """
    taken, there = {n.lower() for n in new}, set(out.columns)
    kept = [F.col(f"in_{i}").cast(f.dataType).alias(f.name) for i, f in enumerate(df.schema.fields) if f.name.lower() not in taken and f"in_{i}" in there]
    return out.select(*kept, *new)
