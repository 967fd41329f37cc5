"""User-defined functions: scalar, table, aggregate and per-task map.

The built-in column forms in :mod:`streamlens.functions` are the defaults;
these let callers run their own Python over a table, and register the same
computations for SQL.  Scalar and aggregate functions move data as Arrow
batches; the aggregate is mergeable (partial per task, then merged per key),
so no key's rows are ever gathered in one place.
"""

from __future__ import annotations

import heapq
import logging
import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf

# Workers may not have this package installed: ship this module's code with
# the functions and classes that Spark sends to them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def java_string_hash(s: str) -> int:
    """32-bit polynomial hash over UTF-16 code units (signed)."""
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + ((data[i] << 8) | data[i + 1])) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def _wrap32(v: int) -> int:
    v &= 0xFFFFFFFF
    return v - (1 << 32) if v >= (1 << 31) else v


def _scaled(h: int, factor: float) -> int:
    x = float(h) * factor
    t = int(x)
    return max(-(1 << 31), min((1 << 31) - 1, t))


def register_hash_functions(spark: SparkSession, int_factor: int = 23, double_factor: float = 1.23) -> None:
    """Register ``key_hash_int(s)`` and ``key_hash_scaled(s)`` for SQL."""

    @pandas_udf("int")
    def key_hash_int(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else _wrap32(java_string_hash(v) * int_factor)).astype("Int32")

    @pandas_udf("int")
    def key_hash_scaled(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else _scaled(java_string_hash(v), double_factor)).astype("Int32")

    spark.udf.register("key_hash_int", key_hash_int)
    spark.udf.register("key_hash_scaled", key_hash_scaled)


@udtf(returnType="position int, word string, length int")
class SplitPieces:
    """Table function: each ``sep``-separated piece of a string with its UTF-16 length.

    Inner empty pieces are kept, trailing ones dropped; an empty string gives
    one empty piece.
    """

    def eval(self, s: str | None, sep: str = "_"):
        if s is None:
            return
        if s == "":
            pieces = [""]
        else:
            pieces = s.split(sep)
            while pieces and pieces[-1] == "":
                pieces.pop()
        for i, p in enumerate(pieces):
            yield i, p, len(p.encode("utf-16-le")) // 2


def register_split_pieces(spark: SparkSession) -> None:
    """Register the ``split_pieces`` table function for SQL."""
    spark.udtf.register("split_pieces", SplitPieces)


@udtf(returnType="id string, temp double, rank int")
class HighestTemperatures:
    """Table aggregate for SQL: takes rows of (id, temp) and gives the ``k`` highest of its partition, ranked.

    It keeps ``k`` values at a time, however many rows the partition has.
    """

    def __init__(self):
        self.id, self.k, self.best = None, 0, []

    def eval(self, k: int, row):
        self.id, self.k = row["id"], k
        if row["temp"] is not None:
            (heapq.heappush if len(self.best) < k else heapq.heappushpop)(self.best, row["temp"])

    def terminate(self):
        for rank, temp in enumerate(sorted(self.best, reverse=True), 1):
            yield self.id, temp, rank


#: A sensor's rows are first spread over 64 partitions, so that no task takes all rows of a busy one.
HIGHEST_TEMPERATURES_SPARK_SQL = """
SELECT * FROM highest_temperatures({k}, TABLE(
  SELECT id, temp FROM highest_temperatures({k}, TABLE(
    SELECT id, temperature AS temp, pmod(xxhash64(seq), 64) AS part FROM {readings} WHERE id IS NOT NULL AND temperature IS NOT NULL
  ) PARTITION BY (id, part))) PARTITION BY id)
"""


def highest_temperatures_sql(readings: DataFrame, k: int = 2) -> DataFrame:
    """Each sensor's ``k`` highest temperatures through the table function, called from SQL."""
    spark = readings.sparkSession
    spark.udtf.register("highest_temperatures", HighestTemperatures)
    return spark.sql(HIGHEST_TEMPERATURES_SPARK_SQL.format(readings="{readings}", k=int(k)), readings=readings)


def register_avg_udaf(spark: SparkSession, name: str = "avg_temp") -> None:
    """Register a grouped-aggregate mean for SQL (the whole group is one Arrow batch;
    use :func:`mergeable_mean` for large groups)."""

    @pandas_udf("double")
    def avg_temp(v: pd.Series) -> float:
        v = v.dropna()
        return float(v.sum() / len(v)) if len(v) else None

    spark.udf.register(name, avg_temp)


def mergeable_aggregate(df: DataFrame, keys: list[str], value: str,
                        accumulate: Callable[[pd.DataFrame], pd.DataFrame], accumulator_schema: str,
                        merge: dict[str, str], result: Column, out: str) -> DataFrame:
    """A user aggregate as accumulate, merge and result steps.

    ``accumulate`` is the caller's Python: it gets the ``keys + [value]`` rows
    of one Arrow batch and returns one accumulator row per key.  Accumulators
    of a task are folded together in the task, then merged across tasks by
    Spark with ``merge`` (accumulator column -> ``sum``, ``min`` or ``max``),
    and ``result`` turns a merged accumulator into the output value.  No key's
    rows are ever gathered in one place.
    """
    how = {c: f for c, f in merge.items()}

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [accumulate(pdf) for pdf in batches]
        if parts:
            acc = pd.concat(parts, ignore_index=True)
            yield acc.groupby(keys, dropna=False, as_index=False).agg(how)

    accs = df.select(*keys, value).mapInPandas(per_task, accumulator_schema)
    merged = accs.groupBy(*keys).agg(*[getattr(F, f)(c).alias(c) for c, f in merge.items()])
    return merged.select(*keys, result.alias(out))


def mergeable_mean(df: DataFrame, keys: list[str], value: str, out: str = "avg_temp") -> DataFrame:
    """Mean per key through a (sum, count) accumulator; null values are not accumulated."""

    def accumulate(pdf: pd.DataFrame) -> pd.DataFrame:
        g = pdf.assign(_n=pdf[value].notna().astype("int64"), _v=pdf[value].fillna(0.0))
        return g.groupby(keys, dropna=False, as_index=False).agg(s=("_v", "sum"), n=("_n", "sum"))

    key_types = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)
    mean = F.when(F.col("n") > 0, F.col("s") / F.col("n"))
    return mergeable_aggregate(df, keys, value, accumulate, f"{key_types}, s double, n long",
                               {"s": "sum", "n": "sum"}, mean, out)


def log_task_start(index: int) -> tuple[int, float]:
    """Per-task setup: note the start in the worker's log."""
    logging.getLogger("streamlens").info("task %d started", index)
    return index, time.monotonic()


def log_task_end(started: tuple[int, float]) -> None:
    """Per-task teardown: note in the worker's log how long the task took."""
    index, since = started
    logging.getLogger("streamlens").info("task %d ended after %.3f s", index, time.monotonic() - since)


def map_with_task_index(df: DataFrame, cols: list[str],
                        setup: Callable[[int], object] = log_task_start,
                        teardown: Callable[[object], None] = log_task_end,
                        each: Callable[[object, pd.DataFrame], pd.DataFrame] | None = None) -> DataFrame:
    """Tag rows with the index of the task that handled them.

    ``setup`` gets the task's index before the first row and returns what the task
    needs, such as a connection; ``teardown`` gets that back after the last row, also
    when the task fails.  ``each`` may change the rows with it, a batch at a time.
    """
    key_types = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in cols)

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        index = ctx.partitionId() if ctx is not None else 0
        resource = setup(index)
        try:
            for pdf in batches:
                rows = each(resource, pdf) if each else pdf
                yield rows[cols].assign(task=index).astype({"task": "int32"})
        finally:
            teardown(resource)

    return df.select(*cols).mapInPandas(per_task, f"{key_types}, task int")


def top_values(df: DataFrame, keys: list[str], value: str, k: int = 2) -> DataFrame:
    """Table aggregate: the ``k`` largest values per key, several rows out per group.

    Each Arrow batch keeps its ``k`` largest values per key, a task keeps
    ``k`` per key over its batches, and a final step keeps ``k`` per key over
    the tasks' candidates (at most ``k`` per task), so no group is gathered
    whole.
    """
    key_types = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in keys)
    schema = f"{key_types}, {value} double"

    def largest(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.dropna(subset=[value])
        return pdf.sort_values(value, ascending=False, kind="stable").groupby(keys, dropna=False).head(k)

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [largest(pdf) for pdf in batches]
        if parts:
            yield largest(pd.concat(parts, ignore_index=True))

    def per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        top = largest(pdf).reset_index(drop=True)
        return top.assign(rank=range(1, len(top) + 1))

    candidates = df.select(*keys, F.col(value).cast("double").alias(value)).mapInPandas(per_task, schema)
    return candidates.groupBy(*keys).applyInPandas(per_key, f"{schema}, rank long")


def window_apply(df: DataFrame, key: str, time_col: str, size: str,
                 fn: Callable[[tuple, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Give a function the key, the window bounds and all rows of each tumbling window.

    ``fn(key, rows)`` receives ``(key, window_start, window_end)`` and the
    window's rows as pandas; one window's rows are loaded together, so this
    suits bounded windows.  Native aggregates are preferred where they serve.
    """
    windowed = df.withColumn("_w", F.window(time_col, size)) \
        .withColumn("window_start", F.col("_w.start")).withColumn("window_end", F.col("_w.end")).drop("_w")
    return windowed.groupBy(key, "window_start", "window_end").applyInPandas(fn, schema)
