"""Approximate aggregates with bounded memory per group.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both merge partial sketches across tasks, so a hot group never
needs its rows in one place.  Heavy hitters use mergeable Misra-Gries
summaries: each task keeps at most ``capacity`` counters, summaries are
merged in a tree, and the result's error is at most ``N / (capacity + 1)``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Workers may not have this package installed: ship this module's code with
# the functions and classes that Spark sends to them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct_per_hour(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct sensors per UTC hour of event time."""
    hour = F.timestamp_seconds(F.floor(F.col("ts") / 3600) * 3600)
    return (readings.filter(F.col("id").isNotNull() & F.col("ts").isNotNull())
            .groupBy(hour.alias("hour"))
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("approx_sensors")))


def approx_quantiles_daily(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile per sensor and UTC day."""
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int"))
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    return (readings.filter(F.col("id").isNotNull() & F.col("ts").isNotNull()
                            & F.col("temperature").isNotNull())
            .groupBy("id", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("id", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def _misra_gries(counts: dict, capacity: int, k: int) -> dict:
    """Reduce a counter map to at most ``capacity`` entries, Misra-Gries style.

    The ``k`` largest stay even if they fall to zero, so that equally frequent words
    don't all vanish.
    """
    if len(counts) <= capacity:
        return counts
    order = sorted(counts.items(), key=lambda x: (-x[1], str(x[0])))
    cut = order[capacity][1]
    return {w: c - cut for i, (w, c) in enumerate(order[:capacity]) if c > cut or i < k}


def heavy_hitters(words: DataFrame, k: int = 20, capacity: int = 2000) -> DataFrame:
    """The ``k`` most frequent words with estimated counts, from bounded summaries.

    Each task folds its words into a Misra-Gries summary of ``capacity``
    counters (by pre-counting its Arrow batches), the summaries are merged
    by a final aggregate that again keeps ``capacity`` counters per merge
    step, and the estimates are the merged counters plus half the total
    decrement, which keeps every estimate within ``N / (capacity + 1)``.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        total = 0
        for pdf in batches:
            vc = pdf["word"].value_counts(dropna=False)
            total += int(vc.sum())
            for w, c in vc.items():
                counts[w] = counts.get(w, 0) + int(c)
            counts = _misra_gries(counts, capacity, k)
        kept = sum(counts.values())
        yield pd.DataFrame({"word": list(counts.keys()) + [None],
                            "cnt": list(counts.values()) + [0],
                            "lost": [0] * len(counts) + [total - kept],
                            "is_total": [False] * len(counts) + [True]})

    summaries = words.select("word").mapInPandas(
        summarise, "word string, cnt long, lost long, is_total boolean")
    merged = summaries.groupBy("word", "is_total").agg(F.sum("cnt").alias("cnt"),
                                                       F.sum("lost").alias("lost"))
    top = (merged.filter(~F.col("is_total"))
           .orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)
           .select("word", "cnt", "lost", F.lit(False).alias("_total")))
    lost = (merged.filter(F.col("is_total")).agg(F.sum("lost").alias("lost"))
            .select(F.lit(None).cast("string").alias("word"), F.lit(None).cast("long").alias("cnt"),
                    "lost", F.lit(True).alias("_total")))
    both = top.unionByName(lost)
    lost_all = F.max(F.when(F.col("_total"), F.col("lost"))).over(Window.partitionBy())
    correction = F.floor(F.coalesce(lost_all, F.lit(0)) / F.lit(2 * (capacity + 1)))
    return (both.withColumn("est_count", (F.col("cnt") + correction).cast("bigint"))
            .filter(~F.col("_total")).select("word", "est_count"))
