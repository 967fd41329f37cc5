"""Keyed alerts in arrival order: sudden jumps and sustained rises.

Both need each sensor's previous reading, taken with a one-row look-back
over order buckets so a busy sensor is split across tasks.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.ordered import (
    HALO, Running, add_order_buckets, keyed_window, running, with_lookback,
)

SMALLEST_POSITIVE_DOUBLE = sys.float_info.min * sys.float_info.epsilon  # 4.9e-324


def with_previous(readings: DataFrame, cols: list[str], buckets: int | None = None) -> DataFrame:
    """Readings with an id and temperature, each with its sensor's previous temperature
    in arrival order (``prev_temp``); several alerts can share this one pass."""
    base = readings.filter(F.col("id").isNotNull() & F.col("temperature").isNotNull()).select(*cols)
    df = add_order_buckets(base, ["id"], "seq", buckets)
    framed = with_lookback(df, ["id"], ["seq"], 1)
    prev = F.lag("temperature", 1).over(keyed_window(["id"], ["seq"]))
    return framed.withColumn("prev_temp", prev).filter(~F.col(HALO)).drop(HALO)


def jump_alert(readings: DataFrame, threshold: float = 10.0, buckets: int | None = None,
               carry: tuple[str, ...] = (), previous: DataFrame | None = None) -> DataFrame:
    """``(seq, id, prev_temp, temp)`` when a reading moves by at least ``threshold``;
    ``carry`` names more columns of the alerting row to keep, ``previous`` is a
    shared :func:`with_previous` frame."""
    if previous is None:
        previous = with_previous(readings, ["seq", "id", "temperature", *carry], buckets)
    df = previous
    return (df.filter(F.abs(F.col("temperature") - F.col("prev_temp")) >= F.lit(threshold))
            .select("seq", "id", "prev_temp", F.col("temperature").alias("temp"), *carry))


def rising_alert(readings: DataFrame, interval_s: float = 10.0,
                 initial: float = SMALLEST_POSITIVE_DOUBLE, time_col: str = "arrived",
                 buckets: int | None = None, previous: DataFrame | None = None) -> DataFrame:
    """Alerts when a rise is followed by ``interval_s`` with no fall.

    Each sensor's rows are cut into runs at every fall.  The first rise of a
    run sets a deadline ``interval_s`` after its arrival; the run's alert
    fires at the deadline unless the fall that starts the next run arrives
    strictly before it.  One alert per run at most, and a pending deadline
    fires even when nothing follows it.
    """
    if previous is None:
        previous = with_previous(readings, ["seq", "id", "temperature", time_col], buckets)
    df = previous
    prev = F.coalesce(F.col("prev_temp"), F.lit(initial))
    df = (df.withColumn("_fall", (F.col("temperature") < prev).cast("bigint"))
          .withColumn("_rise", F.col("temperature") > prev))
    runs = running(df, ["id"], ["seq"], [Running("_run", "sum", F.col("_fall"))])
    rises = (runs.filter(F.col("_rise"))
             .groupBy("id", "_run")
             .agg(F.min(F.struct("seq", time_col)).alias("_first")))
    falls = (runs.filter(F.col("_fall") == 1)
             .select("id", (F.col("_run") - 1).alias("_run"), F.col(time_col).alias("_fall_time")))
    alerts = (rises.join(falls, ["id", "_run"], "left")
              .withColumn("fire_time", F.timestamp_micros(F.unix_micros(F.col("_first")[time_col]) + F.lit(int(round(interval_s * 1_000_000)))))
              .filter(F.col("_fall_time").isNull() | (F.col("_fall_time") >= F.col("fire_time"))))
    return alerts.select("id", F.col("_first.seq").alias("seq"), "fire_time")


def alert_feed(jumps: DataFrame, rises: DataFrame) -> DataFrame:
    """One labelled feed: ``jump`` alerts timed by their row's arrival (``jumps`` must
    carry ``arrived``), ``rise`` alerts by their fire time."""
    j = jumps.select(F.lit("jump").alias("kind"), "id", "seq", F.col("arrived").alias("alert_time"))
    r = rises.select(F.lit("rise").alias("kind"), "id", "seq", F.col("fire_time").alias("alert_time"))
    return j.unionByName(r)
