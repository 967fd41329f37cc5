"""Time columns and event-time / processing-time windows.

Tumbling and hopping windows use Spark's ``window`` on an event-time column,
so the same expressions serve batch and streaming frames; the aggregation
below them is a partial-then-final hash aggregate, safe for hot sensors.
Session windows are built from the ordered framework so that one busy
sensor's sessions are found by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.ordered import (
    HALO, Running, add_order_buckets, keyed_window, running, with_lookback,
)

_UNIT = {"seconds": F.timestamp_seconds, "milliseconds": F.timestamp_millis,
         "microseconds": F.timestamp_micros}


def with_event_time(df: DataFrame, ts_col: str = "ts", unit: str = "seconds", out: str = "rt") -> DataFrame:
    """Add an event-time column from an epoch number in ``unit``."""
    if unit not in _UNIT:
        raise ValueError(f"unit must be one of {sorted(_UNIT)}")
    return df.withColumn(out, _UNIT[unit](F.col(ts_col)))


def with_processing_time(df: DataFrame, out: str = "pt") -> DataFrame:
    """Add the wall-clock time at which the row is processed."""
    return df.withColumn(out, F.current_timestamp())


def _seconds(n: float) -> str:
    return f"{int(n)} seconds" if float(n).is_integer() else f"{int(n * 1000)} milliseconds"


def tumble_count_avg(readings: DataFrame, size_s: int = 10) -> DataFrame:
    """Count and mean per sensor and tumbling event-time window, with its end (epoch s)."""
    rt = readings.filter(F.col("id").isNotNull() & F.col("ts").isNotNull())
    rt = with_event_time(rt)
    return (rt.groupBy("id", F.window("rt", _seconds(size_s)).alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"))
            .select("id", F.unix_seconds(F.col("w.end")).alias("window_end"), "cnt", "avg_temp"))


TUMBLE_COUNT_AVG_SPARK_SQL = """
SELECT id, unix_seconds(window(timestamp_seconds(ts), '{size} seconds').end) AS window_end,
       count(*) AS cnt, avg(temperature) AS avg_temp
FROM {view}
WHERE id IS NOT NULL AND ts IS NOT NULL
GROUP BY id, window(timestamp_seconds(ts), '{size} seconds')
"""


def tumble_count_avg_sql(readings: DataFrame, size_s: int = 10, view: str = "readings") -> DataFrame:
    """The same windowed aggregate written in Spark SQL."""
    readings.createOrReplaceTempView(view)
    return readings.sparkSession.sql(TUMBLE_COUNT_AVG_SPARK_SQL.format(size=int(size_s), view=view))


def hop_count(readings: DataFrame, size_s: int = 10, slide_s: int = 4) -> DataFrame:
    """Count per sensor in hopping windows of ``size_s`` sliding by ``slide_s``.

    A sensor has few readings in a short window, so counting where the rows are read would
    hold nearly every window of a task's rows in memory and save no shuffling.  The
    windows are dealt over the tasks first.
    """
    rt = with_event_time(readings.filter(F.col("id").isNotNull() & F.col("ts").isNotNull()))
    return (rt.select("id", F.window("rt", _seconds(size_s), _seconds(slide_s)).alias("w")).repartition("id", "w")
            .groupBy("id", "w").agg(F.count(F.lit(1)).alias("cnt"))
            .select("id", F.unix_seconds(F.col("w.end")).alias("window_end"), "cnt"))


def tumble_sum_first_row(readings: DataFrame, size_s: int = 15) -> DataFrame:
    """Sum of temperature per window; seq and ts come from its first-arriving row."""
    rt = with_event_time(readings.filter(
        F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("temperature").isNotNull()))
    return (rt.groupBy("id", F.window("rt", _seconds(size_s)).alias("w"))
            .agg(F.min(F.struct("seq", "ts")).alias("first"), F.sum("temperature").alias("sum_temp"))
            .select("id", F.unix_seconds(F.col("w.end")).alias("window_end"),
                    F.col("first.seq").alias("seq"), F.col("first.ts").alias("ts"), "sum_temp"))


def tumble_min_by(readings: DataFrame, size_s: int = 15) -> DataFrame:
    """Coldest whole reading per sensor and window; the earliest row wins a tie."""
    rt = with_event_time(readings.filter(
        F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("temperature").isNotNull()))
    return (rt.groupBy("id", F.window("rt", _seconds(size_s)).alias("w"))
            .agg(F.min(F.struct("temperature", "seq", "ts")).alias("m"))
            .select("id", F.unix_seconds(F.col("w.end")).alias("window_end"),
                    F.col("m.seq").alias("seq"), F.col("m.ts").alias("ts"),
                    F.col("m.temperature").alias("temperature")))


def processing_time_window_count(readings: DataFrame, size_s: int = 15,
                                 time_col: str = "arrived") -> DataFrame:
    """Count per sensor in tumbling windows of processing (arrival) time; end in epoch ms."""
    return (readings.filter(F.col("id").isNotNull())
            .groupBy("id", F.window(time_col, _seconds(size_s)).alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select("id", F.unix_millis(F.col("w.end")).alias("window_end"), "cnt"))


def daily_summary(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day of event time: count, min, max and mean temperature."""
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int"))
    return (readings.filter(F.col("id").isNotNull() & F.col("ts").isNotNull())
            .groupBy("id", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.min("temperature").alias("min_temp"),
                 F.max("temperature").alias("max_temp"), F.avg("temperature").alias("avg_temp")))


def with_sessions(readings: DataFrame, gap_s: int = 900, buckets: int | None = None, carry: tuple[str, ...] = (),
                  also: tuple[Running, ...] = ()) -> DataFrame:
    """Each row with an id and a time, with the start of its burst of activity (``session_start``).

    ``carry`` names more columns to keep; ``also`` are running values over a sensor's
    rows in time order that are taken in the same pass.
    """
    base = readings.filter(F.col("id").isNotNull() & F.col("ts").isNotNull()).select("seq", "id", "ts", *carry)
    df = add_order_buckets(base, ["id"], ["ts", "seq"], buckets)
    framed = with_lookback(df, ["id"], ["ts", "seq"], 1)
    prev_ts = F.lag("ts", 1).over(keyed_window(["id"], ["ts", "seq"]))
    starts = (framed.withColumn("_prev", prev_ts).filter(~F.col(HALO))
              .withColumn("_new", F.col("_prev").isNull() | (F.col("ts") - F.col("_prev") > gap_s)))
    return running(starts.drop(HALO), ["id"], ["ts", "seq"],
                   [Running("session_start", "max", F.when(F.col("_new"), F.col("ts"))), *also])


def session_count(readings: DataFrame, gap_s: int = 900, buckets: int | None = None) -> DataFrame:
    """Count per burst of a sensor's activity; bursts split where the gap exceeds ``gap_s``.

    Rows exactly ``gap_s`` apart stay in one session; a session ends ``gap_s``
    after its last row.
    """
    return (with_sessions(readings, gap_s, buckets).groupBy("id", "session_start")
            .agg((F.max("ts") + F.lit(gap_s)).alias("session_end"), F.count(F.lit(1)).alias("cnt")))
