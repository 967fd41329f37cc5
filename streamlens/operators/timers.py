"""Timer-driven notices, computed from the rows that would set the timers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import utf16_length
from streamlens.operators.ordered import HALO, add_order_buckets, keyed_window, with_lookback


def idle_sensor_notice(readings: DataFrame, delay_s: int = 10, buckets: int | None = None) -> DataFrame:
    """A notice ``delay_s`` after each reading unless the sensor reports again by then.

    One event-time timer per distinct ``(id, ts)``; the next larger ts of the
    same sensor cancels it when it falls within the delay.  Arrival order does
    not matter.  The next reading is found with a one-row look-back in
    descending time, over order buckets.
    """
    timers = (readings.filter(F.col("id").isNotNull() & F.col("ts").isNotNull())
              .select("id", "ts").distinct()
              .withColumn("_nts", -F.col("ts")))
    df = add_order_buckets(timers, ["id"], "_nts", buckets)
    framed = with_lookback(df, ["id"], ["_nts"], 1)
    nxt = F.lag("ts", 1).over(keyed_window(["id"], ["_nts"]))
    return (framed.withColumn("_next", nxt).filter(~F.col(HALO))
            .filter(F.col("_next").isNull() | (F.col("_next") > F.col("ts") + delay_s))
            .select("id", "ts", (F.col("ts") + F.lit(delay_s)).alias("notice_at")))


def keyed_timer_notices(readings: DataFrame, delay_s: int = 10, time_col: str = "arrived") -> DataFrame:
    """Per reading a ``length`` row; per distinct (id, due time) a ``notice`` row.

    Processing time is the arrival time truncated to milliseconds; a notice
    is due ``delay_s`` later.  Timers of one sensor at the same instant fire once.
    """
    base = readings.filter(F.col("id").isNotNull())
    lengths = base.select(F.lit("length").alias("kind"), "seq", "id",
                          utf16_length("id").alias("len"),
                          F.lit(None).cast("timestamp").alias("notice_time"))
    due = F.timestamp_millis(F.floor(F.unix_micros(F.col(time_col)) / 1000).cast("bigint")
                             + F.lit(int(round(delay_s * 1000))))
    notices = (base.select("id", due.alias("notice_time")).distinct()
               .select(F.lit("notice").alias("kind"), F.lit(None).cast("bigint").alias("seq"), "id",
                       F.lit(None).cast("int").alias("len"), "notice_time"))
    return lengths.unionByName(notices)
