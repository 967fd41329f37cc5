"""Feed hygiene: duplicate removal and per-partition ingest quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.sources.messages import MESSAGE_KEY, parse_messages


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Keep the first arrival (smallest seq) of each distinct (id, ts, temperature).

    Null equals null and -0.0 equals 0.0 in the grouping; the row that stays is unchanged.  The aggregate is partial-then-final,
    so a large group of copies is reduced inside each task first.
    """
    first = F.min(F.struct("seq", "arrived", F.col("id").alias("id"), "ts", "temperature")).alias("_first")
    return (readings.groupBy("id", "ts", "temperature").agg(first)
            .select("_first.seq", "_first.id", "_first.ts", "_first.temperature", "_first.arrived"))


def ingest_quality_report(lines: DataFrame) -> DataFrame:
    """Per topic partition: distinct messages, extra copies, valid and rejects by reason."""
    per_message = (lines.groupBy(*MESSAGE_KEY)
                   .agg(F.count(F.lit(1)).alias("_copies"), F.first("value").alias("value")))
    parsed = parse_messages(per_message)
    r = F.col("reason")
    return (parsed.groupBy("kafka_partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.col("_copies") - 1).alias("copies"),
                 F.count(F.when(r.isNull(), 1)).alias("valid"),
                 F.count(F.when(r == "null", 1)).alias("bad_null"),
                 F.count(F.when(r == "fields", 1)).alias("bad_fields"),
                 F.count(F.when(r == "ts", 1)).alias("bad_ts"),
                 F.count(F.when(r == "temperature", 1)).alias("bad_temperature")))


def audit_latest(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare a table of current temperatures (id, temp) with each sensor's latest reading.

    ``status`` is ``missing`` without a stored row, ``unknown`` without a reading,
    ``current`` if all stored rows hold the latest temperature, else ``outdated``.
    """
    latest = (readings.where(F.col("id").isNotNull() & F.col("temperature").isNotNull())
              .groupBy("id").agg(F.max_by("temperature", "seq").alias("latest_temp")))
    rows = stored.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("stored_rows"), F.count("temp").alias("_filled"), F.min("temp").alias("_low"), F.max("temp").alias("_high"))
    same = (F.col("_filled") == F.col("stored_rows")) & (F.col("_low") == F.col("latest_temp")) & (F.col("_high") == F.col("latest_temp"))
    status = (F.when(F.col("stored_rows").isNull(), "missing").when(F.col("latest_temp").isNull(), "unknown")
              .when(same, "current").otherwise("outdated"))
    return latest.join(rows, "id", "full").select(
        "id", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"), "latest_temp", status.alias("status"))
