"""A table of hourly summaries per sensor that late readings correct and re-sent ones leave alone."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.streaming.buckets import BucketTable
from streamlens.streaming.jobs import query_id, start_batches

SUMMARY_SCHEMA = "id string, hour bigint, cnt bigint, numbered bigint, total double, min_temp double, max_temp double"
KNOWN_SCHEMA = "id string, ts bigint, temperature double, batch_id bigint, day bigint"


def _table(folder: str) -> BucketTable:
    return BucketTable(f"{folder}/hours", SUMMARY_SCHEMA, ("id", "hour"), spread=("hour",))


def _new_readings(batch: DataFrame, known_folder: str, batch_id: int) -> DataFrame:
    """The batch's distinct readings that no earlier batch had, whenever that was."""
    rows = batch.where(F.col("id").isNotNull() & F.col("ts").isNotNull()).select("id", "ts", "temperature").distinct()
    rows = rows.withColumn("day", F.floor(F.col("ts") / 86400).cast("bigint"))
    days = [r.day for r in rows.select("day").distinct().collect()]
    try:
        known = batch.sparkSession.read.schema(KNOWN_SCHEMA).parquet(known_folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return rows
    known = known.where((F.col("batch_id") < batch_id) & F.col("day").isin(days)).alias("k")  # only these days' folders are read
    same = (F.col("r.id") == F.col("k.id")) & (F.col("r.ts") == F.col("k.ts")) & F.col("r.temperature").eqNullSafe(F.col("k.temperature"))
    return rows.alias("r").join(known, same, "left_anti")


def start_hourly_summaries(readings: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the summaries in ``folder`` up to date from a stream of readings.

    Readings without id or time are left out.  Those equal in id, time and temperature
    are copies and count once, however far apart they arrive: the distinct readings are
    kept by day.  A batch adds its new readings to the hours they belong to, however
    long ago, and rewrites only the buckets of those hours.
    """
    table = _table(folder)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        query = query_id(batch)
        known_folder = f"{folder}/known/query={query}"
        new = _new_readings(batch, known_folder, batch_id).persist()
        try:
            new.write.mode("overwrite").partitionBy("day").parquet(f"{known_folder}/batch_id={int(batch_id)}")
            added = new.withColumn("hour", F.floor(F.col("ts") / 3600).cast("bigint")).groupBy("id", "hour").agg(
                F.count(F.lit(1)).alias("cnt"), F.count("temperature").alias("numbered"), F.sum("temperature").alias("total"),
                F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"))
            before = table.before(batch.sparkSession, query, batch_id).join(added.select("id", "hour"), ["id", "hour"], "left_semi")
            table.replace(merged(before.unionByName(added)), query, batch_id)
        finally:
            new.unpersist()

    return start_batches(readings, per_batch, checkpoint, trigger)


def merged(rows: DataFrame) -> DataFrame:
    """Partial summaries of the same sensor and hour as one."""
    return rows.groupBy("id", "hour").agg(
        F.sum("cnt").alias("cnt"), F.sum("numbered").alias("numbered"), F.sum("total").alias("total"),
        F.min("min_temp").alias("min_temp"), F.max("max_temp").alias("max_temp"))


def hourly_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The table as it stands: id, hour, cnt, min_temp, max_temp and avg_temp."""
    rows = merged(_table(folder).read(spark))
    return rows.select("id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "cnt", "min_temp", "max_temp",
                       F.when(F.col("numbered") > 0, F.col("total") / F.col("numbered")).alias("avg_temp"))
