"""Streaming readers with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.sources.tables import LINES_SCHEMA, READINGS_SCHEMA, TEXT_SCHEMA


def readings_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings landed as Parquet files in a folder, oldest file first."""
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text lines landed as Parquet files (line_id, file_name, file_time, line_no, value)."""
    reader = spark.readStream.schema(TEXT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def raw_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Plain text files of a watched folder: one row per line with its file name."""
    return (spark.readStream.text(folder)
            .withColumn("file_name", F.col("_metadata.file_path"))
            .withColumn("file_time", F.col("_metadata.file_modification_time")))


def messages_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic messages landed as Parquet files (same columns as a topic read)."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def topic_stream(spark: SparkSession, servers: str, topic: str = "sensor",
                 starting_offsets: str = "latest") -> DataFrame:
    """Messages of a topic, shaped like the landed table: offset, partition, time, value.

    Needs the Spark Kafka connector on the classpath.  Progress is kept in the
    query's checkpoint, which is what makes a restart resume without loss.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("kafka_partition"),
                      F.col("timestamp").alias("msg_time"), F.col("value").cast("string").alias("value"))


def with_ascending_watermark(df: DataFrame, time_col: str = "rt") -> DataFrame:
    """Event time for input in time order: the watermark trails the largest time by 1 ms."""
    return df.withWatermark(time_col, "1 millisecond")


def with_bounded_watermark(df: DataFrame, time_col: str = "rt", delay: str = "2 seconds") -> DataFrame:
    """Event time for out-of-order input: the watermark trails the largest time by ``delay``."""
    return df.withWatermark(time_col, delay)
