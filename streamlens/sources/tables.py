"""Parquet tables, read with fixed schemas so nothing is inferred.

Every reader takes the folder holding the tables; projections and filters
applied afterwards are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READINGS_SCHEMA = "seq bigint, id string, ts bigint, temperature double, arrived timestamp"
LINES_SCHEMA = "msg_offset bigint, kafka_partition int, msg_time timestamp, value string"
TEXT_SCHEMA = "line_id bigint, file_name string, file_time timestamp, line_no int, value string"
TEMP_SCHEMA = "id string, temp double"
EVENTS_SCHEMA = ("event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
                 "value double, props string")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings in arrival order: seq, id, ts (epoch s), temperature, arrived."""
    return read_table(spark, data_dir, "sensor_readings", READINGS_SCHEMA)


def sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages of the sensor topic, landed at least once."""
    return read_table(spark, data_dir, "sensor_lines", LINES_SCHEMA)


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of text files dropped into a watched folder."""
    return read_table(spark, data_dir, "text_lines", TEXT_SCHEMA)


def sensor_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-temperature table kept in a database."""
    return read_table(spark, data_dir, "sensor_temp", TEMP_SCHEMA)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic event rows: event_id, ts, user_id, event_type, value, props."""
    return read_table(spark, data_dir, "events", EVENTS_SCHEMA)


def readings_from_events(ev: DataFrame) -> DataFrame:
    """Map events to keyed readings with a sub-key.

    id = ``sensor_<user_id>``, sub_key = event_type, value, seq = event_id.
    """
    return ev.select(
        F.col("event_id").alias("seq"),
        F.concat(F.lit("sensor_"), F.col("user_id").cast("string")).alias("id"),
        F.col("event_type").alias("sub_key"),
        F.col("value"),
    )
