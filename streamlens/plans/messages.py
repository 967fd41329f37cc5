"""Jobs over raw messages of the sensor topic (``sensor_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators import keyed_state, quality, routing
from streamlens.plans.sql_snippets import java_split_sql, parsed_messages_sql, utf16_length_sql
from streamlens.sinks import topics
from streamlens.sources.messages import rejected_messages, valid_readings
from streamlens.sources.tables import sensor_lines


def sensor_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings parsed from the topic, one per distinct message."""
    return valid_readings(sensor_lines(spark, data_dir))


SENSOR_TOPIC_INGEST_SQL = f"""SELECT kafka_partition, msg_offset, msg_time, id, ts, temperature
FROM ({parsed_messages_sql()}) WHERE reason IS NULL"""


def sensor_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: distinct messages that are not readings, with the first failed rule."""
    return rejected_messages(sensor_lines(spark, data_dir))


SENSOR_LINE_REJECTS_SQL = f"""SELECT kafka_partition, msg_offset, value, reason
FROM ({parsed_messages_sql()}) WHERE reason IS NOT NULL"""


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: distinct messages, extra copies, valid readings and rejects by reason."""
    return quality.ingest_quality_report(sensor_lines(spark, data_dir))


INGEST_QUALITY_REPORT_SQL = f"""WITH p AS ({parsed_messages_sql()}),
c AS (SELECT kafka_partition, count(*) - count(DISTINCT msg_offset) AS copies FROM sensor_lines GROUP BY 1)
SELECT p.kafka_partition, count(*) AS messages, any_value(c.copies) AS copies,
  count(*) FILTER (WHERE reason IS NULL) AS valid,
  count(*) FILTER (WHERE reason = 'null') AS bad_null,
  count(*) FILTER (WHERE reason = 'fields') AS bad_fields,
  count(*) FILTER (WHERE reason = 'ts') AS bad_ts,
  count(*) FILTER (WHERE reason = 'temperature') AS bad_temperature
FROM p JOIN c ON p.kafka_partition = c.kafka_partition GROUP BY p.kafka_partition"""


def filter_prefix(spark: SparkSession, data_dir: str, prefix: str = "sensor_1") -> DataFrame:
    """Distinct raw messages whose text starts with a prefix (sensor_1 by default, matching sensor_10 too)."""
    return routing.filter_prefix(sensor_lines(spark, data_dir), prefix)


FILTER_PREFIX_SQL = """SELECT DISTINCT kafka_partition, msg_offset, value FROM sensor_lines
WHERE starts_with(value, 'sensor_1')"""


def line_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each distinct raw message in UTF-16 code units."""
    return routing.line_length(sensor_lines(spark, data_dir))


LINE_LENGTH_SQL = f"""SELECT kafka_partition, msg_offset, {utf16_length_sql('value')} AS length
FROM (SELECT DISTINCT kafka_partition, msg_offset, value FROM sensor_lines)"""


def flatmap_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comma-separated field of each distinct raw message."""
    return routing.flatmap_fields(sensor_lines(spark, data_dir))


FLATMAP_FIELDS_SQL = f"""SELECT kafka_partition, msg_offset, CAST(generate_subscripts(fs, 1) - 1 AS INTEGER) AS position,
  unnest(fs) AS field FROM (
  SELECT DISTINCT kafka_partition, msg_offset, value, {java_split_sql('value', ',')} AS fs FROM sensor_lines)"""


def shard_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of distinct messages per topic partition in offset order."""
    return keyed_state.shard_running_count(sensor_lines(spark, data_dir))


SHARD_RUNNING_COUNT_SQL = """SELECT kafka_partition, msg_offset,
  row_number() OVER (PARTITION BY kafka_partition ORDER BY msg_offset) AS running_count
FROM (SELECT DISTINCT kafka_partition, msg_offset FROM sensor_lines)"""


def topic_render_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages to publish: each valid reading rendered as a text record."""
    return topics.rendered_messages(sensor_lines(spark, data_dir))


def topic_filter_to_topic(spark: SparkSession, data_dir: str, sensor_id: str = "sensor_1") -> DataFrame:
    """Messages to publish: ``id,temperature`` for one sensor's valid readings."""
    return topics.filtered_csv_messages(sensor_lines(spark, data_dir), sensor_id)
