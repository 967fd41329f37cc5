"""Jobs that deliver readings to outside systems; each returns its payload or final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.sinks.documents import document_payload
from streamlens.sinks.files import csv_lines
from streamlens.sinks.jdbc import apply_latest
from streamlens.sinks.keyvalue import hash_payload
from streamlens.sources.tables import sensor_readings, sensor_temp


def latest_temp_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of hash ``sensor_tempe``: each sensor's last-arrived temperature as text."""
    return hash_payload(sensor_readings(spark, data_dir), "sensor_tempe")


def reading_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents for index ``sensor`` with ids derived from seq."""
    return document_payload(sensor_readings(spark, data_dir), "sensor")


def filtered_csv_export(spark: SparkSession, data_dir: str, sensor_id: str = "sensor_6") -> DataFrame:
    """Lines ``id,temperature`` of one sensor's readings, as written to the CSV folder."""
    r = sensor_readings(spark, data_dir).filter((F.col("id") == F.lit(sensor_id)) & F.col("temperature").isNotNull())
    return csv_lines(r, ["id", "temperature"])


def sensor_temp_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``sensor_temp`` table after applying every reading's latest temperature."""
    return apply_latest(sensor_temp(spark, data_dir), sensor_readings(spark, data_dir))


SENSOR_TEMP_UPSERT_SQL = """WITH latest AS (
  SELECT id, arg_max(temperature, seq) AS t FROM sensor_readings
  WHERE id IS NOT NULL AND temperature IS NOT NULL GROUP BY id)
SELECT s.id, CASE WHEN l.id IS NOT NULL THEN l.t ELSE s.temp END AS temp
FROM sensor_temp s LEFT JOIN latest l ON s.id = l.id
UNION ALL SELECT l.id, l.t FROM latest l WHERE NOT EXISTS (SELECT 1 FROM sensor_temp s WHERE s.id = l.id)"""
