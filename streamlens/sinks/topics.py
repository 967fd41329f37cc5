"""Payloads of the messages published to a topic, from a table or a stream of sensor messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.render import double_text, reading_text
from streamlens.sources.messages import valid_readings


def rendered_messages(lines: DataFrame) -> DataFrame:
    """Each valid reading rendered as a text record.

    A stream keeps the partition and offset of every message as state, to leave out redelivered copies.
    """
    return valid_readings(lines).select("kafka_partition", "msg_offset", reading_text("id", "ts", "temperature").alias("value"))


def filtered_csv_messages(lines: DataFrame, sensor_id: str) -> DataFrame:
    """``id,temperature`` for one sensor's valid readings; a stream keeps state as in :func:`rendered_messages`."""
    # field 1 equals the id exactly when the value starts with "<id>,": filter before parsing
    own = lines.filter(F.col("value").startswith(F.lit(sensor_id + ",")))
    r = valid_readings(own).filter(F.col("id") == F.lit(sensor_id))
    return r.select("kafka_partition", "msg_offset",
                    F.concat(F.col("id"), F.lit(","), double_text("temperature")).alias("value"))
