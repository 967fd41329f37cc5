"""Readers for the sensor and text tables and the sensor topic."""

from streamlens.sources.tables import (
    read_table, sensor_readings, sensor_lines, text_lines, sensor_temp, events,
    readings_from_events,
)
from streamlens.sources.messages import (
    distinct_messages, parse_messages, valid_readings, rejected_messages,
)

__all__ = [
    "read_table", "sensor_readings", "sensor_lines", "text_lines", "sensor_temp", "events",
    "readings_from_events",
    "distinct_messages", "parse_messages", "valid_readings", "rejected_messages",
]
