"""Topic payloads: rendered records and filtered CSV messages."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import functions as F

from streamlens.plans import delivery, messages
from streamlens.sources.messages import valid_readings
from streamlens.sources.tables import sensor_lines


def jvm_double_text(x: float) -> str:
    """Shortest round-trip digits in the JVM layout: plain between 1e-3 and 1e7, else d.dddE<n>."""
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    d = Decimal(repr(abs(x)))
    if 1e-3 <= abs(x) < 1e7:
        s = format(d, "f")
        return sign + (s if "." in s else s + ".0")
    digits = "".join(map(str, d.as_tuple().digits)).rstrip("0") or "0"
    exponent = d.adjusted()
    mantissa = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mantissa}E{exponent}"


def test_rendered_records(spark, data_root):
    d = f"{data_root}/odd"
    got = {(r.kafka_partition, r.msg_offset): r.value for r in messages.topic_render_to_topic(spark, d).collect()}
    readings = valid_readings(sensor_lines(spark, d)).collect()
    assert len(got) == len(readings)
    for r in readings:
        expected = (f"SensoReading{{id='{r.id}', timestamp={r.ts}, "
                    f"temperature={jvm_double_text(r.temperature)}}}")
        assert got[(r.kafka_partition, r.msg_offset)] == expected


def test_filtered_csv_messages(spark, data_root):
    d = f"{data_root}/odd"
    got = {(r.kafka_partition, r.msg_offset): r.value for r in messages.topic_filter_to_topic(spark, d).collect()}
    readings = valid_readings(sensor_lines(spark, d)).filter(F.col("id") == "sensor_1").collect()
    assert got == {(r.kafka_partition, r.msg_offset): f"sensor_1,{jvm_double_text(r.temperature)}" for r in readings}


def test_csv_export_and_hash_values(spark, data_root):
    d = f"{data_root}/odd"
    for r in delivery.filtered_csv_export(spark, d).collect():
        ident, text = r.line.split(",")
        assert ident == "sensor_6" and jvm_double_text(float(text)) == text
    for r in delivery.latest_temp_hash(spark, d).collect():
        assert jvm_double_text(float(r.value)) == r.value
    for r in delivery.reading_documents(spark, d).collect():
        assert jvm_double_text(float(r.temp)) == r.temp and r.doc_id == f"reading-{r.seq}"


def test_model_examples():
    assert [jvm_double_text(v) for v in (36.0, -0.0, 1e7, 0.0001, 123.456, 1e-3, 9999999.0)] == [
        "36.0", "-0.0", "1.0E7", "1.0E-4", "123.456", "0.001", "9999999.0"]
