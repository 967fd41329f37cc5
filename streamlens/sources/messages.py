"""Parsing the sensor topic: message identity, validity and reject reasons.

A message is one ``(kafka_partition, msg_offset)``; the topic was landed at
least once, so identical copies are collapsed first.  A value is split on
``,`` keeping inner empty fields and dropping trailing ones.  It is a valid
reading when it has at least three fields, the second is an optional sign
followed by ASCII digits that fit a 64-bit integer, and the third, stripped
of control characters and spaces at either end, is a decimal number with an
optional fraction and exponent.  Further fields are ignored.  The first
failing check names the reject reason: ``null``, ``fields``, ``ts`` or
``temperature``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import split_keep_inner

MESSAGE_KEY = ["kafka_partition", "msg_offset"]

TS_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def distinct_messages(lines: DataFrame) -> DataFrame:
    """One row per ``(kafka_partition, msg_offset)``; redelivered copies collapse."""
    return lines.dropDuplicates(MESSAGE_KEY)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``id``, ``ts``, ``temperature`` and ``reason`` (null when valid).

    The result passes through ``explode``, so that filters on it aren't moved below the
    parsing, which would parse every message once more for each condition.
    """
    fields = split_keep_inner(F.col("value"), ",")
    parsed = messages.withColumn("_fields", fields)
    f2 = F.get(F.col("_fields"), 1)
    f3 = F.regexp_replace(F.get(F.col("_fields"), 2), EDGE_CONTROL, "")
    ts_num = F.expr(r"try_cast(regexp_replace(get(_fields, 1), '^\\+', '') as bigint)")
    ts_ok = f2.rlike(TS_PATTERN) & ts_num.isNotNull()
    temp_ok = f3.rlike(NUMBER_PATTERN)
    reason = (F.when(F.col("value").isNull(), F.lit("null"))
              .when(F.size("_fields") < 3, F.lit("fields"))
              .when(~ts_ok, F.lit("ts"))
              .when(~temp_ok, F.lit("temperature")))
    valid = F.col("reason").isNull()
    temperature = F.expr("try_cast(" + _sql_trim("get(_fields, 2)") + " as double)")
    result = F.struct("reason", F.when(valid, F.get(F.col("_fields"), 0)).alias("id"), F.when(valid, ts_num).alias("ts"),
                      F.when(valid, temperature).alias("temperature"))
    return (parsed.withColumn("reason", reason)
            .select(*messages.columns, F.explode(F.array(result)).alias("_result"))
            .select(*messages.columns, "_result.*"))


def _sql_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\\\x00-\\\\x20]+|[\\\\x00-\\\\x20]+\\\\z', '')"


def valid_readings(lines: DataFrame) -> DataFrame:
    """Valid readings of the topic: partition, offset, msg_time, id, ts, temperature."""
    parsed = parse_messages(distinct_messages(lines))
    return (parsed.filter(F.col("reason").isNull())
            .select("kafka_partition", "msg_offset", "msg_time", "id", "ts", "temperature"))


def rejected_messages(lines: DataFrame) -> DataFrame:
    """The quarantine: every distinct message that is not a reading, with its reason."""
    parsed = parse_messages(distinct_messages(lines))
    return (parsed.filter(F.col("reason").isNotNull())
            .select("kafka_partition", "msg_offset", "value", "reason"))
