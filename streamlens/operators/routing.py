"""Projections, filters and routing of readings and raw messages.

Branching is expressed as a tag column plus one filtered projection per
branch, so all branches come from one scan; several named outputs are one
``explode`` over an array of branch structs, so each input row is read once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import split_keep_inner, utf16_length
from streamlens.sources.messages import distinct_messages

HIGH_THRESHOLD = 30.0


def tag_high_low(readings: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """Readings with a temperature, tagged ``high`` (above threshold) or ``low``."""
    return (readings.filter(F.col("temperature").isNotNull())
            .withColumn("tag", F.when(F.col("temperature") > F.lit(threshold), "high").otherwise("low")))


def select_branches(tagged: DataFrame, names: Iterable[str]) -> DataFrame:
    """The rows of the named branches of a tagged frame."""
    return tagged.filter(F.col("tag").isin(list(names)))


def high_low_split(readings: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    return tag_high_low(readings, threshold).select("seq", "id", "temperature", "tag")


def high_low_connect(readings: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """High rows as ``(id, temp, 'high temp warning')``, others as ``(id, null, 'normal')``."""
    high = F.col("temperature") > F.lit(threshold)
    return (readings.filter(F.col("temperature").isNotNull())
            .select("seq", "id",
                    F.when(high, F.col("temperature")).alias("temp"),
                    F.when(high, F.lit("high temp warning")).otherwise(F.lit("normal")).alias("status")))


def union_all_branches(readings: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """Bag union of the high branch, the low branch and all readings.

    Each tagged row is in one of the two branches and in the whole, so it comes out twice from one scan.
    """
    twice = F.explode(F.array(F.lit("branch"), F.lit("all"))).alias("_from")
    return tag_high_low(readings, threshold).select("seq", "id", "ts", "temperature", twice).drop("_from")


def _explode_branches(df: DataFrame, branches: list) -> DataFrame:
    arr = F.filter(F.array(*branches), lambda b: b.isNotNull())
    return df.select(F.explode(arr).alias("_b")).select("_b.*")


def labelled_branches(readings: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """Each reading under ``all`` and under one of ``high`` / ``low``, in one pass."""
    base = readings.filter(F.col("temperature").isNotNull())
    fields = [F.col("seq"), F.col("id"), F.col("ts"), F.col("temperature")]
    tag = F.when(F.col("temperature") > F.lit(threshold), "high").otherwise("low")
    return _explode_branches(base, [
        F.struct(tag.alias("label"), *fields),
        F.struct(F.lit("all").alias("label"), *fields),
    ])


def side_output_routing(readings: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """Main output above threshold; other rows to ``low`` (record) and ``low_temp`` (bare value)."""
    base = readings.filter(F.col("temperature").isNotNull())
    high = F.col("temperature") > F.lit(threshold)
    return _explode_branches(base, [
        F.when(high, F.struct(F.col("seq"), F.lit("main").alias("branch"), F.col("id"),
                              F.col("ts"), F.col("temperature"))),
        F.when(~high, F.struct(F.col("seq"), F.lit("low").alias("branch"), F.col("id"),
                               F.col("ts"), F.col("temperature"))),
        F.when(~high, F.struct(F.col("seq"), F.lit("low_temp").alias("branch"),
                               F.lit(None).cast("string").alias("id"),
                               F.lit(None).cast("bigint").alias("ts"), F.col("temperature"))),
    ])


def write_outputs(routed: DataFrame, folder: str, column: str = "branch") -> None:
    """Write each branch of a routed frame to its own folder, ``<folder>/<column>=<name>``.

    All folders are filled in one pass over the input.  A branch without rows has no folder.
    """
    routed.write.partitionBy(column).parquet(folder)


def select_where(readings: DataFrame, sensor_id: str = "sensor_1") -> DataFrame:
    """seq, id and temperature of every reading of one sensor (exact match)."""
    return readings.select("seq", "id", "temperature").where(F.col("id") == F.lit(sensor_id))


SELECT_WHERE_SPARK_SQL = "SELECT seq, id, temperature FROM {view} WHERE id = '{sensor}'"


def select_where_sql(readings: DataFrame, sensor_id: str = "sensor_1", view: str = "readings") -> DataFrame:
    """The same query through ``spark.sql`` on a temporary view."""
    readings.createOrReplaceTempView(view)
    safe = sensor_id.replace("'", "''")
    return readings.sparkSession.sql(SELECT_WHERE_SPARK_SQL.format(view=view, sensor=safe))


def filter_prefix(lines: DataFrame, prefix: str = "sensor_1") -> DataFrame:
    """Distinct messages whose value starts with ``prefix`` (literal, case-sensitive).

    Copies of a message are identical rows, so the filter runs first (and is
    pushed into the Parquet scan) and only matching rows are deduplicated.
    """
    matching = lines.filter(F.col("value").startswith(F.lit(prefix)))
    return distinct_messages(matching).select("kafka_partition", "msg_offset", "value")


def line_length(lines: DataFrame) -> DataFrame:
    """Length of each distinct message in UTF-16 code units."""
    return distinct_messages(lines).select("kafka_partition", "msg_offset",
                                           utf16_length("value").alias("length"))


def flatmap_fields(lines: DataFrame) -> DataFrame:
    """One row per comma-separated field of each distinct message."""
    return (distinct_messages(lines)
            .select("kafka_partition", "msg_offset",
                    F.posexplode(split_keep_inner("value", ",")).alias("position", "field")))
