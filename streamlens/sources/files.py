"""Readers for literal rows, folders of text files and headerless CSV tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

READING_CSV_SCHEMA = "id string, ts bigint, temperature double"


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Literal records as a table with a declared schema (for small fixed inputs)."""
    return spark.createDataFrame(list(rows), schema)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a text file, or of all files in a folder, with its exact number in the file.

    Columns: file_name, file_time, line_no (from 1), value.  A line ends at ``\\n`` and
    nowhere else, and a final newline adds no line.  A byte order mark that opens a file
    is not text.

    Large files are read in splits, by many tasks.  A first pass counts the lines of each
    split; the lines before a split and a line's place in it make the number.  Rows of a
    split follow one another in their task, so the place needs neither a sort nor a shuffle.
    The counts, one row for each split, go to all tasks, so that the lines stay where they are.
    """
    read = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_at"), "value")
    splits = read.groupBy("file_name", "_split").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).drop("_lines")
    number = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return read.join(F.broadcast(splits), ["file_name", "_split"]).select("file_name", "file_time", number.alias("line_no"), "value")


def text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every text file in a folder, as the text-lines table.

    Columns: line_id, file_name, file_time, line_no (1-based), value, as
    :func:`numbered_lines` reads them; line_id is a 64-bit hash of file name
    and line number, stable across reads.
    """
    return numbered_lines(spark, folder).select(F.xxhash64("file_name", "line_no").alias("line_id"), "*")


def csv_table(spark: SparkSession, path: str, schema: str = READING_CSV_SCHEMA,
              view: str | None = None, strict: bool = True) -> DataFrame:
    """A headerless CSV file or folder as a typed table, optionally registered as a view.

    ``strict`` fails the read on a malformed line, the way a typed parser
    would; otherwise malformed lines become nulls.
    """
    df = (spark.read.schema(schema).option("header", False)
          .option("mode", "FAILFAST" if strict else "PERMISSIVE").csv(path))
    if view:
        df.createOrReplaceTempView(view)
    return df


def csv_messages_table(messages: DataFrame, schema: str = READING_CSV_SCHEMA) -> DataFrame:
    """Topic messages holding one CSV row each, as a typed table (nulls for bad fields)."""
    parsed = F.from_csv(F.col("value"), schema, {"mode": "PERMISSIVE"})
    return messages.select("kafka_partition", "msg_offset", parsed.alias("r")).select(
        "kafka_partition", "msg_offset", "r.*")


def as_table(df: DataFrame, fields: dict[str, str] | None = None, view: str | None = None) -> DataFrame:
    """Pick and rename fields of a frame (``{new: old}``) and make it queryable by name."""
    out = df.select(*[F.col(old).alias(new) for new, old in fields.items()]) if fields else df
    if view:
        out.createOrReplaceTempView(view)
    return out
