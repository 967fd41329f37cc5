"""Headerless CSV lines into a folder, append only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.functions.render import double_text


def csv_lines(df: DataFrame, cols: list[str]) -> DataFrame:
    """One ``line`` per row: the columns joined by ``,``, doubles in JVM text form, no quoting."""
    parts = []
    for c in cols:
        dtype = df.schema[c].dataType.simpleString()
        parts.append(double_text(c) if dtype in ("double", "float") else F.col(c).cast("string"))
    return df.select(F.concat_ws(",", *parts).alias("line"))


def write_csv_lines(lines: DataFrame, path: str) -> None:
    """Append a batch of lines as text files (headerless CSV)."""
    if lines.isStreaming:
        raise ValueError("use start_csv_stream for a streaming frame")
    lines.select("line").write.mode("append").text(path)


def start_csv_stream(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream of lines to a folder.

    Append mode admits only rows that never change, so Spark refuses an
    updating aggregate (such as a running count) here before the job starts.
    """
    writer = (lines.select("line").writeStream.format("text").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path)
