"""Word splitting and counting over text lines and documents.

Words are the pieces of a line split on a single space, with inner empty
pieces kept and trailing ones dropped; tabs and punctuation belong to words
and nothing is normalised.  Counts use a partial-then-final aggregate, so a
very frequent word is pre-counted in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.text import split_keep_inner, split_lines
from streamlens.operators.ordered import Running, add_order_buckets, running


def tokenize(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per word: the ``keep`` columns, position (0-based) and word."""
    return lines.select(*keep, F.posexplode(split_keep_inner(value_col, " ")).alias("position", "word"))


def word_count(words: DataFrame) -> DataFrame:
    """Occurrences per distinct word."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def document_words(documents: DataFrame) -> DataFrame:
    """Words of document texts (one row per occurrence): texts split into lines, lines into words."""
    lines = documents.filter(F.col("text").isNotNull()).select(F.explode(split_lines("text")).alias("value"))
    return lines.select(F.explode(split_keep_inner("value", " ")).alias("word"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word in binary order, with rank.

    ``orderBy().limit()`` keeps only ``k`` rows per task before one final merge.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def running_word_count(lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """For every word occurrence, the count of that exact word so far.

    Occurrences are ordered by file (arrival time, then name), line number and
    position.  Frequent words are split across tasks.
    """
    words = tokenize(lines, keep=("line_id", "file_time", "file_name", "line_no"))
    order = ["file_time", "file_name", "line_no", "line_id", "position"]
    df = add_order_buckets(words, ["word"], order, buckets)
    out = running(df, ["word"], order, [Running("count", "sum", F.lit(1).cast("bigint"))])
    return out.select("line_id", "position", "word", "count")


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each file apart most: count in the file times ln(files / files with the word).

    The empty word is left out, and so are words that every file holds.  Scores are
    rounded to 6 decimals; ties go by word in binary order.
    """
    files = lines.agg(F.count_distinct("file_name")).scalar()
    counts = tokenize(lines, keep=("file_name",)).where("word <> ''").groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("count"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("count") * F.ln(files / F.col("files")), 6)).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("file_name").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("file_name", "rank", "word", "count", "files", "score")
