"""Jobs over text lines and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators import approx, words
from streamlens.plans.sql_snippets import java_split_sql, text_lines_sql
from streamlens.sources.tables import read_table, text_lines

_WORDS = java_split_sql("value", " ")


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text line split into words on single spaces, one row per word with its position."""
    return words.tokenize(text_lines(spark, data_dir))


TOKENIZE_WORDS_SQL = f"""SELECT line_id, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS position, unnest(ws) AS word
FROM (SELECT line_id, {_WORDS} AS ws FROM text_lines)"""


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all text lines."""
    return words.word_count(words.tokenize(text_lines(spark, data_dir)))


WORD_COUNT_BATCH_SQL = f"""SELECT word, count(*) AS count FROM (
  SELECT unnest({_WORDS}) AS word FROM text_lines) GROUP BY word"""


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The 20 most frequent words with rank and count (ties by word in binary order)."""
    counts = words.word_count(words.tokenize(text_lines(spark, data_dir)))
    return words.top_words(counts, k)


TOP_WORDS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_BATCH_SQL}) ORDER BY count DESC, word LIMIT 20"""


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The 20 most frequent words with estimated counts, from bounded heavy-hitter summaries."""
    return approx.heavy_hitters(words.tokenize(text_lines(spark, data_dir)), k=k)


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count over documents: texts split into lines, lines into words on single spaces."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return words.word_count(words.document_words(docs))


DOCUMENT_WORD_COUNT_SQL = f"""SELECT word, count(*) AS count FROM (
  SELECT unnest({java_split_sql('value', ' ')}) AS word FROM (
    SELECT unnest({text_lines_sql('text')}) AS value FROM documents WHERE text IS NOT NULL))
GROUP BY word"""


def file_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each text file the ten words that set it apart most from the other files."""
    return words.file_keywords(text_lines(spark, data_dir), k)


FILE_KEYWORDS_SQL = f"""WITH c AS (
  SELECT file_name, word, count(*) AS count FROM (SELECT file_name, unnest({_WORDS}) AS word FROM text_lines) WHERE word <> '' GROUP BY 1, 2),
s AS (SELECT *, round(count * ln((SELECT count(DISTINCT file_name) FROM text_lines) / files), 6) AS score
      FROM (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM c))
SELECT file_name, CAST(rank AS INTEGER) AS rank, word, count, files, score FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS rank FROM s WHERE score > 0) WHERE rank <= 10"""


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word occurrence, the count of that word so far in file, line and position order."""
    return words.running_word_count(text_lines(spark, data_dir))


WORD_COUNT_RUNNING_SQL = f"""SELECT line_id, position, word,
  row_number() OVER (PARTITION BY word ORDER BY file_time, file_name, line_no, position) AS count
FROM (SELECT line_id, file_time, file_name, line_no,
        CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS position, unnest(ws) AS word
      FROM (SELECT *, {_WORDS} AS ws FROM text_lines))"""


WORD_COUNT_RESUMABLE_SQL = WORD_COUNT_BATCH_SQL
