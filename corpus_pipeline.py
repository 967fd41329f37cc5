"""From raw documents to token ids: five stages, each a Parquet table that the next one reads.

Every stage takes (spark, docs, data_dir) and works on all documents that the one
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import bpe_codec, decontamination, line_dedup, ngram_join, toxicity
from streamlens.llm.queries import changed_texts, tokenizer_file
from streamlens.llm.stored import stored
from streamlens.sources.tables import read_table


def own() -> Column:
    """The hash by which the near-duplicate and benchmark stages name a document."""
    return F.xxhash64("doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score of one half or more go."""
    lexicon = toxicity.learn(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, lexicon).where("toxicity < 0.5").select(*docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Later copies of line runs of 50 words or more go; so do documents that held nothing else."""
    return changed_texts(line_dedup.dedup_lines(docs)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest doc_id stays; of its repeated rows, one."""
    groups = stored(ngram_join.near_duplicates(docs), "groups").where("n_shingles > 0")
    first = groups.groupBy("group_id").agg(F.min(F.struct("doc_id", "own")).alias("first")).select("group_id", F.col("first.own").alias("kept"))
    gone = groups.join(first, "group_id").where("own <> kept").select("own")
    return docs.withColumn("_own", own()).join(gone.withColumnRenamed("own", "_own"), "_own", "left_anti").dropDuplicates(["_own"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    found = decontamination.contamination(docs, read_table(spark, data_dir, "benchmark")).where("contaminated").select(F.col("own").alias("_own"))
    return docs.withColumn("_own", own()).join(found, "_own", "left_anti").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as token ids, with the text that they decode to."""
    ranks = bpe_codec.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    decoded = bpe_codec.decode(bpe_codec.encode(docs, ranks), ranks)
    return decoded.withColumn("text", F.col("decoded").cast("string")).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
