"""The training-data jobs over the tables of a folder, each ``(spark, data_dir) -> DataFrame``.

Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import bpe_codec, decontamination, embedding_dedup, license_scan, line_dedup, ngram_join, piece_codec, sharding, token_alignment, token_counts, token_files, toxicity
from streamlens.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight with near-equal bytes, and its place there."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without later copies of line runs of 50 words or more."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the bytes decoded from them."""
    return bpe_codec.round_trip(read_table(spark, data_dir, "documents"), bpe_codec.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 2,048 tokens."""
    return token_counts.length_report(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates by word shingles."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents")).drop("own", "group_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's near-duplicates of the same label."""
    return embedding_dedup.near_vectors(read_table(spark, data_dir, "embeddings"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text."""
    return decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("own")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's token ids stand in the token files, with their checksum."""
    return token_files.stored_ids(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from a lexicon learned on the labels."""
    return toxicity.label_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and digest of the text decoded from them."""
    return piece_codec.round_trip(read_table(spark, data_dir, "documents"), piece_codec.read_model(tokenizer_file("piece_bpe_32k.model")))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common those overlaps are."""
    definition = Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    return token_alignment.report(read_table(spark, data_dir, "documents"), definition, piece_codec.read_model(tokenizer_file("piece_bpe_32k.model")))


def changed_texts(docs: DataFrame) -> DataFrame:
    """Cleaned documents: those left empty go, and n_chars, if there, follows the text."""
    kept = docs.where(~((F.col("lines_deleted") > 0) & (F.col("text") == "")))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("lines_deleted") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return kept.drop("lines_deleted")
