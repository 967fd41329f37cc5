"""Token ids in files: frequent tokens in one byte, rarer ones in more.

Ids are replaced by their rank in the corpus, most frequent first.  A rank takes
one to four bytes; its width stands in two bits of a separate stream of control
bytes, so a reader finds all widths of a block by one table lookup.

A set of token files is a folder with two Parquet tables, which Spark's committer
writes whole even when executors are lost:

* ``ranks``: rank, token_id, uses
* ``blocks``: part, before, doc_ids, lengths, control, data.  Blocks in the order
  of (part, before) hold the documents in ascending order of doc_id; ``before``
  counts the ids of the part that precede the block.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pandas as pd
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from streamlens.llm.packing import packed, unpacked
from streamlens.llm.pretokens import chunks, cut_marks
from streamlens.llm.word_ids import WordIds
from streamlens.session import checkpoint_path

#: Characters cut into words at once.
BLOCK_CHARS = 4_000_000
#: Words whose ids a Python worker still has when its memory starts afresh, and their longest.
KEPT_WORDS, KEPT_CHARS = 50_000, 64
#: Ids of the documents that share a block, unless one document has more.
BLOCK_IDS = 1_000_000
#: The four widths that a control byte stands for.
WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.int64) + 1


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_str(definition)


@lru_cache(maxsize=2)
def merger(definition: str) -> tokenizers.Tokenizer:
    """The tokenizer without its splitting: it takes single words, a character for each byte."""
    own = tokenizers.Tokenizer.from_str(definition)
    own.pre_tokenizer = pre_tokenizers.Sequence([])
    return own


@lru_cache(maxsize=1)
def byte_characters() -> dict[int, int]:
    """The character by which byte-level vocabularies spell each byte: its own if that is visible, else one from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + i for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def kept_words(definition: str) -> dict[str, bytes]:
    """The words that this worker merged first, with their ids."""
    return {}


def word_ids(words: Sequence[str], definition: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words one after another, and where each word's start."""
    kept = kept_words(definition)
    fresh = [w for w in words if w not in kept]
    spelled = [w.encode().decode("latin-1").translate(byte_characters()) for w in fresh]
    merged = {w: array("I", e.ids).tobytes() for w, e in zip(fresh, merger(definition).encode_batch_fast(spelled, add_special_tokens=False), strict=True)}
    lists = [merged[w] if w in merged else kept[w] for w in words]
    kept.update(islice(((w, ids) for w, ids in merged.items() if len(w) <= KEPT_CHARS), max(KEPT_WORDS - len(kept), 0)))
    return np.frombuffer(b"".join(lists), np.uint32), np.cumsum([0, *map(len, lists)]) // 4


@lru_cache(maxsize=1)
def text_words(definition: str) -> WordIds:
    """The ids of the words that this worker has met, in flat arrays."""

    def lists(words: list[str]) -> list[list[int]]:
        ids, starts = (x.tolist() for x in word_ids(words, definition))
        return [ids[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]

    return WordIds(lists, lambda codes: cut_marks(codes, True))


def coded(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of some ranks."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    four = np.zeros((-(-len(ranks) // 4), 4), np.uint8)
    four.ravel()[: len(ranks)] = extra
    control = four[:, 0] | four[:, 1] << 2 | four[:, 2] << 4 | four[:, 3] << 6
    return control.astype(np.uint8).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]].tobytes()


def decoded(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that :func:`coded` made the bytes of."""
    widths = WIDTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    at = np.cumsum(widths) - widths
    values = np.frombuffer(data, np.uint8).astype(np.uint32)
    out = values[at]
    for i in (1, 2, 3):
        more = np.flatnonzero(widths > i)
        out[more] |= values[at[more] + i] << np.uint32(8 * i)
    return out


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = 0) -> None:
    """Encode each whole text, append ``end_id``, and write the ids to ``path``, a folder not yet there.

    docs: doc_id and text.  definition: the JSON text of a byte-level tokenizer;
    its special tokens inside texts count as such.  A null or empty text has
    the end id alone.  Rows with one doc_id stay apart, ordered by their text.
    """
    spark = docs.sparkSession
    special = [t.content for t in tokenizer(definition).get_added_tokens_decoder().values()]
    n_ids = max(end_id, *tokenizer(definition).get_vocab().values()) + 1

    def encode(texts: list[str]) -> Iterator[np.ndarray]:
        own = tokenizer(definition)
        ids, begins = text_words(definition).of(texts)
        for i, text in enumerate(texts):
            if any(s in text for s in special):
                yield np.array([*own.encode(text, add_special_tokens=False).ids, end_id], np.uint32)
            else:
                yield np.append(ids[begins[i] : begins[i + 1]], np.uint32(end_id))

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before = TaskContext.get().partitionId(), 0
        for frame in frames:
            at = 0
            for texts in chunks(frame["text"].fillna("").tolist(), BLOCK_CHARS):
                ids = list(encode(texts))
                sizes = np.array([len(x) for x in ids], np.int64)
                uses = packed(np.bincount(np.concatenate(ids), minlength=n_ids))
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[at : at + len(texts)], "part": part, "before": before + np.cumsum(sizes) - sizes, "n": sizes,
                    "ids": [packed(x) for x in ids], "uses": [uses, *[None] * (len(ids) - 1)]})
                at, before = at + len(texts), before + int(sizes.sum())

    def used(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_ids, np.int64)
        for frame in frames:
            for data in frame["uses"]:
                total += unpacked(data, n_ids)
        ids = np.flatnonzero(total)
        yield pd.DataFrame({"token_id": ids.astype(np.int32), "uses": total[ids]})

    plain_path = checkpoint_path(spark, "token-files", uuid.uuid4().hex)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(encoded, "doc_id string, part int, before long, n long, ids binary, uses binary").write.parquet(plain_path)
    plain = spark.read.parquet(plain_path)

    uses = plain.select("uses").where("uses is not null").mapInPandas(used, "token_id int, uses long").groupBy("token_id").agg(F.sum("uses").alias("uses")).toPandas()  # a row for each token of the vocabulary at most
    uses = uses.sort_values(["uses", "token_id"], ascending=[False, True]).reset_index(drop=True)
    spark.createDataFrame(uses.assign(rank=np.arange(len(uses), dtype=np.int32)), "token_id int, uses long, rank int").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(int(uses["token_id"].max()) + 1 if len(uses) else 1, np.uint32)
    rank_of[uses["token_id"].to_numpy()] = np.arange(len(uses))

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, own in frame.groupby("part"):
                own = own.sort_values("before")
                group = (own["before"] // BLOCK_IDS).to_numpy()
                follows = np.append(True, own["before"].to_numpy()[1:] != (own["before"] + own["n"]).to_numpy()[:-1])
                for _, rows in own.groupby(np.cumsum(follows | np.append(False, group[1:] != group[:-1]))):
                    control, data = coded(rank_of[np.concatenate([unpacked(x, n) for x, n in zip(rows["ids"], rows["n"], strict=True)])])
                    yield pd.DataFrame({"part": [part], "before": [rows["before"].iloc[0]], "doc_ids": [rows["doc_id"].tolist()], "lengths": [rows["n"].tolist()], "control": [control], "data": [data]})

    plain.drop("uses").mapInPandas(blocks, "part int, before long, doc_ids array<string>, lengths array<long>, control binary, data binary").write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and token_ids (little-endian unsigned 32-bit)."""
    ranks = spark.read.parquet(f"{path}/ranks").toPandas().sort_values("rank")  # as long as the vocabulary at most
    token_of = ranks["token_id"].to_numpy().astype("<u4")
    blocks = spark.read.parquet(f"{path}/blocks")
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    before_part = blocks.groupBy("part").agg(F.sum(size).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("part_start"))

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for b in frame.itertuples():
                lengths = np.asarray(b.lengths, np.int64)
                ends = np.cumsum(lengths)
                ids = token_of[decoded(b.control, b.data, int(ends[-1]))]
                yield pd.DataFrame({
                    "doc_id": list(b.doc_ids), "part": b.part, "start": b.before + ends - lengths, "n_tokens": lengths,
                    "token_ids": [ids[e - n : e].tobytes() for e, n in zip(ends, lengths, strict=True)]})

    docs = blocks.mapInPandas(documents, "doc_id string, part int, start long, n_tokens long, token_ids binary")
    before_part = F.broadcast(before_part)  # a row for each partition
    return docs.join(before_part, "part").select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("start") + F.col("part_start")).alias("start"), "n_tokens", "token_ids")


def stored_ids(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the ids of ``docs`` to the shared checkpoint folder and read them back.

    Per document: doc_id, start, n_tokens (end id included) and the checksum of its ids.
    """
    path = checkpoint_path(docs.sparkSession, "token-files", uuid.uuid4().hex)
    write_token_files(docs, Path(tokenizer_path).read_text(encoding="utf-8"), path)
    return read_token_files(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
