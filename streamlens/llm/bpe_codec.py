"""Byte-level BPE encoding and decoding of whole corpora, without moving any text.

The texts are cut into pre-tokens.  A worker merges each pre-token when it first
meets it and remembers its ids, so documents are encoded where they are read.
Decoding looks every id up in the token-byte table.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamlens.llm.pretokens import chunks, cut_marks
from streamlens.llm.rows import column, opened, sealed
from streamlens.llm.word_ids import WordIds

#: The split pattern of the rank files' tokenizers.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of the documents that are encoded at once, unless one text is longer.
BLOCK_CHARS = 4_000_000


def read_ranks(path: str) -> bytes:
    """The rank file as it is: one line ``base64-token rank`` for each token."""
    return Path(path).read_bytes()


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> dict[int, bytes]:
    """The token-byte table: the bytes that each id stands for."""
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={t: i for i, t in token_bytes(ranks).items()}, special_tokens={})


@lru_cache(maxsize=2)
def words(ranks: bytes) -> WordIds:
    """The ids of the words that this worker has merged."""
    own = encoding(ranks)
    return WordIds(lambda fresh: [own.encode_ordinary(w) for w in fresh], lambda codes: cut_marks(codes, True))


def encode(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Each row's columns but the text, with ``n_tokens`` and ``token_ids``.

    token_ids: the ids as little-endian unsigned 32-bit integers.  The ids equal
    those of encoding each whole text alone, without special tokens.  A null or
    empty text has no tokens.  Rows are never merged: repeated rows and null or
    repeated keys come out as often as they came in.
    """
    source = sealed(docs)
    body = column(docs, text)
    kept = [f for f in source.schema.fields if f.name != body]

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = 0
            for part in chunks(frame[body].fillna("").tolist(), BLOCK_CHARS):
                ids, begins = words(ranks).of(part)
                own = [ids[a:b].astype("<u4").tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)]
                yield frame.iloc[at : at + len(part)].drop(columns=body).assign(n_tokens=np.diff(begins), token_ids=own)
                at += len(part)

    done = source.mapInPandas(encoded, StructType([*kept, *StructType.fromDDL("n_tokens long, token_ids binary").fields]))
    return opened(done, docs, ["n_tokens", "token_ids"])


def decode(encoded: DataFrame, ranks: bytes, ids: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its ids stand for; null ids give none.

    The token-byte table has one entry for each id of the vocabulary, so every
    task holds it whole.  An id outside the vocabulary stops the job.
    """
    source = sealed(encoded)
    own = column(encoded, ids)

    def spelled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = token_bytes(ranks)
        for frame in frames:
            yield frame.assign(decoded=[b"".join(map(table.__getitem__, np.frombuffer(x or b"", "<u4").tolist())) for x in frame[own]])

    out = source.mapInPandas(spelled, StructType([*source.schema.fields, *StructType.fromDDL("decoded binary").fields]))
    return opened(out, encoded, ["decoded"])


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: doc_id, number of tokens, and digests of its ids and of the bytes decoded from them."""
    return decode(encode(docs.select("doc_id", "text"), ranks), ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
