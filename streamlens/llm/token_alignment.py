"""Which tokens of two tokenizers cover the same bytes of a text.

Both token sequences spell the same bytes, so each token has a range.  For every token
start an as-of merge, keyed by document, finds the other side's token that covers it.
Both directions together give all overlapping pairs.  Where tokens of both sides end at
one byte a group closes: the smallest stretches that both cut alike.

How common a pair is in the corpus is counted in documents.  A block of documents sends
each of its pairs once, with the number of its documents that hold it, and gets the
corpus count back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamlens.llm import piece_codec, token_files
from streamlens.llm.packing import packed, unpacked
from streamlens.llm.pretokens import chunks, cut_marks
from streamlens.llm.rows import column, opened, sealed
from streamlens.llm.stored import stored
from streamlens.llm.word_ids import WordIds

#: Characters of the documents that form a block, unless one document has more.
BLOCK_CHARS = 2_000_000


class Tokens(NamedTuple):
    """The tokens of some texts, one text after another."""

    ids: np.ndarray
    texts: np.ndarray  # where each text's tokens start, and their total
    starts: np.ndarray  # the byte at which each token starts, counted over all texts


@lru_cache(maxsize=2)
def byte_sizes(definition: str) -> np.ndarray:
    """How many bytes each id of a byte-level tokenizer stands for."""
    vocabulary = token_files.tokenizer(definition).get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, i in vocabulary.items():
        sizes[i] = len(token)  # one character for each byte
    return sizes


@lru_cache(maxsize=2)
def byte_level_words(definition: str) -> WordIds:
    own = token_files.tokenizer(definition)
    return WordIds(lambda words: [e.ids for e in own.encode_batch_fast(words, add_special_tokens=False)], lambda codes: cut_marks(codes, True))


@lru_cache(maxsize=2)
def piece_sizes(model: bytes) -> np.ndarray:
    """How many bytes each piece stands for."""
    spelled = piece_codec.pieces(model).spelled
    sizes = np.zeros(max(spelled) + 1, np.int64)
    sizes[list(spelled)] = [len(b) for b in spelled.values()]
    return sizes


@lru_cache(maxsize=1)
def decimals(n: int) -> np.ndarray:
    """The numbers below ``n`` as text, followed by a comma, then by a bar, then by a semicolon."""
    return np.array([f"{i}{mark}" for mark in ",|;" for i in range(n)], dtype=object)


def tokens(ids: np.ndarray, texts: np.ndarray, sizes: np.ndarray) -> Tokens:
    own = sizes[ids]
    return Tokens(ids, texts, np.cumsum(own) - own)


def both_sides(texts: list[str], definition: str, model: bytes) -> tuple[Tokens, Tokens]:
    """The tokens of each text after one blank, by the byte-level tokenizer and by the piece model.

    A text that holds the sign by which pieces spell a blank gets none, since the
    pieces would not give it back.
    """
    texts = ["" if piece_codec.BLANK in t else t for t in texts]
    return (tokens(*byte_level_words(definition).of([" " + t if t else "" for t in texts]), byte_sizes(definition)),
            tokens(*piece_codec.text_ids(texts, model), piece_sizes(model)))


def covering(of: Tokens, by: Tokens) -> np.ndarray:
    """For each token start of one side the place of the other side's token that covers it."""
    left, right = (pd.DataFrame({"at": side.starts, "document": np.repeat(np.arange(len(side.texts) - 1), np.diff(side.texts))}) for side in (of, by))
    return pd.merge_asof(left, right.assign(place=np.arange(len(right))), on="at", by="document")["place"].to_numpy(np.int64)


def group_texts(a: Tokens, b: Tokens, a_opens: np.ndarray, b_opens: np.ndarray) -> list[str]:
    """Each text's groups, as ``a1,a2|b1;a3|b2,b3``; ``*_opens``: whether a token starts a group."""
    n = int(max(a.ids.max(initial=0), b.ids.max(initial=0))) + 1
    a_first, b_first = np.flatnonzero(a_opens), np.flatnonzero(b_opens)
    a_group, b_group = np.cumsum(a_opens) - 1, np.cumsum(b_opens) - 1
    out = np.empty(len(a.ids) + len(b.ids), dtype=object)
    out[np.arange(len(a.ids)) + b_first[a_group]] = decimals(n)[a.ids + n * np.append(a_opens[1:], True)[: len(a.ids)]]
    out[np.arange(len(b.ids)) + np.append(a_first[1:], len(a.ids))[b_group]] = decimals(n)[b.ids + 2 * n * np.append(b_opens[1:], True)[: len(b.ids)]]
    ends = a.texts + b.texts
    return ["".join(out[x:y])[:-1] for x, y in zip(ends[:-1], ends[1:], strict=True)]


def align(docs: DataFrame, definition: str, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` without the text, with its alignment under two tokenizers.

    definition: the JSON text of a byte-level tokenizer, whose special tokens count
    as plain text (side A).  model: a piece model that spells unknown characters as
    bytes (side B).

    New columns: n_a, n_b, n_groups, n_links (overlapping pairs of tokens), groups
    (the ids of both sides group by group, as ``a1,a2|b1;a3|b2,b3``), and for
    :func:`count_links` block, pairs, links and uses.  A text that is null or empty, or
    that the pieces can't spell, has no tokens and an empty ``groups``.  Rows come out
    one for one; a column named like a new one gives way to it.
    """
    source = sealed(docs)
    body = column(docs, text)

    def aligned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        for frame in frames:
            at = 0
            for part in chunks(frame[body].fillna("").tolist(), BLOCK_CHARS):
                yield frame.iloc[at : at + len(part)].drop(columns=body).assign(**one_block(part), block=block)
                at, block = at + len(part), block + 1

    def one_block(texts: list[str]) -> dict:
        a, b = both_sides(texts, definition, model)
        b_of_a, a_of_b = covering(a, b), covering(b, a)
        a_opens, b_opens = a.starts == b.starts[b_of_a], b.starts == a.starts[a_of_b]
        rest = np.flatnonzero(~b_opens)  # a shared start gives the same pair in both directions
        left = np.concatenate([np.arange(len(a.ids)), a_of_b[rest]])
        pair = a.ids[left].astype(np.int64) << 32 | b.ids[np.concatenate([b_of_a, rest])]
        document = np.searchsorted(a.texts, left, side="right") - 1
        code, pairs = pd.factorize(pair)
        held, uses = np.unique(document * max(len(pairs), 1) + code, return_counts=True)
        document, code = np.divmod(held, max(len(pairs), 1))
        ends = np.searchsorted(document, np.arange(len(texts) + 1))
        in_documents = np.bincount(code, minlength=len(pairs)).astype(np.int64)
        spans = list(zip(ends[:-1], ends[1:], strict=True))
        return {
            "n_a": np.diff(a.texts), "n_b": np.diff(b.texts), "n_groups": np.diff(np.append(0, np.cumsum(a_opens))[a.texts]),
            "n_links": np.diff(np.append(0, np.cumsum(uses))[ends]), "groups": group_texts(a, b, a_opens, b_opens),
            "pairs": [np.stack([pairs, in_documents]).tobytes() if i == 0 else None for i in range(len(texts))],
            "links": [packed(code[x:y]) for x, y in spans], "uses": [packed(uses[x:y]) for x, y in spans], "n_distinct": np.diff(ends)}

    new = StructType.fromDDL("n_a long, n_b long, n_groups long, n_links long, groups string, block long, pairs binary, links binary, uses binary, n_distinct long").fields
    kept = [f for f in source.schema.fields if f.name != body]
    return opened(source.mapInPandas(aligned, StructType([*kept, *new])), docs, [f.name for f in new])


def pair_counts(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs of every block (a, pair, block, code), and of the corpus (pair, documents, best: no pair of its a is in more)."""

    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block, data in zip(frame["block"], frame["pairs"], strict=True):
                pairs, n = np.frombuffer(data, np.int64).reshape(2, -1)
                yield pd.DataFrame({"pair": pairs, "n": n, "block": block, "code": np.arange(len(pairs), dtype=np.int32)})

    every = aligned.where("pairs is not null").select("block", "pairs").mapInPandas(listed, "pair long, n long, block long, code int")
    counts = every.groupBy("pair").agg(F.sum("n").alias("documents")).withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))  # a row for each id of the vocabulary at most
    return every.drop("n"), counts.join(F.broadcast(most), "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def count_links(aligned: DataFrame) -> DataFrame:
    """What :func:`align` gave (less columns, if not needed), with how common each document's links are.

    A pair's count is the number of documents in which it is linked.  count_sum adds
    it up over the document's links; n_best counts the links whose pair has the
    highest count of all pairs with the same side-A token, ties included.
    """
    table = stored(aligned, "alignments")
    every, counts = pair_counts(table)
    known = every.join(counts, "pair").select("block", "code", "documents", "best")
    inner = ["block", "pairs", "links", "uses", "n_distinct"]
    rows = sealed(table)
    names = {column(table, c): c for c in inner}
    schema = StructType([*(f for f in rows.schema.fields if f.name not in names), *StructType.fromDDL("n_best long, count_sum long").fields])

    def summed(docs: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.rename(columns=names)
        documents, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        documents[pairs["code"]], best[pairs["code"]] = pairs["documents"], pairs["best"]
        found = [(unpacked(x, n).astype(np.int64), unpacked(u, n).astype(np.int64)) for x, u, n in zip(docs["links"], docs["uses"], docs["n_distinct"].astype(int), strict=True)]
        return docs.drop(columns=inner).assign(n_best=[int(best[x] @ u) for x, u in found], count_sum=[int(documents[x] @ u) for x, u in found])

    joined = rows.groupBy(F.col(column(table, "block")).cast("long").alias("block")).cogroup(known.groupBy("block")).applyInPandas(summed, schema)
    return opened(joined, table, ["n_best", "count_sum"])


def report(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Per document: doc_id, the sizes of its alignment, how common its links are, and a digest of its groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    slim = align(docs.select("doc_id", "text"), definition, model).withColumn("groups_sha256", digest).drop("groups")
    return count_links(slim).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
