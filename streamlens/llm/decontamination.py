"""Benchmark passages in training documents, found by a positional inverted index.

A passage is a window of consecutive words of a benchmark item.  Its rarest word
in the corpus is its anchor.  The index stores, for every place of an anchor in the
documents, the words around it, so one join on the anchor lines up the posting lists
of all words of the passage at their offsets.  Where the words agree in place, the
phrase occurs; where they are merely all about, it is a proximity match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.hashed_words import NOT_LETTERS, hashed
from streamlens.llm.stored import stored

#: Words of a window.
WINDOW = 10
#: Hash buckets in which corpus frequencies are counted, and bits that mark anchors: fixed sizes, whatever the tables hold.
FREQUENCY_BUCKETS = 1 << 18
ANCHOR_BITS = 1 << 24
#: Share of an item's words around an anchor that a proximity match holds, in any order.
NEAR = 0.8
#: Stand for places before and after a text; no word has these hashes.
NO_WORD, NO_ITEM_WORD = 0, 1


def frequencies(docs: DataFrame) -> np.ndarray:
    """How often the words of each hash bucket occur in all texts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FREQUENCY_BUCKETS, np.int64)
        for frame in frames:
            for _, words, _ in hashed(frame["text"], NOT_LETTERS):
                total += np.bincount((words & np.uint64(FREQUENCY_BUCKETS - 1)).astype(np.int64), minlength=FREQUENCY_BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used.astype(np.int32), "n": total[used]})

    out = np.zeros(FREQUENCY_BUCKETS, np.int64)
    rows = docs.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # FREQUENCY_BUCKETS rows at most
    out[rows["bucket"]] = rows["n"]
    return out


def around(words: np.ndarray, starts: np.ndarray, places: np.ndarray, nothing: int) -> np.ndarray:
    """For each place the hashes of the words WINDOW - 1 before to WINDOW - 1 after it, within its own text."""
    text = np.searchsorted(starts, places, side="right") - 1
    at = places[:, None] + np.arange(1 - WINDOW, WINDOW)
    inside = (at >= starts[text][:, None]) & (at < starts[text + 1][:, None])
    return np.where(inside, words[np.clip(at, 0, len(words) - 1)], np.uint64(nothing))


def anchors(items: DataFrame, frequency: np.ndarray) -> DataFrame:
    """The rarest word of every window of every item: term, item_id, the words around it, and how many must agree."""

    def rarest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first, words, starts in hashed(frame["text"], NOT_LETTERS):
                uses = frequency[(words & np.uint64(FREQUENCY_BUCKETS - 1)).astype(np.int64)]
                own, places = [], []
                for i, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
                    found = {s + int(uses[s : min(s + WINDOW, b)].argmin()) for s in range(a, max(a + 1, b - WINDOW + 1))} if b > a else ()
                    places += sorted(found)
                    own += [i] * len(found)
                if places:
                    at = np.array(places)
                    need = np.minimum(np.diff(starts)[own], WINDOW)
                    yield pd.DataFrame({
                        "term": words[at].view(np.int64), "item_id": frame["item_id"].iloc[first + np.array(own)].to_numpy(),
                        "item_words": [x.tobytes() for x in around(words, starts, at, NO_ITEM_WORD)], "need": need.astype(np.int32)})

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInPandas(rarest, f"term long, item_id {kind}, item_words binary, need int")


def matched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Posting and item side by side: how far their words agree around the anchor."""
    for frame in frames:
        if not len(frame):
            continue
        doc = np.frombuffer(b"".join(frame["doc_words"]), np.uint64).reshape(len(frame), -1)
        item = np.frombuffer(b"".join(frame["item_words"]), np.uint64).reshape(len(frame), -1)
        same = doc == item
        left = np.cumprod(same[:, WINDOW - 2 :: -1], axis=1).sum(axis=1)
        right = np.cumprod(same[:, WINDOW:], axis=1).sum(axis=1)
        phrase = left + right + 1 >= frame["need"].to_numpy()
        real = item != NO_ITEM_WORD
        there = np.zeros(len(frame), np.int64)
        for j in range(item.shape[1]):
            there += real[:, j] & (doc == item[:, j : j + 1]).any(axis=1)
        near = ~phrase & (there >= NEAR * real.sum(axis=1)) & (there >= np.minimum(frame["need"].to_numpy(), WINDOW))
        out = frame.drop(columns=["doc_words", "item_words", "need", "term"]).assign(
            kind=np.where(phrase, "phrase", "proximity"), first_word=frame["place"] - left, last_word=frame["place"] + right)
        yield out[phrase | near].drop(columns="place")


def find_passages(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All texts of ``docs`` (doc_id, text) searched for every window of ``items`` (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
    A window is WINDOW words, or a whole item of fewer.  Returns the documents
    (doc_id, own, n_words; own tells texts under one id apart) and their matches
    (doc_id, own, item_id, kind, first_word, last_word).  Texts that are null or
    without words match nothing; so do such items.
    """
    frequency = frequencies(docs)
    index = stored(anchors(items, frequency), "benchmark-anchors")

    def bits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"bit": np.unique(frame["term"].to_numpy().view(np.uint64) % np.uint64(ANCHOR_BITS)).astype(np.int32)})

    marked = np.zeros(ANCHOR_BITS, bool)
    marked[index.select("term").mapInPandas(bits, "bit int").distinct().toPandas()["bit"]] = True  # ANCHOR_BITS rows at most
    flags = np.packbits(marked, bitorder="little")

    def postings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first, words, starts in hashed(frame["text"], NOT_LETTERS):
                rows = slice(first, first + len(starts) - 1)
                bit = words % np.uint64(ANCHOR_BITS)
                places = np.flatnonzero(flags[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                text = np.searchsorted(starts, places, side="right") - 1
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[rows], "own": frame["own"].iloc[rows], "n_words": np.diff(starts)}).assign(term=None, place=None, doc_words=None)
                for a in range(0, len(places), 100_000):
                    at, of = places[a : a + 100_000], text[a : a + 100_000]
                    yield pd.DataFrame({
                        "doc_id": frame["doc_id"].iloc[first + of], "own": frame["own"].iloc[first + of], "n_words": None,
                        "term": words[at].view(np.int64), "place": at - starts[of],
                        "doc_words": [x.tobytes() for x in around(words, starts, at, NO_WORD)]})

    own = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("own"))
    rows = stored(own.mapInPandas(postings, "doc_id string, own long, n_words long, term long, place long, doc_words binary"), "postings")
    item = items.schema["item_id"].dataType.simpleString()
    matches = rows.where("term is not null").drop("n_words").join(index, "term").mapInPandas(
        matched, f"doc_id string, own long, item_id {item}, kind string, first_word long, last_word long")
    doc_id = F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    return rows.where("term is null").select(doc_id, "own", "n_words"), matches.withColumn("doc_id", doc_id)


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document what it holds of the benchmark.

    doc_id; n_words; n_hit, its words inside occurring windows; n_items and
    items_sha256, the items those belong to (their ids as sorted strings, joined by
    commas); n_near, items with proximity matches alone; contaminated; and own.
    """
    every, matches = find_passages(docs, items)
    phrase = F.col("kind") == "phrase"
    spans = matches.groupBy("own", "doc_id").agg(
        F.sort_array(F.collect_set(F.when(phrase, F.struct("first_word", "last_word")))).alias("spans"),
        F.sort_array(F.collect_set(F.when(phrase, F.col("item_id").cast("string")))).alias("items"),
        F.collect_set(F.when(~phrase, F.col("item_id").cast("string"))).alias("near"))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("reach"))
    covered = F.aggregate("spans", none, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["last_word"] - F.greatest(s["first_word"] - 1, a["reach"]))).alias("n"), F.greatest(a["reach"], s["last_word"]).alias("reach")))["n"]
    hits = spans.select(F.col("own").alias("_own"), F.col("doc_id").alias("_doc"), covered.alias("n_hit"), "items", F.size(F.array_except("near", "items")).alias("n_near"))
    joined = every.join(hits, (F.col("own") == F.col("_own")) & F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
    items_of = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return joined.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items_of).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_of, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"), "own")
