"""Near-duplicate documents: an exact Jaccard join of word shingles through parity sketches.

A document is the set of its distinct shingles.  The range of shingle hashes is cut
into parts, and the shingles in a part are combined by exclusive or: the sketch.
Every part in which two sketches differ holds a shingle that one document lacks, so
the number of differing parts is at most the size of the symmetric difference.  Similar
documents have a small one; with more parts than that, some part must be equal
(the pigeonhole principle).  Sizes fall into bands, each with its own number of parts.

1.  All sketches of the corpus are compared part by part, as packed sorted numbers.  A
    document that shares fewer parts than a similar one would is done with: most are.
2.  Of the others, one document for each distinct set is joined on equal parts.
    One of each part's documents is compared with all others; then documents that
    share a part and aren't connected yet are compared, unless shingles that no other
    document has, or a second sketch of single bits, rule them out.
3.  Every pair is verified on the whole sets, and links become components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import components
from streamlens.llm.hashed_words import BLANKS, hashed
from streamlens.llm.packing import packed, unpacked
from streamlens.llm.pretokens import BASE, mixed
from streamlens.llm.rows import small_batches
from streamlens.llm.stored import stored

#: Words of a shingle, and the least similarity of a link in hundredths.
SHINGLE = 5
PERCENT = 75
#: Bits of the sketch that rules out pairs before their sets are read.
PARITY_BITS = 1024
#: Owner of a part that several documents of one block share.
SEVERAL = 0xFFFFFFFF
#: Bytes of text whose keys share a slot.
SLOT_BYTES = 64_000_000
#: Bits of a part's key besides its slot.
KEY_BITS = 40


class Band(NamedTuple):
    least: int  # smallest size
    most: int  # largest size
    parts: int


@lru_cache(maxsize=1)
def bands() -> list[Band]:
    """Size bands so wide that a set's similar sets lie in its own band or a neighbouring one."""
    out, least = [], 1
    while least < 1 << 40:
        most = -(-100 * least // PERCENT) - 1 if least > 3 else least
        differ = most_different(most, most * 100 // PERCENT)
        parts = differ + 1
        while parts < 4 * least and parts - differ <= (empty := parts * math.exp(-least / parts)) + 2 * math.sqrt(empty):
            parts += max(1, parts // 50)
        out.append(Band(least, most, parts))
        least = most + 1
    return out


def most_different(a: int, b: int) -> int:
    """The largest symmetric difference of similar sets of sizes a and b."""
    return (a + b) * (100 - PERCENT) // (100 + PERCENT)


@lru_cache(maxsize=1)
def band_starts() -> np.ndarray:
    return np.array([b.least for b in bands()])


def shingles(words: np.ndarray) -> np.ndarray:
    """The sorted distinct shingle hashes of one document's words; fewer words than a shingle are one shingle."""
    if not len(words):
        return words
    if len(words) < SHINGLE:
        words = np.concatenate([words, np.full(SHINGLE - len(words), 1, np.uint64)])
    n = len(words) - SHINGLE + 1
    total = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        total = total * np.uint64(BASE) + words[i : i + n]
    return np.unique(mixed(total))


def sketch(own: np.ndarray, level: int) -> tuple[np.ndarray, int]:
    """The keys of a set's parts at one band, and how many parts are empty.

    Equal empty parts say little, so they have no key, unless so many are empty
    that two such sets may be similar and share no other part.
    """
    parts = bands()[level].parts
    part = ((own >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
    used, value = part[starts], np.bitwise_xor.reduceat(own, starts)
    differ = most_different(bands()[level].most, bands()[level].most * 100 // PERCENT)
    n_empty = parts - len(used)
    if n_empty >= parts - differ:
        empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), used)
        used, value = np.concatenate([used, empty]), np.concatenate([value, np.zeros(len(empty), np.uint64)])
    return mixed(value ^ mixed(used + np.uint64(level << 40) + np.uint64(1))), n_empty


def levels(size: int) -> list[int]:
    """The bands at which a set of this size is compared: its own, for larger partners, and the one below."""
    own = int(np.searchsorted(band_starts(), size, side="right")) - 1
    return [own, own - 1] if own else [own]


def least_shared(size: int, level: int, n_empty: int) -> int:
    """How many keys at a band a set shares at least with any similar set."""
    band = bands()[level]
    partner = size * 100 // PERCENT if size <= band.most else band.most
    return max(1, band.parts - most_different(size, partner) - n_empty)


def parities(own: np.ndarray) -> np.ndarray:
    """A set as bits, each the parity of the shingles that hash to it: sets differ in as many shingles as bits, or more."""
    return np.packbits(np.bincount((own & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS).astype(np.uint8) & 1).view(np.int64)


def set_id(own: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    return np.array([own.sum(dtype=np.uint64), mixed(own ^ np.uint64(BASE)).sum(dtype=np.uint64)]).tobytes()


def suspects(docs: DataFrame) -> DataFrame:
    """All documents (id, own, text) as (id, own, n_shingles, set_id, suspect); only suspects can have a similar one of another text.

    A block of documents sends the keys of its sketches, sorted and packed, to the
    slots that own them; a key shared within the block goes once.  Slots return how
    many keys of each document others share.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SLOT_BYTES))
    small_batches(docs.sparkSession)
    schema = "slot int, block long, id string, own long, place int, n_shingles long, set_id binary, need_0 int, need_1 int, n int, keys binary, owners binary"

    names = [field.split()[0] for field in schema.split(", ")]

    def keyed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        for frame in frames:
            ids, owns = frame["id"].to_numpy(), frame["own"].to_numpy()
            rows, keys, owners = [], [], []
            known: dict[bytes, int] = {}
            for first, words, starts in hashed(frame["text"], BLANKS):
                for i, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True), first):
                    own = shingles(words[a:b])
                    if not len(own):
                        rows.append((ids[i], owns[i], -1, 0, None, 0, 0))
                        continue
                    name, need = set_id(own), [0, 0]
                    if name not in known:
                        known[name] = i
                        for j, level in enumerate(levels(len(own))):
                            found, n_empty = sketch(own, level)
                            keys.append(found)
                            owners.append(np.full(len(found), 2 * i + j, np.uint32))
                            need[j] = least_shared(len(own), level, n_empty)
                    rows.append((ids[i], owns[i], known[name], len(own), name, *need))
            out = pd.DataFrame(rows, columns=["id", "own", "place", "n_shingles", "set_id", "need_0", "need_1"])
            yield out.assign(slot=np.arange(len(out)) % slots, block=block, n=None, keys=None, owners=None)[names]
            if keys:
                yield pd.DataFrame(packed_keys(np.concatenate(keys), np.concatenate(owners), block), columns=names)
            block += 1

    def packed_keys(keys: np.ndarray, owners: np.ndarray, block: int) -> Iterator[tuple]:
        slot = (keys >> np.uint64(KEY_BITS)) % np.uint64(slots)
        keys = keys & np.uint64((1 << KEY_BITS) - 1) | slot << np.uint64(KEY_BITS)
        order = np.argsort(keys, kind="stable")
        keys, owners = keys[order], owners[order]
        new = np.diff(keys, prepend=~keys[:1]) != 0
        group = np.cumsum(new) - 1
        several = np.bincount(group) > 1
        here = np.bincount(owners[several[group]], minlength=0)  # keys shared within the block
        who = np.flatnonzero(here)
        yield (block % slots, block, None, 0, None, None, None, None, None, len(who), packed(who), packed(here[who]))
        keys, owners = keys[new], np.where(several, SEVERAL, owners[new])
        slot = (keys >> np.uint64(KEY_BITS)).astype(np.int64)
        low = keys & np.uint64((1 << KEY_BITS) - 1)
        bounds = np.searchsorted(slot, np.arange(slots + 1))
        for s in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[s], bounds[s + 1])
            step = np.diff(low[part], prepend=np.uint64(0))
            yield (int(s), block, None, 1, None, None, None, None, None, len(step), packed(step & np.uint64(0xFFFFFFFF)) + packed_high(step), packed(owners[part]))

    def packed_high(step: np.ndarray) -> bytes:
        high = packed(step >> np.uint64(32))
        return high + len(high).to_bytes(4, "little")

    def key_values(data: bytes, n: int) -> np.ndarray:
        size = int.from_bytes(data[-4:], "little")
        return np.cumsum(unpacked(data[: -4 - size], n).astype(np.uint64) | unpacked(data[-4 - size : -4], n).astype(np.uint64) << np.uint64(32), dtype=np.uint64)

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        is_key = rows["keys"].notna() & (rows["own"] == 1)
        own = rows[is_key]
        out = rows[~is_key]
        if not len(own):
            return out
        keys = np.concatenate([key_values(k, n) for k, n in zip(own["keys"], own["n"].astype(int), strict=True)])
        owners = np.concatenate([unpacked(o, n) for o, n in zip(own["owners"], own["n"].astype(int), strict=True)])
        blocks = np.repeat(np.arange(len(own)), own["n"].astype(int))
        order = np.argsort(keys, kind="stable")
        same = np.diff(keys[order]) == 0
        again = np.zeros(len(keys), bool)
        again[order] = np.append(same, False) | np.append(False, same)
        again &= owners != SEVERAL
        found = [(0, own["block"].iloc[b], None, 0, None, None, None, None, None, len(who), packed(who), packed(counts))
                 for b, (who, counts) in ((b, np.unique(owners[again & (blocks == b)], return_counts=True)) for b in np.unique(blocks[again]))]
        return pd.concat([out.astype(object), pd.DataFrame(found, columns=rows.columns, dtype=object)], ignore_index=True) if found else out

    def decided(rows: pd.DataFrame) -> pd.DataFrame:
        docs_here = rows[rows["keys"].isna()]
        counts = rows[rows["keys"].notna()]
        places = docs_here["place"].to_numpy(np.int64)
        total = np.zeros(2 * (places.max(initial=0) + 1), np.int64)
        for who, n_each, n in zip(counts["keys"], counts["owners"], counts["n"].astype(int), strict=True):
            total[unpacked(who, n)] += unpacked(n_each, n)
        need = np.zeros(len(total), np.int64)
        np.maximum.at(need, 2 * np.maximum(places, 0), docs_here["need_0"].to_numpy(np.int64))
        np.maximum.at(need, 2 * np.maximum(places, 0) + 1, docs_here["need_1"].to_numpy(np.int64))
        enough = ((need > 0) & (total >= need)).reshape(-1, 2).any(axis=1)
        return pd.DataFrame({"id": docs_here["id"], "own": docs_here["own"], "n_shingles": docs_here["n_shingles"], "set_id": docs_here["set_id"], "suspect": (places >= 0) & enough[np.maximum(places, 0)]})

    return docs.mapInPandas(keyed, schema).groupBy("slot").applyInPandas(shared, schema).groupBy("block").applyInPandas(
        decided, "id string, own long, n_shingles long, set_id binary, suspect boolean")


def mostly_among(docs: DataFrame, chosen: DataFrame, n: int) -> DataFrame:
    """The rows of ``docs`` whose hash ``own`` is among about ``n`` chosen ones, and one in 16 of the others.

    An exact join would send every text over the network to find a few of them.  Here each
    chosen hash sets a bit in a small table that goes to all tasks instead.
    """
    word = F.pmod(F.shiftright("own", 6), F.lit(n // 4 + 1))
    bit = F.expr("shiftleft(1L, cast(own & 63 as int))")
    bits = chosen.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return docs.join(F.broadcast(bits), word == F.col("_word")).where(F.col("_bits").bitwiseAND(bit) != 0).select(*docs.columns)


def distinct_sets(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """One row for each distinct set among the suspects that may have a similar one.

    node, set_id, hashes (the shingles), bits (their parities), size, and common: how many of them another
    suspect has too.  Similar sets share 3 of 4 shingles at least.
    """
    chosen = rows.where("suspect").groupBy("set_id").agg(F.min("own").alias("own")).select("own")

    def hashes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingles(words[a:b]) for _, words, starts in hashed(frame["text"], BLANKS) for a, b in zip(starts[:-1], starts[1:], strict=True)]
            yield pd.DataFrame({"set_id": [set_id(s) for s in sets], "size": [len(s) for s in sets], "hashes": [s.tobytes() for s in sets], "bits": [parities(s) for s in sets]})

    few = mostly_among(docs, chosen, rows.where("suspect").count())
    texts = few.join(chosen, "own").dropDuplicates(["own"]).select("text")
    sets = stored(texts.mapInPandas(hashes, "set_id binary, size long, hashes binary, bits array<long>").withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    single = exploded(sets, lambda own, _: own).groupBy("key").agg(F.min("node").alias("node"), F.count("*").alias("n")).where("n = 1")
    sets = sets.join(single.groupBy("node").agg(F.count("*").alias("single")), "node", "left").withColumn("common", F.col("size") - F.coalesce("single", F.lit(0)))
    return stored(sets.where(100 * F.col("common") >= PERCENT * F.col("size")).drop("single"), "shingle-sets")


def exploded(sets: DataFrame, keys_of: Callable[[np.ndarray, int], np.ndarray]) -> DataFrame:
    """A row (key, node) for each key that ``keys_of`` makes of a set's shingles and size."""

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for a in range(0, len(frame), 500):
                part = frame.iloc[a : a + 500]
                found = [keys_of(np.frombuffer(h, np.uint64), n) for h, n in zip(part["hashes"], part["size"], strict=True)]
                yield pd.DataFrame({"key": np.concatenate(found).view(np.int64), "node": np.repeat(part["node"].to_numpy(), [len(f) for f in found])})

    return sets.select("node", "size", "hashes").mapInPandas(keys, "key long, node long")


def part_keys(sets: DataFrame) -> DataFrame:
    """The sketch keys of every set that another set has too: key, node, size, common."""
    keys = stored(exploded(sets, lambda own, size: np.concatenate([sketch(own, level)[0] for level in levels(size)])), "sketch-keys")
    several = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    return stored(keys.join(several, "key").join(sets.select("node", "size", "common"), "node"), "shared-keys")


def may_be_similar() -> Column:
    """Whether sets x and y have enough shingles that aren't theirs alone: no fewer than similar sets share."""
    return F.least("x.common", "y.common") * (100 + PERCENT) >= PERCENT * (F.col("x.size") + F.col("y.size"))


def few_bits_differ() -> Column:
    """Whether the parities of sets x and y differ in no more bits than similar sets differ in shingles."""
    differ = reduce(add, (F.bit_count(F.col("x.bits")[i].bitwiseXOR(F.col("y.bits")[i])) for i in range(PARITY_BITS // 64)))
    return differ * (100 + PERCENT) <= (100 - PERCENT) * (F.col("x.size") + F.col("y.size"))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar enough."""

    def similar(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            good = []
            for x, y in zip(frame["of_a"], frame["of_b"], strict=True):
                x, y = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                good.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield frame.loc[np.array(good, bool), ["a", "b"]]

    first = pairs.join(sets.select(F.col("node").alias("a"), F.col("hashes").alias("of_a")), "a")
    return first.join(sets.select(F.col("node").alias("b"), F.col("hashes").alias("of_b")), "b").select("a", "b", "of_a", "of_b").mapInPandas(similar, "a long, b long")


def linked_sets(sets: DataFrame) -> DataFrame:
    """The connected sets (node, component) under all links of similar sets."""
    keys = part_keys(sets)
    head = keys.groupBy("key").agg(F.min(F.struct((F.col("size") - F.col("common")).alias("single"), "node", "size", "common")).alias("x"))
    to_head = keys.alias("y").join(head, "key").where((F.col("x.node") != F.col("y.node")) & may_be_similar()).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    links = stored(verified(to_head, sets), "links")
    known = components(links)
    placed = keys.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    left = stored(placed.join(apart, "key").join(sets.select("node", "bits"), "node"), "open-keys")
    across = left.alias("x").join(left.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component")) & may_be_similar() & few_bits_differ())
    across = across.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    more = stored(verified(across, sets), "links")
    return components(links.union(more)) if more.take(1) else known


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with its group of near-duplicates: doc_id, n_shingles, component_id, own (a hash of id and text) and group_id.

    Texts are lower-cased (A-Z) and split at white space; documents link when their
    sets of SHINGLE-word shingles have a Jaccard similarity of PERCENT hundredths or
    more.  component_id is the smallest doc_id reachable over links.  Documents that
    aren't linked can share it, if ids repeat or are null; group_id, made from the
    shingles, is the same for linked documents only.  Texts without words, null ones
    included, have no shingles, a null group_id and link with nothing.  Rows come out
    one for one; equal texts always link.
    """
    keyed = docs.select(F.col("doc_id").cast("string").alias("id"), F.xxhash64("doc_id", "text").alias("own"), "text")
    rows = stored(suspects(keyed), "document-sets")
    sets = distinct_sets(keyed, rows)
    groups = linked_sets(sets).join(sets.select("node", "set_id"), "node")
    doc_id = F.col("id").cast(docs.schema["doc_id"].dataType)
    by_set = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min(doc_id).alias("least")).join(groups, "set_id", "left")
    by_group = by_set.where("component is not null").groupBy("component").agg(F.min("least").alias("least_of_all"), F.min("set_id").alias("first_set"))
    of_set = by_set.join(by_group, "component", "left").select(
        "set_id", F.coalesce("least_of_all", "least").alias("component_id"), F.coalesce("first_set", "set_id").alias("group_id"))
    return rows.join(of_set, "set_id", "left").select(
        doc_id.alias("doc_id"), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(doc_id).alias("component_id"), "own", "group_id")
