"""Shards of near-equal bytes through fixed virtual slots and a versioned slot map.

Every record hashes to one of a fixed number of slots, for good.  The bytes of
each slot are summed, and a small map says which shard owns which slot.
Rebalancing edits the map, moving as few slots as it takes, and stores it as
the next version; records of all other slots stay where they are.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.session import checkpoint_path

SLOTS = 4096
MAP_SCHEMA = "virtual_slot int, shard int, bytes long, records long"


def with_slot(docs: DataFrame, *keys: str) -> DataFrame:
    """``docs`` with ``virtual_slot``, the hash of the key columns.

    Keys that many records share would fill one slot; name further columns
    then, so that only wholly equal records stay together.
    """
    return docs.withColumn("virtual_slot", F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).cast("int"))


def slot_sizes(slotted: DataFrame, size: str = "size") -> tuple[np.ndarray, np.ndarray]:
    """Bytes and records of each slot: one row for each slot reaches the driver."""
    sizes, records = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)
    for slot, n_bytes, n in slotted.groupBy("virtual_slot").agg(F.sum(size), F.count("*")).collect():
        sizes[slot], records[slot] = n_bytes, n
    return sizes, records


def edited(shards: np.ndarray, sizes: np.ndarray, n_shards: int, tolerance: float = 1e-4) -> np.ndarray:
    """The owners of all slots after moving slots from the fullest to the emptiest shard.

    Each step moves one slot, or swaps two, so that the gap between both shards
    is halved as nearly as can be.  It ends when the gap is within ``tolerance``
    of a shard's mean bytes, or no step narrows it.
    """
    shards = shards.copy()
    loads = np.bincount(shards, sizes, n_shards)
    while (gap := loads.max() - loads.min()) > tolerance * loads.mean():
        full, empty = int(loads.argmax()), int(loads.argmin())
        give = np.flatnonzero((shards == full) & (sizes > 0))
        take = np.append(-1, np.flatnonzero((shards == empty) & (sizes > 0)))  # -1: nothing in return
        moved = sizes[give][:, None] - np.where(take < 0, 0, sizes[take])
        i, j = np.unravel_index(np.abs(moved - gap / 2).argmin(), moved.shape)
        if not 0 < moved[i, j] < gap:
            break
        shards[give[i]] = empty
        if take[j] >= 0:
            shards[take[j]] = full
        loads[full] -= moved[i, j]
        loads[empty] += moved[i, j]
    return shards


def write_map(spark: SparkSession, path: str, version: int, shards: np.ndarray, sizes: np.ndarray, records: np.ndarray) -> None:
    """Store one version of the slot map; a version that is there already is an error."""
    rows = [(i, int(s), int(b), int(n)) for i, (s, b, n) in enumerate(zip(shards, sizes, records, strict=True))]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")


def assign(slotted: DataFrame, slot_map: DataFrame, *order: str) -> DataFrame:
    """``slotted`` with ``shard`` and ``slot``, the record's place in its shard, from 0 without gaps.

    Places follow the virtual slots and, within one, the ``order`` columns.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    places = slot_map.select("virtual_slot", "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order))
    return slotted.withColumn("_within", within).join(F.broadcast(places), "virtual_slot").withColumn(
        "slot", F.col("_before") + F.col("_within") - 1).drop("_before", "_within")  # places: SLOTS rows


def shard_documents(docs: DataFrame, n_shards: int = 8) -> DataFrame:
    """Put every document into one of ``n_shards`` shards of near-equal bytes.

    A document counts the UTF-8 bytes of its text (none if it is null) plus 1.
    Version 1 of the slot map deals the slots out in turn; version 2 is edited by
    the bytes found.  Repeated ids and texts are rows like any other; the hash
    covers id and text, so an id on very many rows spreads over all slots.
    Per document: doc_id, size, text_crc32, law, shard, slot, grown_shard (null:
    a shard more would move slots by their bytes) and virtual_slot.
    """
    spark, body = docs.sparkSession, F.coalesce(F.col("text"), F.lit("")).cast("binary")
    slotted = with_slot(docs.select("doc_id", "text"), "doc_id", "text").select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"), "virtual_slot")
    path = checkpoint_path(spark, "slot-maps", uuid.uuid4().hex)
    sizes, records = slot_sizes(slotted)
    first = np.arange(SLOTS) % n_shards
    write_map(spark, path, 1, first, sizes, records)
    write_map(spark, path, 2, edited(first, sizes, n_shards), sizes, records)
    return assign(slotted, read_map(spark, path, 2), "doc_id", "text_crc32", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
