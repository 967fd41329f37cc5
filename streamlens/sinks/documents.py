"""Readings as search documents, sent in bulk with stable document ids."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from streamlens.functions.render import double_text


def document_payload(readings: DataFrame, index: str = "sensor") -> DataFrame:
    """One document per complete reading: string fields id, temp, ts.

    ``doc_id`` depends only on ``seq``, so indexing a replayed batch
    overwrites the same documents instead of adding copies.
    """
    r = readings.filter(F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("temperature").isNotNull())
    return r.select("seq", F.concat(F.lit("reading-"), F.col("seq").cast("string")).alias("doc_id"),
                    F.lit(index).alias("index"), "id", double_text("temperature").alias("temp"),
                    F.col("ts").cast("string").alias("ts"))


def write_documents(payload: DataFrame, client_factory: Callable[[], object], bulk_size: int = 500) -> None:
    """Send documents with ``client.bulk(actions)``; each action is an index
    request ``{"_index", "_id", "_source"}``.  ``client_factory`` runs on the
    executor, once per task."""

    def per_partition(rows: Iterable[Row]) -> None:
        client = client_factory()
        actions = []
        try:
            for r in rows:
                actions.append({"_index": r["index"], "_id": r["doc_id"],
                                "_source": {"id": r["id"], "temp": r["temp"], "ts": r["ts"]}})
                if len(actions) >= bulk_size:
                    client.bulk(actions)
                    actions = []
            if actions:
                client.bulk(actions)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    payload.foreachPartition(per_partition)
