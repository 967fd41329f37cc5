"""Per-key state re-expressed as aggregates: latest value per sub-key, top-k,
and per-shard running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators.ordered import Running, add_order_buckets, running
from streamlens.sources.messages import distinct_messages


def keyed_latest_map(keyed: DataFrame) -> DataFrame:
    """Per id, a map from sub-key to the value of its latest (largest seq) row.

    Input columns: seq, id, sub_key, value.  Both steps are partial-then-final
    aggregates; a map holds one entry per distinct sub-key of the id.
    """
    latest = (keyed.filter(F.col("id").isNotNull() & F.col("sub_key").isNotNull() & F.col("value").isNotNull())
              .groupBy("id", "sub_key").agg(F.max_by("value", "seq").alias("value")))
    return (latest.groupBy("id")
            .agg(F.map_from_entries(F.collect_list(F.struct("sub_key", "value"))).alias("latest")))


def top_k_per_key(readings: DataFrame, k: int = 2, pad: float | None = None) -> DataFrame:
    """The ``k`` highest temperatures per sensor with ranks 1..k; equal values take
    separate ranks.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per key in each task
    before the shuffle.  ``pad`` adds ``k`` copies of a value per key first,
    which reproduces a fixed-slot accumulator that starts at that value.
    """
    base = readings.filter(F.col("id").isNotNull() & F.col("temperature").isNotNull()) \
        .select("id", F.col("temperature").alias("temp"), F.col("seq"))
    if pad is not None:
        pads = base.select("id").distinct().select(
            "id", F.lit(float(pad)).alias("temp"),
            F.explode(F.sequence(F.lit(1), F.lit(k))).alias("_slot"))
        base = base.unionByName(pads.select("id", "temp", F.lit(None).cast("bigint").alias("seq")))
    w = Window.partitionBy("id").orderBy(F.col("temp").desc(), F.col("seq").asc_nulls_last())
    return (base.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("id", "temp", F.col("rank").cast("int").alias("rank")))


def shard_running_count(lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """Running count of distinct messages per topic partition in offset order."""
    msgs = distinct_messages(lines).select("kafka_partition", "msg_offset")
    df = add_order_buckets(msgs, ["kafka_partition"], "msg_offset", buckets)
    out = running(df, ["kafka_partition"], ["msg_offset"],
                  [Running("running_count", "sum", F.lit(1).cast("bigint"))])
    return out.select("kafka_partition", "msg_offset", "running_count")
