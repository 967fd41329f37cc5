"""From the raw sensor topic to one live feed of jump and sustained-rise alerts.

Each micro-batch is ingested as usual (readings, quarantine, copies left out) and its
readings go through the same ordered rules as a batch job.  What a sensor's later readings
need of its earlier ones is one row of a :class:`BucketTable`: its last reading, and the
rise whose deadline no fall has cleared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.operators.alerts import SMALLEST_POSITIVE_DOUBLE, with_previous
from streamlens.operators.ordered import Running, running
from streamlens.streaming.buckets import BucketTable
from streamlens.streaming.jobs import start_topic_ingest, write_batch

_PLACE = "struct<msg_time:timestamp,kafka_partition:int,msg_offset:bigint>"
STATE = f"id string, last struct<seq:{_PLACE},temperature:double>, rise {_PLACE}, fired boolean"
OUTPUT = "kind string, kafka_partition int, msg_offset bigint, id string, alert_time timestamp"


def _alerts(found: DataFrame, kind: str, place: str, at: str) -> DataFrame:
    return found.select(F.lit(kind).alias("kind"), f"{place}.kafka_partition", f"{place}.msg_offset", "id", F.col(at).alias("alert_time"))


def in_runs(readings: DataFrame, state: DataFrame, order: tuple[str, ...] = ("msg_time", "kafka_partition", "msg_offset")) -> DataFrame:
    """New readings with their sensor's previous temperature and their run: every fall starts a new one.

    Readings are ordered by their place in the topic: message time, partition, offset, or as ``order`` says.
    """
    place = F.struct(*order)
    rows = readings.select("id", place.alias("seq"), "temperature", F.lit(True).alias("_new"))
    before = state.join(rows.select("id").distinct(), "id", "left_semi").where("last is not null").select("id", "last.*", F.lit(False).alias("_new"))
    known = with_previous(rows.unionByName(before), ["seq", "id", "temperature", "_new"]).where("_new")
    prev = F.coalesce("prev_temp", F.lit(SMALLEST_POSITIVE_DOUBLE))
    steps = known.withColumns({"fall": (F.col("temperature") < prev).cast("bigint"), "up": F.col("temperature") > prev})
    return running(steps, ["id"], ["seq"], [Running("run", "sum", F.col("fall"))]).select("id", "seq", "temperature", "prev_temp", "fall", "up", "run")


def judge(runs: DataFrame, state: DataFrame, clock: dt.datetime | None, threshold: float = 10.0, interval_s: int = 10) -> tuple[DataFrame, DataFrame]:
    """The alerts that new readings or the passing of time give, and the new state of the sensors that change.

    The first rise of a run sets its deadline; run 0 goes on with the state's.  A deadline
    fires once ``clock``, the latest message time of all sensors, reaches it, so a sensor
    need not report again.
    """
    jumps = runs.where(F.abs(F.col("temperature") - F.col("prev_temp")) >= threshold)
    rises = runs.where("up").select("id", "run", F.col("seq").alias("rise"), F.lit(False).alias("fired"))
    pending = state.where("rise is not null").select("id", F.lit(0).cast("bigint").alias("run"), "rise", "fired")
    first = rises.unionByName(pending).groupBy("id", "run").agg(F.min(F.struct("rise", "fired")).alias("r")).select("id", "run", "r.*")
    falls = runs.where("fall = 1").select("id", (F.col("run") - 1).alias("run"), F.col("seq.msg_time").alias("_fell"))
    deadline = F.col("rise.msg_time") + F.make_dt_interval(secs=F.lit(interval_s))
    judged = first.join(falls, ["id", "run"], "left").withColumn("deadline", deadline)
    due = F.coalesce(F.coalesce("_fell", F.lit(clock).cast("timestamp")) >= F.col("deadline"), F.lit(False))
    judged = judged.withColumn("_fires", due & ~F.col("fired"))

    seen = runs.groupBy("id").agg(F.max(F.struct("seq", "temperature")).alias("_last"))
    still = judged.where("_fell is null").select("id", "rise", (F.col("fired") | F.col("_fires")).alias("fired"), "_fires")
    changed = still.join(seen, "id", "full").where("_last is not null or _fires")
    new = changed.join(state.select("id", "last"), "id", "left").select("id", F.coalesce("_last", "last").alias("last"), "rise", "fired")
    return _alerts(jumps, "jump", "seq", "seq.msg_time").unionByName(_alerts(judged.where("_fires"), "rise", "rise", "deadline")), new


def start_topic_alerts(messages: DataFrame, readings_folder: str, rejects_folder: str, alerts_folder: str, state_folder: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Ingest a message stream and write both kinds of alert to ``alerts_folder``, each once across restarts.

    Batches must follow one another in message time; a message that is older than
    deadlines already fired no longer withdraws them.
    """
    table = BucketTable(state_folder, STATE, ("id",))

    def per_batch(readings: DataFrame, batch_id: int, query: str) -> None:
        before = table.before(readings.sparkSession, query, batch_id)
        runs = in_runs(readings, before).persist()
        try:
            alerts, state = judge(runs, before, runs.agg(F.max("seq.msg_time")).first()[0])
            write_batch(alerts, alerts_folder, batch_id, query)
            table.replace(state, query, batch_id)
        finally:
            runs.unpersist()

    return start_topic_ingest(messages, readings_folder, rejects_folder, checkpoint, trigger, then=per_batch)


def fire_pending(spark: SparkSession, state_folder: str, alerts_folder: str, final_id: int) -> None:
    """At the end of a finite input, write the alerts whose deadlines lie beyond the last message."""
    state = BucketTable(state_folder, STATE, ("id",)).read(spark)
    nothing = spark.createDataFrame([], f"id string, seq {_PLACE}, temperature double, prev_temp double, fall bigint, up boolean, run bigint")
    write_batch(judge(nothing, state, dt.datetime(9999, 1, 1))[0], alerts_folder, final_id, "flush")
