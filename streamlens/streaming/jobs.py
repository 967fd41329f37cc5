"""Streaming jobs: start functions returning a running ``StreamingQuery``.

Every job takes its checkpoint folder as an argument (use
:func:`streamlens.session.checkpoint_path` for one under the cluster's shared
checkpoint folder).  Outputs written from ``foreachBatch`` go to a
sub-folder named by the query and the batch, which a replay of the batch overwrites,
so a restart never doubles output and another query never touches it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.operators.lateness import with_watermark_before
from streamlens.operators.ordered import BUCKET, Running, running
from streamlens.operators.words import tokenize
from streamlens.sinks import jdbc, topics
from streamlens.sources.messages import MESSAGE_KEY, parse_messages
from streamlens.streaming.buckets import BucketTable
from streamlens.streaming.processors import (
    FEED_OUTPUT, JUMP_OUTPUT, RISE_OUTPUT, AlertFeedProcessor, JumpAlertProcessor, RisingAlertProcessor,
)


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, **kw) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    for k, v in kw.items():
        writer = getattr(writer, k)(*v) if isinstance(v, tuple) else getattr(writer, k)(v)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def query_id(df: DataFrame) -> str:
    """The id of the streaming query that handles this micro-batch; it outlives restarts."""
    return df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def write_version(df: DataFrame, folder: str, kind: str, number: int, query: str) -> None:
    """Write ``df`` to ``folder/query=<id>/<kind>=<number>``, over what an earlier try of the same batch left.

    A replayed batch must be computed again, or Spark misses its state; since batches
    are deterministic the output stays the same.  Another query has folders of its own.
    """
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/query={query}/{kind}={int(number)}")


def write_batch(df: DataFrame, folder: str, batch_id: int, query: str) -> None:
    """Write one micro-batch's rows to ``folder``, once however often the batch runs."""
    write_version(df, folder, "batch_id", batch_id, query)


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows written by :func:`write_batch`, of all queries (without the folder columns)."""
    return spark.read.schema(schema).parquet(folder).drop("batch_id", "query")


def read_version(spark: SparkSession, folder: str, schema: str, query: str, before: int) -> DataFrame | None:
    """The last state that ``query`` wrote before batch ``before``; None if it wrote none."""
    try:
        states = spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/query={query}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = states.filter(F.col("version") < before).agg(F.max("version")).first()[0]
    return None if last is None else states.filter(F.col("version") == last)


def last_versions(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The last state of every query that wrote to ``folder``."""
    states = spark.read.schema(f"{schema}, query string").parquet(folder)
    last = states.groupBy("query").agg(F.max("version").alias("version"))
    return states.join(last, ["query", "version"])


# ---------------------------------------------------------------- keyed alerts with state


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Stateful processors keep their state in RocksDB (required by ``transformWithState``)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def jump_alerts(readings: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Streaming jump alerts: per-sensor last temperature kept in the state store."""
    use_rocksdb_state(readings.sparkSession)
    clean = readings.filter(F.col("id").isNotNull() & F.col("temperature").isNotNull()) \
        .select("seq", "id", "temperature")
    return clean.groupBy("id").transformWithStateInPandas(
        JumpAlertProcessor(threshold), JUMP_OUTPUT, "append", "None")


def rising_alerts(readings: DataFrame, interval_s: float = 10.0, time_col: str = "arrived") -> DataFrame:
    """Streaming sustained-rise alerts with event-time timers on the arrival column.

    The watermark on arrival has no delay (arrival order is seq order); a
    timer fires once the watermark passes its deadline.  At the end of a
    finite input, a heartbeat row with a later arrival time (and no id)
    advances the watermark so that pending deadlines fire.
    """
    use_rocksdb_state(readings.sparkSession)
    # rows without an id or temperature are skipped by the processor, not by a
    # filter: a filter would be pushed below the watermark and hide heartbeats
    timed = readings.withWatermark(time_col, "0 seconds").select("seq", "id", "temperature", time_col)
    return timed.groupBy("id").transformWithStateInPandas(
        RisingAlertProcessor(interval_s, time_col=time_col), RISE_OUTPUT, "append", "EventTime")


def alert_feed(readings: DataFrame, threshold: float = 10.0, interval_s: float = 10.0,
               time_col: str = "arrived") -> DataFrame:
    """Both kinds of alert from one stream, for one sink; pending rises fire as in :func:`rising_alerts`."""
    use_rocksdb_state(readings.sparkSession)
    timed = readings.withWatermark(time_col, "0 seconds").select("seq", "id", "temperature", time_col)
    return timed.groupBy("id").transformWithStateInPandas(
        AlertFeedProcessor(threshold, interval_s, time_col), FEED_OUTPUT, "append", "EventTime")


def start_to_branches(routed: DataFrame, folder: str, checkpoint: str, column: str = "branch",
                      trigger: dict | None = None) -> StreamingQuery:
    """Run a routed stream, writing each branch to its own folder in one pass over the input."""
    return _start(routed, checkpoint, trigger, format="parquet", partitionBy=column, option=("path", folder))


def start_to_batches(df: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run a stream, writing each micro-batch to its own replaceable folder."""
    return _start(df, checkpoint, trigger, foreachBatch=lambda b, i: write_batch(b, folder, i, query_id(b)))


def start_batches(df: DataFrame, per_batch: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run ``per_batch`` on every micro-batch of a stream and its number."""
    return _start(df, checkpoint, trigger, foreachBatch=per_batch)


# ---------------------------------------------------------------- topic ingest


OFFSETS_SCHEMA = "kafka_partition int, handled bigint, version bigint"


def start_topic_ingest(messages: DataFrame, readings_folder: str, rejects_folder: str, checkpoint: str,
                       trigger: dict | None = None, then: Callable[[DataFrame, int, str], None] | None = None) -> StreamingQuery:
    """Parse a message stream into readings and a quarantine of rejects.

    Offsets rise within a topic partition, so a message at or below the highest
    offset handled in an earlier batch is a redelivered copy, however late it comes.
    A partition may lag behind the others by any time.  The highest offsets are kept
    beside the checkpoint, one row for each partition and batch.

    ``then`` gets each batch's new readings, its number and the query's id, and may write more.
    """
    offsets_folder = f"{checkpoint.rstrip('/')}-offsets"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        query = query_id(batch)
        distinct = batch.dropDuplicates(MESSAGE_KEY)
        handled = read_version(batch.sparkSession, offsets_folder, OFFSETS_SCHEMA, query, batch_id)
        if handled is not None:
            handled = handled.select("kafka_partition", "handled")
            distinct = distinct.join(handled, "kafka_partition", "left").filter(
                F.col("handled").isNull() | (F.col("msg_offset") > F.col("handled"))).drop("handled")
        parsed = parse_messages(distinct).persist()
        try:
            valid = parsed.filter(F.col("reason").isNull()).select("kafka_partition", "msg_offset", "msg_time", "id", "ts", "temperature")
            write_batch(valid, readings_folder, batch_id, query)
            write_batch(parsed.filter(F.col("reason").isNotNull())
                        .select("kafka_partition", "msg_offset", "msg_time", "value", "reason"), rejects_folder, batch_id, query)
            if then:
                then(valid, batch_id, query)
            highest = parsed.select("kafka_partition", F.col("msg_offset").alias("handled"))
            highest = highest if handled is None else highest.unionByName(handled)
            write_version(highest.groupBy("kafka_partition").agg(F.max("handled").alias("handled")),
                          offsets_folder, "version", batch_id, query)
        finally:
            parsed.unpersist()

    return _start(messages, checkpoint, trigger, foreachBatch=per_batch)


def start_topic_publish(payload: DataFrame, servers: str, topic: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Publish ``value`` rows to a topic, append only (needs the Kafka connector)."""
    out = payload.select(F.col("value").cast("string"))
    writer = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("topic", topic).option("checkpointLocation", checkpoint).outputMode("append"))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_rendered_publish(messages: DataFrame, servers: str, topic: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Publish each valid reading of a message stream as a text record."""
    return start_topic_publish(topics.rendered_messages(messages), servers, topic, checkpoint, trigger)


def start_filtered_publish(messages: DataFrame, sensor_id: str, servers: str, topic: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Publish ``id,temperature`` for one sensor's valid readings of a message stream."""
    return start_topic_publish(topics.filtered_csv_messages(messages, sensor_id), servers, topic, checkpoint, trigger)


# ---------------------------------------------------------------- database upsert


def start_latest_temp_upsert(readings: DataFrame, url: str, table: str, checkpoint: str,
                             properties: dict[str, str] | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch's latest temperature per sensor into a database table."""
    return _start(readings, checkpoint, trigger,
                  foreachBatch=lambda b, i: jdbc.upsert_batch(b, i, url, table, properties))


# ---------------------------------------------------------------- windows with a per-row watermark


WINDOW_STATE_SCHEMA = "id string, window_end bigint, cnt bigint, s double, nn bigint, hwm bigint, version bigint"
WINDOW_OUTPUT_SCHEMA = "id string, window_end bigint, cnt bigint, avg_temp double"


def window_count_batch(batch: DataFrame, batch_id: int, out_folder: str, state_folder: str,
                       window_s: int = 3600, delay_s: int = 600) -> None:
    """One micro-batch of the append-mode window count with a per-row watermark.

    The watermark a row sees is the largest ts of all earlier rows (earlier
    batches via the stored high-water mark, this batch via the running
    maximum in seq order) minus ``delay_s``; rows behind it are dropped.
    Windows whose end the watermark has reached can get no more rows, so
    they are emitted once and leave the state.
    """
    spark = batch.sparkSession
    query = query_id(batch)
    prev = read_version(spark, state_folder, WINDOW_STATE_SCHEMA, query, batch_id)
    hwm_prev = None
    if prev is not None:
        hwm_prev = prev.agg(F.max("hwm")).first()[0]
    rows = batch.filter(F.col("id").isNotNull() & F.col("ts").isNotNull()).select("seq", "id", "ts", "temperature")
    marked = with_watermark_before(rows, "ts", 0, out="_before")
    prior = F.greatest(F.col("_before"), F.lit(hwm_prev).cast("bigint"))
    kept = marked.filter(prior.isNull() | (F.col("ts") >= prior - F.lit(delay_s)))
    end = ((F.floor(F.col("ts") / window_s) + 1) * window_s).cast("bigint")
    fresh = kept.groupBy("id", end.alias("window_end")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("temperature").alias("s"),
        F.count("temperature").alias("nn"))
    batch_max = rows.agg(F.max("ts")).first()[0]
    known = [v for v in (hwm_prev, batch_max) if v is not None]
    hwm = max(known) if known else None
    merged = fresh
    if prev is not None:
        merged = prev.filter(F.col("window_end").isNotNull()).select("id", "window_end", "cnt", "s", "nn") \
            .unionByName(fresh)
    merged = merged.groupBy("id", "window_end").agg(
        F.sum("cnt").alias("cnt"), F.sum("s").alias("s"), F.sum("nn").alias("nn")).persist()
    try:
        wm = None if hwm is None else hwm - delay_s
        closed = merged.filter(F.lit(wm).isNotNull() & (F.col("window_end") <= F.lit(wm)))
        write_batch(closed.select("id", "window_end", "cnt",
                                  F.when(F.col("nn") > 0, F.col("s") / F.col("nn")).alias("avg_temp")),
                    out_folder, batch_id, query)
        still_open = merged.filter(F.lit(wm).isNull() | (F.col("window_end") > F.lit(wm)))
        marker = spark.createDataFrame([(None, None, None, None, None)],
                                       "id string, window_end bigint, cnt bigint, s double, nn bigint")
        state = (still_open.unionByName(marker)
                 .withColumn("hwm", F.lit(hwm).cast("bigint"))
                 .withColumn("version", F.lit(int(batch_id)).cast("bigint")))
        write_version(state.drop("version"), state_folder, "version", batch_id, query)
    finally:
        merged.unpersist()


def flush_open_windows(spark: SparkSession, out_folder: str, state_folder: str, final_id: int) -> None:
    """At the end of a finite input, emit the windows still open in the last state."""
    rest = last_versions(spark, state_folder, WINDOW_STATE_SCHEMA).filter(F.col("window_end").isNotNull())
    write_batch(rest.select("id", "window_end", "cnt", F.when(F.col("nn") > 0, F.col("s") / F.col("nn")).alias("avg_temp")),
                out_folder, final_id, "flush")


def start_window_count_append(readings: DataFrame, out_folder: str, state_folder: str, checkpoint: str,
                              window_s: int = 3600, delay_s: int = 600,
                              trigger: dict | None = None) -> StreamingQuery:
    """Hourly count and mean per sensor, each window appended once when closed."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        window_count_batch(batch, batch_id, out_folder, state_folder, window_s, delay_s)

    return _start(readings, checkpoint, trigger, foreachBatch=per_batch)


def native_window_count(readings: DataFrame, window_s: int = 3600, delay: str = "10 minutes") -> DataFrame:
    """The same aggregate with Spark's own watermark, which advances once per micro-batch."""
    rt = readings.filter(F.col("id").isNotNull() & F.col("ts").isNotNull()) \
        .withColumn("rt", F.timestamp_seconds("ts")).withWatermark("rt", delay)
    return (rt.groupBy("id", F.window("rt", f"{int(window_s)} seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"))
            .select("id", F.unix_seconds(F.col("w.end")).alias("window_end"), "cnt", "avg_temp"))


# ---------------------------------------------------------------- word counts


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Streaming per-occurrence word counts with per-word state."""
    from streamlens.streaming.processors import WORD_OUTPUT, RunningCountProcessor
    use_rocksdb_state(lines.sparkSession)
    words = tokenize(lines, keep=("line_id", "file_time", "file_name", "line_no"))
    return words.groupBy("word").transformWithStateInPandas(
        RunningCountProcessor(), WORD_OUTPUT, "append", "None")


def totals_table(table_folder: str) -> BucketTable:
    return BucketTable(table_folder, "word string, count bigint", ("word",))


def merge_totals(updated: DataFrame, batch_id: int, table_folder: str) -> None:
    """Replace the totals of updated words; only the buckets that hold them are written anew."""
    totals_table(table_folder).replace(updated.select("word", F.col("count").cast("bigint")), query_id(updated), batch_id)


def read_totals(spark: SparkSession, table_folder: str) -> DataFrame:
    """The latest totals; words counted by several queries are added up."""
    return totals_table(table_folder).read(spark).groupBy("word").agg(F.sum("count").alias("count"))


def start_word_count_totals(lines: DataFrame, table_folder: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Resumable word totals: counts live in the state store, and each batch's
    updated totals replace those words' rows in a table of buckets."""
    counts = tokenize(lines, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, checkpoint, trigger, outputMode="update",
                  foreachBatch=lambda b, i: merge_totals(b, i, table_folder))


# ---------------------------------------------------------------- more keyed state


def count_avg_changelog(readings: DataFrame) -> DataFrame:
    """Streaming retract stream of per-sensor (count, mean), one pair per update."""
    from streamlens.streaming.processors import CHANGELOG_OUTPUT, ChangelogProcessor
    use_rocksdb_state(readings.sparkSession)
    clean = readings.filter(F.col("id").isNotNull()).select("seq", "id", "temperature")
    return clean.groupBy("id").transformWithStateInPandas(ChangelogProcessor(), CHANGELOG_OUTPUT, "append", "None")


def idle_notices(readings: DataFrame, delay_s: int = 10, lateness: str = "1 hour") -> DataFrame:
    """Streaming follow-up notices with per-sensor event-time timers.

    The watermark on event time trails by ``lateness``.  Readings behind it come out
    with a null ``notice_at``: the side output of those too late to be judged.
    """
    from streamlens.streaming.processors import IDLE_OUTPUT, IdleNoticeProcessor
    use_rocksdb_state(readings.sparkSession)
    timed = (readings.filter(F.col("ts").isNotNull()).withColumn("rt", F.timestamp_seconds("ts"))
             .withWatermark("rt", lateness).select("id", "ts"))  # with rt here, Spark would drop late rows itself
    return timed.groupBy("id").transformWithStateInPandas(
        IdleNoticeProcessor(delay_s), IDLE_OUTPUT, "append", "EventTime")


def standing_notice_log(readings: DataFrame, delay_s: int = 10, lateness: str = "1 minute") -> DataFrame:
    """Follow-up notices as a log: ``is_add`` false withdraws a notice that a late reading cancels.

    Notices are given once the watermark, which trails event time by ``lateness``, passes
    them.  No reading is too late.
    """
    from streamlens.streaming.processors import STANDING_OUTPUT, StandingNoticeProcessor
    use_rocksdb_state(readings.sparkSession)
    timed = (readings.filter(F.col("ts").isNotNull()).withColumn("rt", F.timestamp_seconds("ts"))
             .withWatermark("rt", lateness).select("id", "ts"))  # with rt here, Spark would drop late rows itself
    return timed.groupBy("id").transformWithStateInPandas(
        StandingNoticeProcessor(delay_s), STANDING_OUTPUT, "append", "EventTime")


def standing_notices(log: DataFrame) -> DataFrame:
    """The notices of a log that weren't withdrawn."""
    left = log.groupBy("id", "ts", "notice_at").agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("n"))
    return left.where("n > 0").drop("n")


def shard_running_counts(messages: DataFrame) -> DataFrame:
    """Streaming running count of distinct messages per topic partition.

    The state holds each partition's count and highest offset; copies come at or
    below that offset, however late.
    """
    from streamlens.streaming.processors import SHARD_OUTPUT, ShardCountProcessor
    use_rocksdb_state(messages.sparkSession)
    return messages.select("kafka_partition", "msg_offset").groupBy("kafka_partition").transformWithStateInPandas(
        ShardCountProcessor(), SHARD_OUTPUT, "append", "None")


def timer_notices(readings: DataFrame, delay_s: float = 10.0, time_col: str = "arrived") -> DataFrame:
    """Streaming length rows and per-sensor follow-up notices from timers.

    The arrival column stands for processing time, so the result does not
    depend on how fast batches run; a timer fires once the watermark on
    arrival passes it (a heartbeat row flushes the last ones).
    """
    from streamlens.streaming.processors import TIMER_NOTICE_OUTPUT, TimerNoticeProcessor
    use_rocksdb_state(readings.sparkSession)
    timed = readings.withWatermark(time_col, "0 seconds").select("seq", "id", time_col)
    return timed.groupBy("id").transformWithStateInPandas(
        TimerNoticeProcessor(delay_s, time_col), TIMER_NOTICE_OUTPUT, "append", "EventTime")


# ---------------------------------------------------------------- late firings with a side output


LATE_KEPT_SCHEMA = ("id string, window_end bigint, on_min struct<temperature:double,seq:bigint,ts:bigint>, "
                    "on_fired boolean, late_min struct<temperature:double,seq:bigint,ts:bigint>, fired bigint")
LATE_STATE_SCHEMA = LATE_KEPT_SCHEMA + ", hwm bigint, version bigint"
FIRING_SCHEMA = "id string, window_end bigint, firing int, seq bigint, ts bigint, temperature double"
SIDE_SCHEMA = "seq bigint, id string, ts bigint, temperature double, window_end bigint, wm bigint"


def _firings(df: DataFrame, number: str, best: str) -> DataFrame:
    return df.select("id", "window_end", F.col(number).cast("int").alias("firing"),
                     F.col(f"{best}.seq").alias("seq"), F.col(f"{best}.ts").alias("ts"),
                     F.col(f"{best}.temperature").alias("temperature"))


def late_firings_batch(batch: DataFrame, batch_id: int, out_folder: str, side_folder: str, state_folder: str,
                       window_s: int = 15, delay_s: int = 2, lateness_s: int = 60) -> None:
    """One micro-batch of the coldest-reading windows with allowed lateness.

    Rows are classed with the per-row watermark (seeded by the stored
    high-water mark).  Too-late rows go to the side output.  A window's
    on-time firing is emitted once the watermark reaches its end, each
    late update fires it again with the coldest row so far, and a window's
    state is dropped once no row can update it any more.
    """
    spark = batch.sparkSession
    size, lateness = window_s * 1000, lateness_s * 1000
    query = query_id(batch)
    prev = read_version(spark, state_folder, LATE_STATE_SCHEMA, query, batch_id)
    hwm_prev = prev.agg(F.max("hwm")).first()[0] if prev is not None else None
    rows = (batch.filter(F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("temperature").isNotNull())
            .select("seq", "id", "ts", "temperature").withColumn("_time", F.col("ts") * 1000))
    marked = with_watermark_before(rows, "_time", 0, out="_before", keep_bucket=True)
    prior = F.greatest(F.col("_before"), F.lit(hwm_prev).cast("bigint"))
    end = ((F.floor(F.col("_time") / size) + 1) * size).cast("bigint")
    classed = (marked.withColumn("wm", prior - F.lit(delay_s * 1000)).withColumn("window_end", end)
               .withColumn("_cls", F.when(F.col("wm").isNull() | (F.col("wm") < F.col("window_end") - 1), 0)
                           .when(F.col("wm") < F.col("window_end") - 1 + lateness, 1).otherwise(2))).persist()
    try:
        batch_max = rows.agg(F.max("_time")).first()[0]
        known = [v for v in (hwm_prev, batch_max) if v is not None]
        hwm = max(known) if known else None
        wm_after = None if hwm is None else hwm - delay_s * 1000
        write_batch(classed.filter(F.col("_cls") == 2).select("seq", "id", "ts", "temperature", "window_end", "wm"),
                    side_folder, batch_id, query)
        coldest = F.min(F.struct("temperature", "seq", "ts"))
        on_new = classed.filter(F.col("_cls") == 0).groupBy("id", "window_end").agg(coldest.alias("on_new"))
        empty = spark.createDataFrame([], LATE_KEPT_SCHEMA)
        state = (prev.drop("hwm", "version") if prev is not None else empty)
        state = (state.join(on_new, ["id", "window_end"], "full")
                 .select("id", "window_end", F.least("on_min", "on_new").alias("on_min"),
                         F.coalesce("on_fired", F.lit(False)).alias("on_fired"), "late_min",
                         F.coalesce("fired", F.lit(0).cast("bigint")).alias("fired")))
        late = running(classed.filter(F.col("_cls") == 1).select("seq", "id", "window_end", "temperature", "ts",
                                                                 BUCKET),
                       ["id", "window_end"], ["seq"], [
                           Running("_run_min", "min", F.struct("temperature", "seq", "ts")),
                           Running("_run_no", "sum", F.lit(1).cast("bigint"))])
        # a late row closes the on-time part of its window, so the on-time firing comes first
        late = (late.join(state, ["id", "window_end"], "left")
                .withColumn("fired", F.coalesce("fired", F.lit(0).cast("bigint")))
                .withColumn("on_fired", F.coalesce("on_fired", F.lit(False)))
                .withColumn("_best", F.least("on_min", "late_min", "_run_min"))
                .withColumn("_no", F.col("fired") + F.when(F.col("on_min").isNotNull() & ~F.col("on_fired"), 1)
                            .otherwise(0) + F.col("_run_no")).persist())
        closing = F.lit(wm_after).isNotNull() & (F.col("window_end") - 1 <= F.lit(wm_after))
        had_late = late.groupBy("id", "window_end").agg(
            F.max("_no").alias("_last_no"), F.max_by("_best", "seq").alias("_last_best"))
        state = (state.join(had_late, ["id", "window_end"], "full")
                 .withColumn("fired", F.coalesce("fired", F.lit(0).cast("bigint")))
                 .withColumn("on_fired", F.coalesce("on_fired", F.lit(False)))
                 .withColumn("_close_now", F.col("on_min").isNotNull() & ~F.col("on_fired")
                             & (closing | F.col("_last_no").isNotNull())))
        on_time = state.filter("_close_now").withColumn("_one", F.col("fired") + 1)
        write_batch(_firings(on_time, "_one", "on_min").unionByName(_firings(late, "_no", "_best")),
                    out_folder, batch_id, query)
        kept = (state.withColumn("on_fired", F.col("on_fired") | F.col("_close_now"))
                .withColumn("fired", F.coalesce("_last_no", F.col("fired") + F.col("_close_now").cast("bigint")))
                .withColumn("late_min", F.coalesce("_last_best", "late_min"))
                .filter(F.lit(wm_after).isNull()
                        | (F.col("window_end") - 1 + F.lit(lateness) > F.lit(wm_after)))
                .select("id", "window_end", "on_min", "on_fired", "late_min", "fired"))
        marker = spark.createDataFrame([(None, None, None, None, None, None)], LATE_KEPT_SCHEMA)
        write_version(kept.unionByName(marker).withColumn("hwm", F.lit(hwm).cast("bigint")),
                      state_folder, "version", batch_id, query)
        late.unpersist()
    finally:
        classed.unpersist()


def flush_on_time_firings(spark: SparkSession, out_folder: str, state_folder: str, final_id: int) -> None:
    """At the end of a finite input, emit on-time firings of windows the watermark never closed."""
    rest = last_versions(spark, state_folder, LATE_STATE_SCHEMA).filter(F.col("window_end").isNotNull() & F.col("on_min").isNotNull() & ~F.col("on_fired"))
    write_batch(_firings(rest.withColumn("_one", F.col("fired") + 1), "_one", "on_min"), out_folder, final_id, "flush")


def start_late_firings(readings: DataFrame, out_folder: str, side_folder: str, state_folder: str,
                       checkpoint: str, window_s: int = 15, delay_s: int = 2, lateness_s: int = 60,
                       trigger: dict | None = None) -> StreamingQuery:
    """Coldest reading per sensor and window with allowed lateness and a too-late side output."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        late_firings_batch(batch, batch_id, out_folder, side_folder, state_folder, window_s, delay_s, lateness_s)

    return _start(readings, checkpoint, trigger, foreachBatch=per_batch)
