"""The live alert feed of the raw topic equals a row-by-row model, across a crash within a batch and redelivered copies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from streamlens.operators import ordered
from streamlens.sources.messages import rejected_messages, valid_readings
from streamlens.sources.tables import sensor_lines
from streamlens.streaming import jobs, sources, topic_alerts
from tests.frames import bag_difference, spark_rows
from tests.streams import deliver, land_in_order

ONCE = {"availableNow": True}
PLACE = ["msg_time", "kafka_partition", "msg_offset"]


def model(readings):
    """Alerts by the rules as stated: a deadline fires unless a fall comes strictly before it."""
    alerts, state = [], {}
    for r in readings:
        last, rise, known = state.get(r.id, (5e-324, None, False))
        if known and abs(r.temperature - last) >= 10:
            alerts.append(("jump", r.kafka_partition, r.msg_offset, r.id, r.msg_time))
        if r.temperature > last and rise is None:
            rise = (r.kafka_partition, r.msg_offset, r.msg_time + dt.timedelta(seconds=10))
        elif r.temperature < last:
            if rise and r.msg_time >= rise[2]:
                alerts.append(("rise", *rise[:2], r.id, rise[2]))
            rise = None
        state[r.id] = (r.temperature, rise, True)
    return alerts + [("rise", *rise[:2], key, rise[2]) for key, (_, rise, _) in state.items() if rise]


def test_feed_equals_model(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_PIECE", 200)
    lines = sensor_lines(spark, f"{data_root}/odd")
    files = land_in_order(lines, str(tmp_path / "stage"), PLACE, 2)
    watched, good, bad, alerts, state, ck = (str(tmp_path / x) for x in ("in", "good", "bad", "alerts", "state", "ck"))
    judge, broken = topic_alerts.judge, []

    def breaks_once(runs, before, clock):
        found, new = judge(runs, before, clock)
        if not broken and before.take(1):
            broken.append(True)
            new = new.withColumn("id", F.raise_error(F.lit("made up for the test")))
        return found, new

    monkeypatch.setattr(topic_alerts, "judge", breaks_once)

    def run():
        query = topic_alerts.start_topic_alerts(sources.messages_stream(spark, watched, max_files_per_trigger=1), good, bad, alerts, state, ck, ONCE)
        try:
            query.awaitTermination(600)
        finally:
            query.stop()

    deliver(files, watched)
    with pytest.raises(StreamingQueryException):
        run()
    run()
    deliver(land_in_order(lines.where("msg_offset % 3 = 0"), str(tmp_path / "again"), PLACE, 1, after=60), watched)
    run()
    monkeypatch.undo()
    before_end = jobs.read_batches(spark, alerts, topic_alerts.OUTPUT).count()
    topic_alerts.fire_pending(spark, state, alerts, 1 << 40)

    got = jobs.read_batches(spark, alerts, topic_alerts.OUTPUT)
    readings = valid_readings(lines).orderBy(*PLACE).collect()
    expected = spark.createDataFrame(model(readings), topic_alerts.OUTPUT)
    assert bag_difference(spark_rows(got), spark_rows(expected)) is None
    assert broken and before_end > 0
    quarantine = jobs.read_batches(spark, bad, "kafka_partition int, msg_offset bigint, value string, reason string")
    assert bag_difference(spark_rows(quarantine), spark_rows(rejected_messages(lines))) is None


def test_deadline_needs_no_further_reading(spark):
    """Made-up readings: a rise fires once another sensor's message has passed its deadline."""
    at = dt.datetime(2024, 3, 4)
    later = at + dt.timedelta(seconds=10)

    def step(row, before, clock):
        readings = spark.createDataFrame([row], "id string, msg_time timestamp, kafka_partition int, msg_offset bigint, temperature double")
        return topic_alerts.judge(topic_alerts.in_runs(readings, before), before, clock)

    found, state = step(("a", at, 0, 1, 20.0), spark.createDataFrame([], topic_alerts.STATE), at)
    assert found.count() == 0
    state = spark.createDataFrame(state.collect(), topic_alerts.STATE)
    found, state = step(("b", later, 0, 2, -1.0), state, later)
    assert [(r.kind, r.id, r.msg_offset, r.alert_time) for r in found.collect()] == [("rise", "a", 1, later)]
    assert {(r.id, r.fired) for r in state.collect()} == {("a", True), ("b", None)}
