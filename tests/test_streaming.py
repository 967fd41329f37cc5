"""Streams equal their batch forms across micro-batch splits and a restart."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from streamlens.operators import alerts, routing
from streamlens.plans import messages, readings, text
from streamlens.streaming import jobs, sources
from streamlens.sources.tables import sensor_lines, sensor_readings, text_lines
from tests.frames import bag_difference, spark_rows
from tests.streams import deliver, land_in_order

ONCE = {"availableNow": True}


def _run(query):
    query.awaitTermination(600)
    query.stop()


@pytest.fixture(scope="module")
def odd_readings(spark, data_root):
    return sensor_readings(spark, f"{data_root}/odd")


def _two_runs(tmp_path, files, start):
    """Deliver the first half of the files, run, stop; deliver the rest, run again."""
    watched = str(tmp_path / "in")
    half = len(files) // 2
    deliver(files[:half], watched)
    _run(start(watched))
    deliver(files[half:], watched)
    _run(start(watched))


def test_jump_alerts_stream_equals_batch(spark, odd_readings, tmp_path):
    files = land_in_order(odd_readings, str(tmp_path / "stage"), ["seq"], 6)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def start(watched):
        stream = sources.readings_stream(spark, watched, max_files_per_trigger=1)
        return jobs.start_to_batches(jobs.jump_alerts(stream), out, ck, ONCE)

    _two_runs(tmp_path, files, start)
    got = jobs.read_batches(spark, out, "seq long, id string, prev_temp double, temp double")
    assert bag_difference(spark_rows(got), spark_rows(alerts.jump_alert(odd_readings))) is None


def test_rising_alerts_stream_equals_batch(spark, odd_readings, tmp_path):
    last = odd_readings.agg(F.max("arrived")).first()[0]
    # a heartbeat row after the input (no id) advances the watermark so pending deadlines fire
    beat = spark.createDataFrame([(None, None, None, None, last + dt.timedelta(days=1))], odd_readings.schema)
    files = land_in_order(odd_readings, str(tmp_path / "stage"), ["seq"], 6)
    files += land_in_order(beat, str(tmp_path / "stage_beat"), ["arrived"], 1, after=len(files))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def start(watched):
        stream = sources.readings_stream(spark, watched, max_files_per_trigger=2)
        return jobs.start_to_batches(jobs.rising_alerts(stream), out, ck, ONCE)

    _two_runs(tmp_path, files, start)
    got = jobs.read_batches(spark, out, "id string, seq long, fire_time timestamp")
    assert bag_difference(spark_rows(got), spark_rows(alerts.rising_alert(odd_readings))) is None


def test_window_count_append_equals_batch(spark, data_root, odd_readings, tmp_path):
    files = land_in_order(odd_readings, str(tmp_path / "stage"), ["seq"], 5)
    out, state, ck = str(tmp_path / "out"), str(tmp_path / "state"), str(tmp_path / "ck")

    def start(watched):
        stream = sources.readings_stream(spark, watched, max_files_per_trigger=1)
        return jobs.start_window_count_append(stream, out, state, ck, trigger=ONCE)

    _two_runs(tmp_path, files, start)
    jobs.flush_open_windows(spark, out, state, 10_000)
    got = jobs.read_batches(spark, out, jobs.WINDOW_OUTPUT_SCHEMA)
    expected = readings.stream_window_count_append(spark, f"{data_root}/odd")
    assert bag_difference(spark_rows(got), spark_rows(expected)) is None


def test_word_counts_stream(spark, data_root, tmp_path):
    lines = text_lines(spark, f"{data_root}/odd")
    files = land_in_order(lines, str(tmp_path / "stage"), ["file_time", "file_name", "line_no"], 4)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    totals, ck2 = str(tmp_path / "totals"), str(tmp_path / "ck2")

    def start(watched):
        stream = sources.text_stream(spark, watched, max_files_per_trigger=1)
        return jobs.start_to_batches(jobs.running_word_counts(stream), out, ck, ONCE)

    def start_totals(watched):
        stream = sources.text_stream(spark, watched, max_files_per_trigger=1)
        return jobs.start_word_count_totals(stream, totals, ck2, ONCE)

    _two_runs(tmp_path / "a", files, start)
    _two_runs(tmp_path / "b", files, start_totals)
    got = jobs.read_batches(spark, out, "line_id long, position int, word string, count long")
    assert bag_difference(spark_rows(got), spark_rows(text.word_count_running(spark, f"{data_root}/odd"))) is None
    assert bag_difference(spark_rows(jobs.read_totals(spark, totals)),
                          spark_rows(text.word_count_batch(spark, f"{data_root}/odd"))) is None


def test_topic_ingest_stream(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    lines = sensor_lines(spark, d)
    files = land_in_order(lines, str(tmp_path / "stage"), ["msg_time"], 4)
    good, bad, ck = str(tmp_path / "good"), str(tmp_path / "bad"), str(tmp_path / "ck")

    def start(watched):
        return jobs.start_topic_ingest(sources.messages_stream(spark, watched, 1), good, bad, ck, trigger=ONCE)

    _two_runs(tmp_path, files, start)
    got = jobs.read_batches(spark, good, "kafka_partition int, msg_offset long, msg_time timestamp, "
                                         "id string, ts long, temperature double")
    rej = jobs.read_batches(spark, bad, "kafka_partition int, msg_offset long, value string, reason string")
    assert bag_difference(spark_rows(got), spark_rows(messages.sensor_topic_ingest(spark, d))) is None
    assert bag_difference(spark_rows(rej), spark_rows(messages.sensor_line_rejects(spark, d))) is None


def test_published_messages(spark, data_root, tmp_path, monkeypatch):
    """Both topic-to-topic jobs, with a folder in place of the topic."""
    d = f"{data_root}/odd"
    files = land_in_order(sensor_lines(spark, d), str(tmp_path / "stage"), ["msg_time"], 2)
    monkeypatch.setattr(jobs, "start_topic_publish", lambda payload, servers, topic, ck, trigger: jobs.start_to_batches(payload, str(tmp_path / topic), ck, trigger))

    def start_rendered(watched):
        return jobs.start_rendered_publish(sources.messages_stream(spark, watched, 1), "", "rendered", str(tmp_path / "ck1"), ONCE)

    def start_filtered(watched):
        return jobs.start_filtered_publish(sources.messages_stream(spark, watched, 1), "sensor_1", "", "filtered", str(tmp_path / "ck2"), ONCE)

    for topic, start, batch in (("rendered", start_rendered, messages.topic_render_to_topic), ("filtered", start_filtered, messages.topic_filter_to_topic)):
        _two_runs(tmp_path / f"{topic}-in", files, start)
        got = jobs.read_batches(spark, str(tmp_path / topic), "kafka_partition int, msg_offset long, value string")
        assert bag_difference(spark_rows(got), spark_rows(batch(spark, d))) is None


def test_changelog_stream_equals_batch(spark, data_root, odd_readings, tmp_path):
    files = land_in_order(odd_readings, str(tmp_path / "stage"), ["seq"], 4)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def start(watched):
        stream = sources.readings_stream(spark, watched, max_files_per_trigger=1)
        return jobs.start_to_batches(jobs.count_avg_changelog(stream), out, ck, ONCE)

    _two_runs(tmp_path, files, start)
    got = jobs.read_batches(spark, out, "seq long, is_add boolean, id string, cnt long, avg_temp double")
    expected = readings.count_avg_changelog(spark, f"{data_root}/odd")
    assert bag_difference(spark_rows(got), spark_rows(expected)) is None


def test_idle_notice_stream_equals_batch(spark, data_root, odd_readings, tmp_path):
    last = odd_readings.agg(F.max("ts")).first()[0]
    # a heartbeat row far after the input (no id) advances the watermark so the last timers fire
    beat = spark.createDataFrame([(None, None, last + 10 * 86400, None, None)], odd_readings.schema)
    files = land_in_order(odd_readings, str(tmp_path / "stage"), ["seq"], 4)
    files += land_in_order(beat, str(tmp_path / "stage_beat"), ["ts"], 1, after=len(files))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def start(watched):
        stream = sources.readings_stream(spark, watched, max_files_per_trigger=1)
        return jobs.start_to_batches(jobs.idle_notices(stream, 10, "5 days"), out, ck, ONCE)

    _two_runs(tmp_path, files, start)
    got = jobs.read_batches(spark, out, "id string, ts long, notice_at long")
    expected = readings.idle_sensor_notice(spark, f"{data_root}/odd")
    assert bag_difference(spark_rows(got), spark_rows(expected)) is None


def _land(spark, rows, folder, name):
    """Made-up readings, one file for each call."""
    schema = "seq long, id string, ts long, temperature double, arrived timestamp"
    full = [(seq, key, ts, temp, dt.datetime(2024, 3, 4) + dt.timedelta(seconds=seq)) for seq, key, ts, temp in rows]
    staged = f"{folder}/stage-{name}"
    spark.createDataFrame(full, schema).coalesce(1).write.parquet(staged)
    deliver([str(f) for f in Path(staged).glob("part-*.parquet")], f"{folder}/in")


def test_readings_too_late_for_a_notice_come_out(spark, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for name, rows in [("first", [(1, "a", 10_000, 1.0), (2, "b", 100_000, 1.0)]),
                       ("late", [(3, "a", 500, 1.0), (4, "a", 500, 2.0), (5, None, 500, 1.0)])]:
        _land(spark, rows, str(tmp_path), name)
        _run(jobs.start_to_batches(jobs.idle_notices(sources.readings_stream(spark, str(tmp_path / "in"))), out, ck, ONCE))
    got = [tuple(r) for r in jobs.read_batches(spark, out, "id string, ts long, notice_at long").collect()]
    assert sorted(got, key=str) == [("a", 10_000, 10_010), ("a", 500, None), ("a", 500, None)]


def test_alert_feed_stream_equals_batch(spark, data_root, odd_readings, tmp_path):
    last = odd_readings.agg(F.max("arrived")).first()[0]
    # a heartbeat row after the input (no id) advances the watermark so pending deadlines fire
    beat = spark.createDataFrame([(None, None, None, None, last + dt.timedelta(days=1))], odd_readings.schema)
    files = land_in_order(odd_readings, str(tmp_path / "stage"), ["seq"], 3)
    files += land_in_order(beat, str(tmp_path / "stage_beat"), ["arrived"], 1, after=len(files))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def start(watched):
        return jobs.start_to_batches(jobs.alert_feed(sources.readings_stream(spark, watched, 1)), out, ck, ONCE)

    _two_runs(tmp_path, files, start)
    got = jobs.read_batches(spark, out, "kind string, id string, seq long, alert_time timestamp")
    assert bag_difference(spark_rows(got), spark_rows(readings.sensor_alert_feed(spark, f"{data_root}/odd"))) is None


def test_branches_are_delivered_in_one_pass(spark, tmp_path):
    _land(spark, [(1, "a", 10, 31.0), (2, "a", 11, 30.0), (3, "b", 12, None), (4, None, 13, 5.0)], str(tmp_path), "all")
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    def counted(df):
        return routing.side_output_routing(df.mapInPandas(count, df.schema))

    def branch(folder, name):
        return sorted(r[0] for r in spark.read.parquet(f"{folder}/branch={name}").select("seq").collect())

    stream = sources.readings_stream(spark, str(tmp_path / "in"))
    _run(jobs.start_to_branches(counted(stream), str(tmp_path / "out"), str(tmp_path / "ck"), trigger=ONCE))
    assert read.value == 4
    routing.write_outputs(counted(spark.read.parquet(str(tmp_path / "in"))), str(tmp_path / "batch"))
    assert read.value == 8
    for folder in (tmp_path / "out", tmp_path / "batch"):
        assert [branch(folder, b) for b in ("main", "low", "low_temp")] == [[1], [2, 4], [2, 4]]


def test_shard_counts_stream_equals_batch(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    files = land_in_order(sensor_lines(spark, d), str(tmp_path / "stage"), ["msg_time"], 4)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def start(watched):
        stream = sources.messages_stream(spark, watched, 1)
        return jobs.start_to_batches(jobs.shard_running_counts(stream), out, ck, ONCE)

    _two_runs(tmp_path, files, start)
    got = jobs.read_batches(spark, out, "kafka_partition int, msg_offset long, running_count long")
    assert bag_difference(spark_rows(got), spark_rows(messages.shard_running_count(spark, d))) is None


def test_timer_notices_stream_equals_batch(spark, data_root, odd_readings, tmp_path):
    last = odd_readings.agg(F.max("arrived")).first()[0]
    # a heartbeat row after the input (no id) advances the watermark so the last timers fire
    beat = spark.createDataFrame([(None, None, None, None, last + dt.timedelta(days=1))], odd_readings.schema)
    files = land_in_order(odd_readings, str(tmp_path / "stage"), ["seq"], 4)
    files += land_in_order(beat, str(tmp_path / "stage_beat"), ["arrived"], 1, after=len(files))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def start(watched):
        stream = sources.readings_stream(spark, watched, max_files_per_trigger=1)
        return jobs.start_to_batches(jobs.timer_notices(stream), out, ck, ONCE)

    _two_runs(tmp_path, files, start)
    got = jobs.read_batches(spark, out, "kind string, seq long, id string, len int, notice_time timestamp")
    expected = readings.keyed_timer_notices(spark, f"{data_root}/odd")
    assert bag_difference(spark_rows(got), spark_rows(expected)) is None


def test_replayed_batches_change_nothing(spark, odd_readings, tmp_path):
    out, state, totals = str(tmp_path / "out"), str(tmp_path / "state"), str(tmp_path / "totals")
    first, second = odd_readings.filter("seq % 2 = 0"), odd_readings.filter("seq % 2 = 1")
    for batch_id, batch in [(0, first), (0, first), (1, second), (1, second)]:
        jobs.window_count_batch(batch, batch_id, out, state)
    once = spark_rows(jobs.read_batches(spark, out, jobs.WINDOW_OUTPUT_SCHEMA))
    for batch_id, batch in [(0, first), (1, second)]:
        jobs.window_count_batch(batch, batch_id, str(tmp_path / "out2"), str(tmp_path / "state2"))
    assert bag_difference(once, spark_rows(jobs.read_batches(spark, str(tmp_path / "out2"),
                                                             jobs.WINDOW_OUTPUT_SCHEMA))) is None
    words_a = spark.createDataFrame([("a", 2), ("b", 1)], "word string, count long")
    words_b = spark.createDataFrame([("a", 5)], "word string, count long")
    for batch_id, batch in [(0, words_a), (1, words_b), (1, words_b)]:
        jobs.merge_totals(batch, batch_id, totals)
    assert sorted(tuple(r) for r in jobs.read_totals(spark, totals).collect()) == [("a", 5), ("b", 1)]


def test_raw_text_folder_stream_totals(spark, tmp_path):
    watched = tmp_path / "txt"
    watched.mkdir()
    (watched / "a.txt").write_text("hello world\nhello  you\n")
    totals, ck = str(tmp_path / "totals"), str(tmp_path / "ck")
    lines = sources.raw_text_stream(spark, str(watched))
    _run(jobs.start_word_count_totals(lines, totals, ck, ONCE))
    (watched / "b.txt").write_text("you \n\nhello\n")
    _run(jobs.start_word_count_totals(sources.raw_text_stream(spark, str(watched)), totals, ck, ONCE))
    got = sorted(tuple(r) for r in jobs.read_totals(spark, totals).collect())
    assert got == [("", 2), ("hello", 3), ("world", 1), ("you", 2)]


def _forget_last_commit(checkpoint):
    """Leave the checkpoint as a crash between a batch's output and its commit would."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_crash_before_commit_changes_nothing(spark, odd_readings, tmp_path):
    files = land_in_order(odd_readings, str(tmp_path / "stage"), ["seq"], 4)
    watched, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")

    def start():
        stream = sources.readings_stream(spark, watched, max_files_per_trigger=1)
        return jobs.start_to_batches(jobs.jump_alerts(stream), out, ck, ONCE)

    deliver(files[:2], watched)
    _run(start())
    _forget_last_commit(ck)
    deliver(files[2:], watched)
    _run(start())
    got = jobs.read_batches(spark, out, "seq long, id string, prev_temp double, temp double")
    assert bag_difference(spark_rows(got), spark_rows(alerts.jump_alert(odd_readings))) is None


def test_crash_before_commit_keeps_word_totals(spark, data_root, tmp_path):
    lines = text_lines(spark, f"{data_root}/odd")
    files = land_in_order(lines, str(tmp_path / "stage"), ["file_time", "file_name", "line_no"], 4)
    watched, totals, ck = str(tmp_path / "in"), str(tmp_path / "totals"), str(tmp_path / "ck")
    for part in (files[:2], files[2:]):
        deliver(part, watched)
        _run(jobs.start_word_count_totals(sources.text_stream(spark, watched), totals, ck, ONCE))
        _forget_last_commit(ck)
    _run(jobs.start_word_count_totals(sources.text_stream(spark, watched), totals, ck, ONCE))
    assert bag_difference(spark_rows(jobs.read_totals(spark, totals)),
                          spark_rows(text.word_count_batch(spark, f"{data_root}/odd"))) is None


def test_second_query_keeps_the_first_ones_rows(spark, odd_readings, tmp_path):
    files = land_in_order(odd_readings.select("*"), str(tmp_path / "stage"), ["seq"], 2)
    for i, file in enumerate(files):
        deliver([file], str(tmp_path / f"in{i}"))
        stream = sources.readings_stream(spark, str(tmp_path / f"in{i}")).select("seq")
        _run(jobs.start_to_batches(stream, str(tmp_path / "out"), str(tmp_path / f"ck{i}"), ONCE))
    assert jobs.read_batches(spark, str(tmp_path / "out"), "seq long").count() == odd_readings.count()


def test_lagging_partition_loses_nothing(spark, tmp_path):
    # Messages made up for the test: partition 1 is three days behind partition 0, and copies arrive late.
    day = dt.datetime(2024, 3, 10)
    first = [(o, 0, day, f"a,{o},1.5") for o in range(5)] + [(0, 1, day - dt.timedelta(days=3), "b,1,2.5")]
    second = [(o, 0, day + dt.timedelta(days=2), f"a,{o},1.5") for o in range(3, 8)] + [
        (o, 1, day - dt.timedelta(days=3), "b,1,2.5" if o % 2 else "no reading") for o in range(4)]
    schema = "msg_offset bigint, kafka_partition int, msg_time timestamp, value string"
    ck = str(tmp_path / "ck")
    for rows in (first, second):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        _run(jobs.start_topic_ingest(sources.messages_stream(spark, str(tmp_path / "in")), str(tmp_path / "good"), str(tmp_path / "bad"), ck, ONCE))
        _forget_last_commit(ck)
    good = jobs.read_batches(spark, str(tmp_path / "good"), "kafka_partition int, msg_offset bigint")
    bad = jobs.read_batches(spark, str(tmp_path / "bad"), "kafka_partition int, msg_offset bigint")
    assert sorted(map(tuple, good.collect())) == [*((0, o) for o in range(8)), (1, 0), (1, 1), (1, 3)]
    assert sorted(map(tuple, bad.collect())) == [(1, 2)]
