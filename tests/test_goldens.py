"""Hand-worked results on the eight-reading sample and the late-data and rise cases."""

from __future__ import annotations

import datetime as dt

import pytest

from streamlens.operators import alerts, approx, keyed_state, quality, rolling, windows
from streamlens.sources.messages import parse_messages

BASE = 1547718000
EIGHT = [
    (1, "sensor_1", 1547718160, 35.8), (2, "sensor_6", 1547718201, 15.4),
    (3, "sensor_7", 1547718202, 6.7), (4, "sensor_10", 1547718205, 38.1),
    (5, "sensor_1", 1547718207, 34.8), (6, "sensor_1", 1547718208, 36.0),
    (7, "sensor_1", 1547718209, 18.0), (8, "sensor_1", 1547718212, 36.3),
]
EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module")
def eight(spark):
    rows = [(s, i, t, v, EPOCH + dt.timedelta(seconds=t)) for s, i, t, v in EIGHT]
    return spark.createDataFrame(rows, "seq long, id string, ts long, temperature double, arrived timestamp")


def _s1(df, *cols):
    return [tuple(r) for r in df.filter("id = 'sensor_1'").orderBy("seq").select(*cols).collect()]


@pytest.mark.parametrize("buckets", [1, 3])
def test_three_running_maxima(eight, buckets):
    assert _s1(rolling.rolling_max(eight, buckets), "max_temp", "ts") == [
        (35.8, BASE + 160), (35.8, BASE + 160), (36.0, BASE + 160), (36.0, BASE + 160), (36.3, BASE + 160)]
    assert [t - BASE for _, t in _s1(rolling.rolling_max_by(eight, buckets), "temperature", "ts")] == [
        160, 160, 208, 208, 212]
    assert [t - BASE for (t,) in _s1(rolling.rolling_reduce(eight, buckets), "ts")] == [160, 207, 208, 209, 212]


@pytest.mark.parametrize("buckets", [1, 4])
def test_over_rows_last3(eight, buckets):
    got = _s1(rolling.over_rows_last3(eight, 2, buckets), "cnt", "avg_temp")
    assert [c for c, _ in got] == [1, 2, 3, 3, 3]
    assert [round(a, 4) for _, a in got] == [35.8, 35.3, 35.5333, 29.6, 30.1]


def test_count_window_avg(eight):
    got = [tuple(r) for r in rolling.count_window_avg(eight, 10, 2, 2).orderBy("seq")
           .select("id", "seq", "n", "avg_temp").collect()]
    assert [(i, s, n, round(a, 4)) for i, s, n, a in got] == [("sensor_1", 5, 2, 35.3), ("sensor_1", 7, 4, 31.15)]


def test_changelog_counts(eight):
    log = rolling.count_avg_changelog(eight, 3)
    assert log.filter("is_add").count() == 8
    assert log.filter("not is_add").count() == 4


def test_windows(eight):
    t11 = {(r.window_end - BASE, r.cnt, round(r.avg_temp, 4))
           for r in windows.tumble_count_avg(eight, 10).filter("id = 'sensor_1'").collect()}
    assert t11 == {(170, 1, 35.8), (210, 3, 29.6), (220, 1, 36.3)}
    assert windows.tumble_count_avg(eight, 10).count() == 6
    hop = {(r.window_end - BASE): r.cnt for r in windows.hop_count(eight, 10, 4).filter("id = 'sensor_1'").collect()}
    assert hop == {162: 1, 166: 1, 170: 1, 210: 3, 214: 4, 218: 3, 222: 1}
    assert windows.hop_count(eight, 10, 4).count() == 15
    t7 = {(r.window_end - BASE): round(r.sum_temp, 4)
          for r in windows.tumble_sum_first_row(eight, 15).filter("id = 'sensor_1'").collect()}
    assert t7 == {165: 35.8, 210: 88.8, 225: 36.3}
    t8 = {(r.window_end - BASE): r.temperature
          for r in windows.tumble_min_by(eight, 15).filter("id = 'sensor_1'").collect()}
    assert t8 == {165: 35.8, 210: 18.0, 225: 36.3}


def test_jumps_and_top2(eight):
    assert [(r.id, r.prev_temp, r.temp) for r in alerts.jump_alert(eight, 10.0, 2).orderBy("seq").collect()] == [
        ("sensor_1", 36.0, 18.0), ("sensor_1", 18.0, 36.3)]
    top = {(r.id, r.rank): r.temp for r in keyed_state.top_k_per_key(eight, 2).collect()}
    assert top[("sensor_1", 1)] == 36.3 and top[("sensor_1", 2)] == 36.0 and ("sensor_6", 2) not in top
    padded = {(r.id, r.rank): r.temp for r in keyed_state.top_k_per_key(eight, 2, pad=0.0).collect()}
    assert padded[("sensor_6", 2)] == 0.0 and padded[("sensor_6", 1)] == 15.4


LATE = [(1, "a", 100, 5.0), (2, "a", 106, 7.0), (3, "a", 103, 4.0), (4, "b", 107, 9.0), (5, "a", 101, 3.0),
        (6, "b", 166, 8.0), (7, "a", 102, 6.0), (8, "b", 167, 2.0), (9, "a", 104, 1.0)]


RISE = [("a", 0, 10.0), ("b", 1, 10.0), ("c", 2, -5.0), ("a", 4, 10.0), ("b", 6, 9.0),
        ("a", 12, 11.0), ("a", 25, 12.0), ("a", 26, 5.0), ("a", 27, 6.0)]


@pytest.mark.parametrize("buckets", [1, 3])
def test_sustained_rise(spark, buckets):
    rows = [(i + 1, k, float(t), v, EPOCH + dt.timedelta(seconds=t)) for i, (k, t, v) in enumerate(RISE)]
    df = spark.createDataFrame(rows, "seq long, id string, ts double, temperature double, arrived timestamp")
    got = sorted((r.id, int((r.fire_time - EPOCH).total_seconds()))
                 for r in alerts.rising_alert(df, 10.0, buckets=buckets).collect())
    # without a horizon every pending deadline fires: a's run from 27 fires at 37
    assert got == [("a", 10), ("a", 37)]


def test_line_terminators_make_no_reading(spark):
    # Odd messages made up for the test.
    values = ["a,17\r,6.7", "a,17,6.7\u0085", "a,17,6.7\u2028", "a,17,6.7\r", "a,17,6.7"]
    rows = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "kafka_partition int, msg_offset long, value string")
    got = [tuple(r) for r in parse_messages(rows).orderBy("msg_offset").select("reason", "ts", "temperature").collect()]
    assert got == [("ts", None, None), ("temperature", None, None), ("temperature", None, None), (None, 17, 6.7), (None, 17, 6.7)]


def test_deduplicated_readings_are_unchanged(spark):
    rows = spark.createDataFrame([(1, "a", 5, -0.0, None), (2, "a", 5, 0.0, None)], "seq long, id string, ts long, temperature double, arrived timestamp")
    kept = quality.dedupe_readings(rows).collect()
    assert [(r.seq, str(r.temperature)) for r in kept] == [(1, "-0.0")]


def test_equally_frequent_words_fill_the_list(spark):
    words = spark.createDataFrame([(f"w{i}",) for i in range(5000)], "word string")
    assert approx.heavy_hitters(words).count() == 20
