"""Cutting keys into order buckets must not change any result.

The odd-rows table has a hot sensor, nulls and repeated readings; each
bucketed operator runs with one bucket and with many, and the bags of rows
must be identical (the many-bucket run exercises prefix carries and halo
rows across bucket edges).
"""

from __future__ import annotations

import random

import pytest

from streamlens.operators import alerts, keyed_state, ordered, words
from streamlens.operators.as_of import as_of_join
from streamlens.sources.tables import sensor_lines, text_lines
from tests.frames import bag_difference, spark_rows


def test_as_of_join_keeps_rows_without_keys_or_times(spark):
    left = spark.createDataFrame([("a", 5, 1), ("a", None, 2), (None, 5, 3), ("b", 1, 4), ("a", 5, 1)], "id string, at int, n int")
    right = spark.createDataFrame([("a", 5, 1, "x"), ("a", 5, 2, "y"), ("a", 6, 3, "z"), (None, 1, 4, "n"), ("b", None, 5, "m")], "id string, at int, tie int, v string")
    found = as_of_join(left, right, "id", "at", "tie").selectExpr("n", "found.v").collect()
    assert sorted((r.n, r.v) for r in found if r.v) == [(1, "y"), (1, "y")] and sorted(r.n for r in found if not r.v) == [2, 3, 4]


def test_running_words_and_shards(spark, data_root):
    lines = text_lines(spark, f"{data_root}/odd")
    assert bag_difference(spark_rows(words.running_word_count(lines, 9)),
                          spark_rows(words.running_word_count(lines, 1))) is None
    msgs = sensor_lines(spark, f"{data_root}/odd")
    assert bag_difference(spark_rows(keyed_state.shard_running_count(msgs, 9)),
                          spark_rows(keyed_state.shard_running_count(msgs, 1))) is None


def rise_model(rows, interval, initial=5e-324):
    """Row-by-row model of the sustained-rise rule; rows are (seq, id, t, arrived_s)."""
    state, alerts_out = {}, []
    for seq, key, t, at in sorted(rows):
        last, deadline, dseq = state.get(key, (initial, None, None))
        if t > last and deadline is None:
            deadline, dseq = at + interval, seq
        elif t < last and deadline is not None:
            if at >= deadline:
                alerts_out.append((key, dseq, deadline))
            deadline, dseq = None, None
        state[key] = (t, deadline, dseq)
    for key, (_, deadline, dseq) in state.items():
        if deadline is not None:
            alerts_out.append((key, dseq, deadline))
    return sorted(alerts_out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rising_alert_matches_row_model(spark, seed):
    import datetime as dt
    rng = random.Random(seed)
    rows, clock = [], 0.0
    for seq in range(1, 600):
        clock += rng.choice([0.5, 1, 2, 3, 5, 8, 13])
        rows.append((seq, rng.choice("abcd"), float(rng.choice([-1, 0, 1, 2, 3, 3, 4, 5])), clock))
    epoch = dt.datetime(1970, 1, 1)
    df = spark.createDataFrame([(s, k, t, epoch + dt.timedelta(seconds=a)) for s, k, t, a in rows],
                               "seq long, id string, temperature double, arrived timestamp")
    got = sorted((r.id, r.seq, (r.fire_time - epoch).total_seconds())
                 for r in alerts.rising_alert(df, 10.0, buckets=5).collect())
    assert got == rise_model(rows, 10.0)


@pytest.mark.parametrize("rows", [
    [(i if i < 9990 else i + 10**9, i) for i in range(10_000)],  # ten rows far behind the others
    [(7, i) for i in range(10_000)],  # one leading value
])
def test_hot_keys_are_cut_by_rows(spark, rows):
    df = spark.createDataFrame([("hot", a, b) for a, b in rows] + [("cold", 1, 1)], "id string, a long, b long")
    cut = ordered.add_order_buckets(df, ["id"], ["a", "b"], rows_per_piece=1000)
    sizes = {(r["id"], r["_bucket"]): r["count"] for r in cut.groupBy("id", "_bucket").count().collect()}
    assert sizes.pop(("cold", 0)) == 1
    assert len(sizes) == 10 and max(sizes.values()) < 2000
    places = cut.where("id = 'hot'").orderBy("a", "b").select("_bucket").toPandas()["_bucket"]
    assert places.is_monotonic_increasing
