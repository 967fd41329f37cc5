"""Approximate jobs stay within their error bounds; user functions equal native forms."""

from __future__ import annotations

import math
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamlens.functions import hash_times_double, hash_times_int, split_keep_inner
from streamlens.operators import approx, udfs, words
from streamlens.plans import readings, text
from streamlens.sources.tables import sensor_readings, text_lines
from tests.frames import duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_per_hour_within_5_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.hour.replace(tzinfo=None): r.approx_sensors
           for r in readings.approx_distinct_sensors_hourly(spark, d).collect()}
    exact = dict(duck(d).execute(
        "SELECT timezone('UTC', to_timestamp(floor(ts / 3600) * 3600)), count(DISTINCT id) "
        "FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["odd"])
def test_quantiles_within_rank_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {(r.id, r.day): r for r in readings.approx_temperature_quantiles_daily(spark, d).collect()}
    groups = duck(d).execute(
        "SELECT id, DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER), list(temperature ORDER BY temperature) "
        "FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(groups) == len(got)
    for key_id, day, xs in groups:
        r = got[(key_id, day)]
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            rank = max(1, math.ceil(q * n))
            slack = max(1, math.floor(0.01 * n))
            allowed = {xs[j - 1] for j in range(max(1, rank - slack), min(n, rank + slack) + 1)}
            assert v in allowed


@pytest.mark.parametrize("capacity", [2000, 50])
def test_heavy_hitters_bounds(spark, data_root, capacity):
    lines = text_lines(spark, f"{data_root}/odd")
    toks = words.tokenize(lines)
    exact = Counter({r.word: r["count"] for r in words.word_count(toks).collect()})
    n = sum(exact.values())
    got = {r.word: r.est_count for r in approx.heavy_hitters(toks, 20, capacity).collect()}
    assert len(got) == min(20, len(exact))
    bound = n / (capacity + 1)
    for w, est in got.items():
        assert abs(est - exact[w]) <= bound
    if capacity >= 1000:
        c20 = sorted(exact.values(), reverse=True)[19]
        for w, c in exact.items():
            if c > c20 + 0.002 * n:
                assert w in got
        for w in got:
            assert exact[w] >= c20 - 0.002 * n


def test_sql_hash_functions_agree_with_columns(spark, data_root):
    udfs.register_hash_functions(spark)
    r = sensor_readings(spark, f"{data_root}/odd").filter("id IS NOT NULL")
    r.createOrReplaceTempView("hash_readings")
    sql = spark.sql("SELECT seq, key_hash_int(id) AS a, key_hash_scaled(id) AS b FROM hash_readings")
    cols = r.select("seq", hash_times_int("id").alias("a"), hash_times_double("id").alias("b"))
    assert sql.exceptAll(cols).count() == 0 and cols.exceptAll(sql).count() == 0


def test_table_function_agrees_with_native_split(spark, data_root):
    udfs.register_split_pieces(spark)
    d = f"{data_root}/odd"
    r = sensor_readings(spark, d)
    r.createOrReplaceTempView("lateral_readings")
    from streamlens.plans.readings import LATERAL_SPLIT_SPARK_SQL
    via_udtf = spark.sql(LATERAL_SPLIT_SPARK_SQL.format(view="lateral_readings"))
    native = readings.lateral_split(spark, d)
    assert via_udtf.exceptAll(native).count() == 0 and native.exceptAll(via_udtf).count() == 0


def test_aggregate_function_forms_agree(spark, data_root):
    d = f"{data_root}/odd"
    udfs.register_avg_udaf(spark)
    r = sensor_readings(spark, d).filter("id IS NOT NULL")
    r.createOrReplaceTempView("udaf_readings")
    sql = {x.id: x.a for x in spark.sql("SELECT id, avg_temp(temperature) AS a FROM udaf_readings GROUP BY id").collect()}
    merged = {x.id: x.avg_temp for x in readings.udaf_avg(spark, d).collect()}
    native = {x.id: x.avg_temp for x in readings.group_count_avg(spark, d).collect()}
    assert sql.keys() == merged.keys() == native.keys()
    for k, v in native.items():
        for other in (sql[k], merged[k]):
            assert (v is None and other is None) or math.isclose(v, other, rel_tol=1e-9)


def test_task_index_map_keeps_every_row(spark, data_root):
    d = f"{data_root}/odd"
    out = readings.rich_map_task_index(spark, d)
    n_parts = sensor_readings(spark, d).filter("id IS NOT NULL").rdd.getNumPartitions()
    stats = out.agg(F.count("*"), F.countDistinct("seq"), F.min("task"), F.max("task")).first()
    expected = sensor_readings(spark, d).filter("id IS NOT NULL").count()
    assert stats[0] == stats[1] == expected and 0 <= stats[2] and stats[3] < max(n_parts, 1)


def test_task_setup_and_teardown_run_once_per_task(spark, tmp_path):
    def setup(index):
        (tmp_path / f"start-{index}-{uuid.uuid4().hex}").touch()
        return index

    def teardown(index):
        (tmp_path / f"end-{index}-{uuid.uuid4().hex}").touch()

    def fail_on_seven(index, rows):
        if (rows["id"] == 7).any():
            raise ValueError("made up for the test")
        return rows

    def noted(kind):
        return sorted(int(f.name.split("-")[1]) for f in tmp_path.glob(f"{kind}-*"))

    df = spark.range(0, 12, 1, 3)
    assert udfs.map_with_task_index(df, ["id"], setup, teardown).count() == 12
    assert noted("start") == noted("end") == [0, 1, 2]
    with pytest.raises(Exception, match="made up for the test"):
        udfs.map_with_task_index(df.where("id BETWEEN 4 AND 7"), ["id"], setup, teardown, fail_on_seven).collect()
    assert noted("start").count(1) == noted("end").count(1) == 2


def test_partition_by_key_colocates(spark, data_root):
    out = readings.partition_by_key(spark, f"{data_root}/odd")
    per_key = out.groupBy("id").agg(F.countDistinct("task").alias("tasks"))
    assert per_key.filter("tasks > 1").count() == 0


def test_word_positions(spark):
    df = spark.createDataFrame([(1, "a  b "), (2, " a"), (3, ""), (4, "  ")], "line_id long, value string")
    got = [tuple(r) for r in words.tokenize(df).orderBy("line_id", "position").collect()]
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (2, 0, ""), (2, 1, "a"), (3, 0, "")]
    assert split_keep_inner is not None


def test_top_words_ties_binary_order(spark):
    df = spark.createDataFrame([(1, "b a B é e")], "line_id long, value string")
    got = [(r["rank"], r.word) for r in words.top_words(words.word_count(words.tokenize(df)), 3).collect()]
    assert got == [(1, "B"), (2, "a"), (3, "b")]
    assert text.top_words is not None
