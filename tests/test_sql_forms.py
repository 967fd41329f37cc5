"""Jobs written in SQL text equal their column forms; small jobs with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from streamlens.operators import keyed_state, routing, windows
from streamlens.plans import readings
from streamlens.sources.tables import sensor_readings
from tests.frames import bag_difference, spark_rows


def _same(one, other):
    assert one.columns == other.columns
    assert bag_difference(spark_rows(one), spark_rows(other)) is None


def test_select_where(spark, data_root):
    r = sensor_readings(spark, f"{data_root}/odd")
    for sensor in ("sensor_1", "it's"):
        _same(routing.select_where_sql(r, sensor), routing.select_where(r, sensor))


def test_group_count_avg(spark, data_root):
    sensor_readings(spark, f"{data_root}/odd").createOrReplaceTempView("grouped_readings")
    _same(spark.sql(readings.GROUP_COUNT_AVG_SPARK_SQL.format(view="grouped_readings")),
          readings.group_count_avg(spark, f"{data_root}/odd"))


def test_tumble_count_avg(spark, data_root):
    _same(windows.tumble_count_avg_sql(sensor_readings(spark, f"{data_root}/odd")),
          readings.tumble_count_avg(spark, f"{data_root}/odd"))


def test_latest_value_per_sub_key(spark):
    rows = [(1, "a", "x", 1.0), (3, "a", "x", 3.0), (2, "a", "x", 2.0), (4, "a", "y", 4.0), (5, "a", "y", None),
            (6, None, "x", 6.0), (7, "b", None, 7.0), (8, "c", "x", 8.0)]
    keyed = spark.createDataFrame(rows, "seq long, id string, sub_key string, value double")
    assert {r["id"]: r["latest"] for r in keyed_state.keyed_latest_map(keyed).collect()} == {
        "a": {"x": 3.0, "y": 4.0}, "c": {"x": 8.0}}


def test_processing_time_is_the_time_of_the_run(spark, data_root):
    before = dt.datetime.now().timestamp()
    rows = readings.proctime_column(spark, f"{data_root}/odd").collect()
    assert len(rows) == sensor_readings(spark, f"{data_root}/odd").count()
    assert all(before - 1 <= r["pt"].timestamp() <= dt.datetime.now().timestamp() + 1 for r in rows)
