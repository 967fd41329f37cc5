"""Hourly summaries and follow-up notices that late readings correct, across a crash and a restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from streamlens.operators import timers
from streamlens.sources.tables import sensor_readings
from streamlens.streaming import jobs, sources, summaries
from tests.frames import bag_difference, spark_rows
from tests.streams import deliver, land_in_order

ONCE = {"availableNow": True}


def crashed(checkpoint: str) -> None:
    """Leave the checkpoint as a crash between the last batch's output and its commit would."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def replay(files, tmp_path, spark, start):
    """Three runs; the first ends in a crash."""
    watched, ck = str(tmp_path / "in"), str(tmp_path / "ck")
    for i, part in enumerate((files[:2], files[2:3], files[3:])):
        deliver(part, watched)
        query = start(sources.readings_stream(spark, watched, max_files_per_trigger=1), ck)
        query.awaitTermination(600)
        query.stop()
        if not i:
            crashed(ck)


def test_hourly_summaries(spark, data_root, tmp_path):
    readings = sensor_readings(spark, f"{data_root}/odd")
    files = land_in_order(readings, str(tmp_path / "stage"), ["seq"], 4)
    table = str(tmp_path / "table")
    replay(files, tmp_path, spark, lambda stream, ck: summaries.start_hourly_summaries(stream, table, ck, ONCE))
    hour = F.timestamp_seconds(F.floor(F.col("ts") / 3600) * 3600).alias("hour")
    expected = readings.where("id is not null and ts is not null").select("id", "ts", "temperature").distinct().groupBy("id", hour).agg(
        F.count("*").alias("cnt"), F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"), F.avg("temperature").alias("avg_temp"))
    assert bag_difference(spark_rows(summaries.hourly_summaries(spark, table)), spark_rows(expected)) is None


def test_late_readings_withdraw_notices(spark, data_root, tmp_path):
    readings = sensor_readings(spark, f"{data_root}/odd")
    # Made up for the test: a late reading cancels a notice that is out, another comes between two that are.
    last = readings.agg(F.max("seq")).first()[0]
    late = [("late", 1_000_000), ("late", 1_000_030), ("clock", 1_900_000_000), ("late", 1_000_005), ("late", 1_000_025), ("late", 1_000_045)]
    own = spark.createDataFrame([(last + i, key, ts, 1.0, dt.datetime(2024, 4, 1)) for i, (key, ts) in enumerate(late, 1)], readings.schema)
    every = readings.unionByName(own)
    files = land_in_order(every.where(F.col("seq") <= last + 3), str(tmp_path / "stage"), ["seq"], 3)
    files += land_in_order(every.where(F.col("seq") > last + 3), str(tmp_path / "late"), ["seq"], 1, after=3)
    beat = spark.createDataFrame([(None, None, 2_000_000_000, None, None)], readings.schema)  # no reading: it lets the last timers fire
    files += land_in_order(beat, str(tmp_path / "beat"), ["ts"], 1, after=9)
    out = str(tmp_path / "out")
    replay(files, tmp_path, spark, lambda stream, ck: jobs.start_to_batches(jobs.standing_notice_log(stream), out, ck, ONCE))
    log = jobs.read_batches(spark, out, "id string, ts long, notice_at long, is_add boolean")
    assert {r.ts for r in log.where("id = 'late' and not is_add").collect()} >= {1_000_000}
    assert bag_difference(spark_rows(jobs.standing_notices(log)), spark_rows(timers.idle_sensor_notice(every))) is None
