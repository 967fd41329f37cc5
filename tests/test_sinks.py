"""Sinks: payloads, file round trips, client transports and the database upsert."""

from __future__ import annotations

import glob
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from streamlens.plans import delivery
from streamlens.sinks import documents, files
from streamlens.sources.tables import sensor_readings


class FileHashClient:
    """A stand-in hash store that appends each write to a file in a test folder."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.fh = open(self.path, "a")

    def hset(self, name, field, value):
        self.fh.write(json.dumps([name, field, value]) + "\n")

    def bulk(self, actions):
        for a in actions:
            self.fh.write(json.dumps(a) + "\n")

    def close(self):
        self.fh.close()


def test_documents_ids_stable(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    payload = delivery.reading_documents(spark, d)
    folder = str(tmp_path)
    documents.write_documents(payload, lambda: FileHashClient(folder), bulk_size=97)
    documents.write_documents(payload, lambda: FileHashClient(folder), bulk_size=97)
    docs = {}
    for path in glob.glob(f"{folder}/*.jsonl"):
        for line in open(path):
            a = json.loads(line)
            docs[a["_id"]] = a
    complete = sensor_readings(spark, d).filter("id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL")
    assert len(docs) == complete.count() == payload.count()
    assert all(a["_index"] == "sensor" and set(a["_source"]) == {"id", "temp", "ts"} for a in docs.values())


def test_csv_export_round_trip(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    lines = delivery.filtered_csv_export(spark, d)
    out = str(tmp_path / "csv")
    files.write_csv_lines(lines, out)
    back = spark.read.schema("id string, temperature double").csv(out)
    expected = (sensor_readings(spark, d).filter("id = 'sensor_6' AND temperature IS NOT NULL")
                .select("id", "temperature"))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    assert all("," in r.line and "." in r.line.split(",")[1] for r in lines.collect())


def test_csv_stream_refuses_updating_result(spark, data_root, tmp_path):
    (tmp_path / "empty").mkdir()
    src = spark.readStream.schema("seq bigint, id string, ts bigint, temperature double, arrived timestamp") \
        .parquet(str(tmp_path / "empty"))
    counts = src.groupBy("id").count().select(F.concat_ws(",", "id", F.col("count").cast("string")).alias("line"))
    with pytest.raises(Exception, match="(?i)append"):
        files.start_csv_stream(counts, str(tmp_path / "out"), str(tmp_path / "ck")).stop()


def _derby_url():
    return f"jdbc:derby:memory:sensordb_{uuid.uuid4().hex[:8]};create=true"
