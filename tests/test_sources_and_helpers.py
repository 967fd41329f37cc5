"""Text-file and CSV sources, table views, partition helpers and table aggregates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamlens.operators import keyed_state, partitioning, udfs, words
from streamlens.sources import files
from streamlens.sources.tables import sensor_readings


def test_text_folder_lines_and_word_count(spark, tmp_path):
    folder = tmp_path / "txt"
    folder.mkdir()
    (folder / "a.txt").write_text("hello world\nhello  you\n\nhow are you\n")
    (folder / "b.txt").write_text("hello\r\nyou ")
    lines = files.text_files(spark, str(folder))
    got = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.value) for r in lines.collect())
    assert got == [("a.txt", 1, "hello world"), ("a.txt", 2, "hello  you"), ("a.txt", 3, ""),
                   ("a.txt", 4, "how are you"), ("b.txt", 1, "hello\r"), ("b.txt", 2, "you ")]
    counts = {r.word: r["count"] for r in words.word_count(words.tokenize(lines)).collect()}
    assert counts == {"hello": 2, "world": 1, "": 2, "you": 3, "how": 1, "are": 1, "hello\r": 1}
    assert lines.select("line_id").distinct().count() == 6


@pytest.mark.parametrize("split", ["7", "1000", "128m"])
def test_line_numbers_over_file_splits(spark, tmp_path, monkeypatch, split):
    """Lines cut by splits, splits without a line of their own, and line ends that are none."""
    texts = {"a": [f"{i} " + "x" * (i % 40) for i in range(150)] + ["", "", "\r", "a\u2028b\x0c", "long " * 60, "end"], "b": ["", "only", ""], "empty": []}
    for name, lines in texts.items():
        (tmp_path / f"{name}.txt").write_bytes("".join(f"{line}\n" for line in lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = files.numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name, lines in texts.items():
        got = sorted((r.line_no, r.value) for r in rows if r.file_name.endswith(f"/{name}.txt"))
        assert got == list(enumerate(lines, 1))


def test_csv_table_and_view(spark, tmp_path):
    path = tmp_path / "sensor.csv"
    path.write_text("sensor_1,1547718199,35.8\nsensor_6,1547718201,15.4\n")
    files.csv_table(spark, str(path), view="sensor_csv")
    got = spark.sql("SELECT id, temperature FROM sensor_csv WHERE id = 'sensor_1'").collect()
    assert [(r.id, r.temperature) for r in got] == [("sensor_1", 35.8)]
    bad = tmp_path / "bad.csv"
    bad.write_text("sensor_1,abc,35.8\n")
    with pytest.raises(Exception):
        files.csv_table(spark, str(bad)).collect()


def test_csv_messages_and_as_table(spark):
    msgs = spark.createDataFrame([(0, 1, "sensor_1,5,1.5"), (0, 2, "x,y,z")],
                                 "kafka_partition int, msg_offset long, value string")
    rows = {r.msg_offset: (r.id, r.ts, r.temperature) for r in files.csv_messages_table(msgs).collect()}
    assert rows[1] == ("sensor_1", 5, 1.5) and rows[2][1] is None
    t = files.as_table(files.from_rows(spark, [("a", 1, 2.0)], "id string, timestamp long, temperature double"),
                       {"id": "id", "ts": "timestamp", "temp": "temperature"}, view="renamed")
    assert t.columns == ["id", "ts", "temp"]
    assert spark.sql("SELECT temp FROM renamed").first()[0] == 2.0


def test_partition_helpers(spark, data_root):
    r = sensor_readings(spark, f"{data_root}/odd")
    assert partitioning.spread_evenly(r, 5).rdd.getNumPartitions() == 5
    assert partitioning.to_single_task(r).rdd.getNumPartitions() == 1
    assert partitioning.to_single_task(r).count() == r.count()


def test_table_aggregate_top_values_equals_native(spark, data_root):
    r = sensor_readings(spark, f"{data_root}/odd").filter("id IS NOT NULL AND temperature IS NOT NULL")
    via_udf = {(x.id, x["rank"]): x.temperature for x in udfs.top_values(r, ["id"], "temperature", 2).collect()}
    native = {(x.id, x["rank"]): x.temp for x in keyed_state.top_k_per_key(r, 2).collect()}
    assert via_udf == native


def test_window_apply(spark):
    rows = [("a", 1, 5.0), ("a", 3, 7.0), ("a", 16, 1.0), ("b", 2, 2.0)]
    df = spark.createDataFrame(rows, "id string, ts long, temperature double") \
        .withColumn("rt", F.timestamp_seconds("ts"))

    def count_rows(key, pdf):
        import pandas as pd
        return pd.DataFrame({"id": [key[0]], "end_ms": [int(key[2].timestamp() * 1000)], "cnt": [len(pdf)]})

    got = sorted(tuple(x) for x in udfs.window_apply(df, "id", "rt", "15 seconds", count_rows,
                                                      "id string, end_ms long, cnt long").collect())
    assert got == [("a", 15000, 2), ("a", 30000, 1), ("b", 15000, 1)]
