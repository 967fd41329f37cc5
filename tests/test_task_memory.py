"""What the tasks of large inputs hold in memory, as the plans show it."""

from __future__ import annotations

import pytest

from streamlens.operators import activity, rolling, windows
from streamlens.sources import files

READINGS = "seq long, id string, ts long, temperature double, arrived timestamp"


@pytest.fixture
def readings(spark):
    return spark.createDataFrame([(i, f"s{i % 3}", i, float(i % 7 - 3), None) for i in range(50)], READINGS)


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_sliding_windows_are_counted_after_the_shuffle(readings, capsys):
    counted, read = plan(windows.hop_count(readings), capsys).split("Exchange")
    assert "HashAggregate" in counted and "HashAggregate" not in read


def test_only_cut_keys_are_ordered_twice(readings, capsys):
    """Totals of pieces concern the keys in several pieces: other rows are left out before they are sorted."""
    shown = plan(rolling.resettable_fold(readings), capsys)
    assert "Filter (_pieces" not in shown


def test_folds_are_sorted_apart_from_segments(readings, capsys):
    lines = plan(rolling.resettable_fold(readings), capsys).splitlines()
    first = next(i for i, line in enumerate(lines) if "Window" in line)
    below = next(line for line in lines[first + 1 :] if "Exchange" in line or "Window" in line)
    assert "Exchange" in below


def test_bursts_are_aggregated_without_another_sort(readings, capsys):
    """Totals of pieces may be sorted: there are few of them."""
    lines = plan(activity.burst_profiles(readings), capsys).splitlines()
    by_burst = [line for line in lines if "Aggregate(" in line and "session_start" in line.split("functions")[0]]
    assert by_burst and not [line for line in by_burst if "SortAggregate" in line]


def test_numbered_lines_are_not_shuffled(spark, tmp_path, capsys):
    (tmp_path / "lines.txt").write_text("a\nb\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large file
    try:
        shown = plan(files.numbered_lines(spark, str(tmp_path)), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in shown and "SortMergeJoin" not in shown
