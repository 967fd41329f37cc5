"""Live running results equal their batch forms across micro-batches, a crash within one, and a restart."""

from __future__ import annotations

import datetime as dt

import pytest

from streamlens.operators import  ordered, words
from streamlens.sources.messages import TS_PATTERN, valid_readings
from streamlens.sources.tables import LINES_SCHEMA, READINGS_SCHEMA, sensor_readings

ONCE = {"availableNow": True}


@pytest.fixture
def readings(spark, data_root, monkeypatch):
    """Readings of the odd table, whose busiest sensor is cut into pieces."""
    monkeypatch.setattr(ordered, "ROWS_PER_PIECE", 40)
    return sensor_readings(spark, f"{data_root}/odd")


def in_two_batches(spark, step, state_schema, first, second):
    """All output of a step over two batches, the state handed on."""
    rows, state = step(first, spark.createDataFrame([], state_schema))
    state = spark.createDataFrame(state.select(*spark.createDataFrame([], state_schema).columns).collect(), state_schema)
    return rows.unionByName(step(second, state)[0])


@pytest.fixture
def made_up(spark):
    """Two batches of made-up readings: a jump, rises, gaps, a late reading, nulls; the last row only moves the clock."""
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "a", 100, 1.0), (2, "a", 108, 12.0), (3, "b", 100, 5.0), (4, None, 101, 7.0), (5, "a", 130, None), (6, "b", 300, 4.0),
            (7, "a", 135, 30.0), (8, "b", 105, 4.0), (9, "a", 112, 29.0), (10, "b", None, 20.0), (11, "b", 305, 21.5), (12, None, 90_000, None)]
    rows = [(*r, start + dt.timedelta(seconds=7 * r[0] + (1000 if r[1:] == (None, 90_000, None) else 0))) for r in rows]
    whole = spark.createDataFrame(rows, READINGS_SCHEMA)
    return whole.where("seq < 12"), whole.where("seq <= 6"), whole.where("seq > 6")


def test_messages_are_parsed_once(spark, capsys):
    """A filter on parsed fields must not parse the messages again."""
    lines = spark.createDataFrame([], LINES_SCHEMA)
    valid_readings(lines).where("id is not null and ts is not null").explain()
    assert capsys.readouterr().out.count(TS_PATTERN) == 1
