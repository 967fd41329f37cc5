"""Column functions against plain-Python models of the same rules."""

from __future__ import annotations

import random

import pytest

from streamlens.functions import (
    double_text, hash_times_double, hash_times_int, reading_text, split_keep_inner,
    split_lines, string_hash32, utf16_length,
)
from streamlens.operators.udfs import java_string_hash


def model_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


SAMPLES = ["a  b ", " a", "", "  ", "sensor_1", "sensor_10", "zzzzzz", "polygenelubricants",
           "x\U0001F321y", "SENSOR_12", " sensor_12", "sensor_12 ", "sensor_１２",
           "a,,b,", ",,", "tab\there", "line\r", "café ", "___", "_a_", "a__b"]


def test_split_matches_model(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES] + [(None,)], "s string")
    for sep in [" ", ",", "_"]:
        got = {r.s: r.p for r in df.select("s", split_keep_inner("s", sep).alias("p")).collect()}
        for s in SAMPLES:
            assert got[s] == model_split(s, sep), (s, sep)
        assert got[None] is None


def test_split_examples(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), ("  ",)], "s string")
    got = [r.p for r in df.select(split_keep_inner("s", " ").alias("p")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], []]


def test_lines(spark):
    df = spark.createDataFrame([("a\nb\n",), ("a\r\nb",), ("a\n\n",), ("",), ("x",)], "s string")
    got = [r.p for r in df.select(split_lines("s").alias("p")).collect()]
    assert got == [["a", "b"], ["a\r", "b"], ["a", ""], [], ["x"]]


def test_utf16_length(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "s string")
    got = {r.s: r.n for r in df.select("s", utf16_length("s").alias("n")).collect()}
    for s in SAMPLES:
        assert got[s] == len(s.encode("utf-16-le")) // 2


def test_known_hashes(spark):
    df = spark.createDataFrame([("sensor_1",), ("sensor_10",), ("zzzzzz",), ("polygenelubricants",)], "s string")
    got = [(r.h, r.i, r.d) for r in df.select(string_hash32("s").alias("h"), hash_times_int("s").alias("i"),
                                                 hash_times_double("s").alias("d")).collect()]
    assert got == [(1262115052, -1036124876, 1552401513), (470860996, -2055098980, 579159025),
                   (-685785664, 1406798912, -843516366), (-2147483648, -2147483648, -2147483648)]


def test_hash_matches_model_on_random_strings(spark):
    rng = random.Random(7)
    alphabet = "abcXYZ_09 é中\U0001F600１"
    strings = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    got = df.select("s", string_hash32("s").alias("h")).collect()
    for r in got:
        assert r.h == java_string_hash(r.s)


@pytest.mark.parametrize("value, text", [
    (36.0, "36.0"), (-0.0, "-0.0"), (1e7, "1.0E7"), (9999999.0, "9999999.0"), (0.001, "0.001"),
    (0.0001, "1.0E-4"), (-12.25, "-12.25"), (30.0, "30.0"), (0.0, "0.0"), (123456.789, "123456.789"),
])
def test_double_text(spark, value, text):
    assert spark.createDataFrame([(value,)], "v double").select(double_text("v")).first()[0] == text


def test_reading_text(spark):
    df = spark.createDataFrame([("sensor_1", 1547718199, 35.8), ("s", -5, 1e7)], "id string, ts bigint, t double")
    got = [r[0] for r in df.select(reading_text("id", "ts", "t")).collect()]
    assert got == ["SensoReading{id='sensor_1', timestamp=1547718199, temperature=35.8}",
                   "SensoReading{id='s', timestamp=-5, temperature=1.0E7}"]


def test_shortest_double_text(spark):
    df = spark.createDataFrame([(1e23,), (1.7976931348623157e308,)], "v double")
    assert [r[0] for r in df.select(double_text("v")).collect()] == ["1.0E23", "1.7976931348623157E308"]
