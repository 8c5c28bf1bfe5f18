"""Field splitting and number parsing."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from streamwright.functions.numbers import (count_values, format_double, join_doubles, non_empty_fields, parse_every_field,
                                            parse_number, parse_values, split_fields)


def test_split_fields_drops_trailing_empties_only(spark):
    cases = [(";1;;2.5;", ["", "1", "", "2.5"]), (";;;", []), ("", [""]), ("1; ;2", ["1", " ", "2"])]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v string")
    assert [r[0] for r in df.select(split_fields("v")).collect()] == [e for _, e in cases]


def test_lenient_values_keep_slots(spark):
    df = spark.createDataFrame([(";1;;2.5;",), ("1; ;2",), ("NaN;-Infinity;x",)], "v string")
    got = [r[0] for r in df.select(parse_values("v")).collect()]
    assert got[0] == [1.0, 2.5]
    assert got[1] == [1.0, None, 2.0]
    assert math.isnan(got[2][0]) and got[2][1] == float("-inf") and got[2][2] is None


def _records(spark, values):
    return spark.createDataFrame(
        [(None, bytearray(v.encode()) if v is not None else None, "t", 0, i) for i, v in enumerate(values)],
        "key binary, value binary, topic string, partition int, offset long")


def test_java_number_format(spark):
    df = spark.createDataFrame([(x,) for x in [12.0, 1538352000.0, 0.001, 0.0, -102.5, 1e7, 9999999.0,
                                               float("nan"), float("inf"), float("-inf"), 57.25]], "x double")
    assert [r[0] for r in df.select(format_double("x")).collect()] == [
        "12.0", "1.538352E9", "0.001", "0.0", "-102.5", "1.0E7", "9999999.0",
        "NaN", "Infinity", "-Infinity", "57.25"]


def test_shortest_decimals(spark):
    draw = random.Random(8)
    numbers = [2e23, -2e23, 1e23, 8.41e21, 2.2250738585072014e-308, 1.7976931348623157e308, 1e-3, 9999999.999999998, 0.1 + 0.2, 123456.78901234567]
    numbers += [draw.uniform(0, 500) for _ in range(500)] + [float(f"{draw.randrange(1, 10**draw.randrange(1, 17))}e{draw.randrange(-300, 290)}") for _ in range(2000)]
    rows = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", format_double("x").alias("text")).collect()
    digits = lambda text: len(text.lower().split("e")[0].replace("-", "").replace(".", "").strip("0"))
    assert [r for r in rows if float(r.text) != r.x or digits(r.text) > digits(repr(r.x))] == []
    assert rows[0].text == "2.0E23"


def test_whole_records_parse_as_their_fields_do(spark):
    draw = random.Random(3)
    values = ["", ";;", "1;2.5", ";1;;", "NaN;1", " 1;2", "1d;2f", "0x1p3;inf", "1e400;-0;.5;5.;.;e5;+;1.e3"]
    values += [";".join("".join(draw.choices("019.eE+-", k=draw.randrange(6))) for _ in range(4)) for _ in range(2000)]
    one_by_one = F.transform(non_empty_fields("v"), parse_number)
    wrong = (~parse_values("v").eqNullSafe(one_by_one) | (count_values("v") != F.size(one_by_one))
             | ~parse_every_field("v").eqNullSafe(F.transform(F.split("v", ";"), parse_number)))
    assert spark.createDataFrame([(v,) for v in values], "v string").where(wrong).collect() == []


def test_joined_doubles(spark):
    rows = [(1.5, -0.0, 2e23), (12.0, 3.0, 1e7), (float("nan"), float("-inf"), 0.1 + 0.2)]
    got = spark.createDataFrame(rows, "a double, b double, c double").select(join_doubles([F.col(c) for c in "abc"])).collect()
    assert [r[0] for r in got] == ["1.5;0.0;2.0E23", "12.0;3.0;1.0E7", "NaN;-Infinity;0.30000000000000004"]
