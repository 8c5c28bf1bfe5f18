"""The piecewise correction keeps its discontinuity and negative results."""

from __future__ import annotations

import math

from streamwright.functions.correction import DEFAULT_CORRECTION, apply_correction, correction_branch

CASES = [(0, -102.5, "low"), (50, 10, "low"), (81, 79.75, "low"), (82, 82, "none"), (100, 100, "none"),
         (101, 103.25, "high"), (150, 262.5, "high"), (192, 399, "high"), (193, 382.25, "high_drop"),
         (300, 730, "high_drop")]


def test_correction_table(spark):
    df = spark.createDataFrame([(float(y),) for y, _, _ in CASES] + [(float("nan"),)], "y double")
    c = DEFAULT_CORRECTION
    rows = df.select(apply_correction("y", c).alias("v"),
                     correction_branch("y", c.low, c.high, c.high_gain, c.cap).alias("b")).collect()
    for (y, expected, branch), r in zip(CASES, rows):
        assert r.v == expected and r.b == branch, y
    assert math.isnan(rows[-1].v) and rows[-1].b == "none"


def test_correction_is_not_folded(spark):
    y = 123.456789
    df = spark.createDataFrame([(y,)], "y double")
    assert df.select(apply_correction("y")).first()[0] == y + (y - 100.0) * 2.25
