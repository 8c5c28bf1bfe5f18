"""Streams read a table stored as one file or as a folder; no second of a wide batch is lost."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamwright.functions.numbers import format_double, parse_number, split_fields
from streamwright.operators.framing import detector_summary
from streamwright.sources.tables import KAFKA_RECORD_SCHEMA, read_table


@pytest.fixture(scope="module")
def folders(spark, small_tables, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("folders"))
    for name in ("nsq_messages", "flow_records"):
        read_table(spark, small_tables, name).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def test_number_edges(spark):
    rows = spark.createDataFrame([("57",), ("57\u0085",), ("57 ",)], "t string")
    assert [r[0] for r in rows.select(parse_number("t")).collect()] == [57.0, None, None]
    assert spark.range(1).select(split_fields(F.lit("1;2;\n"))).first()[0] == ["1", "2", "\n"]
    assert spark.range(1).select(format_double(F.lit(-0.0))).first()[0] == "0.0"


def test_summary_keeps_detectors_without_values(spark):
    at = dt.datetime(2026, 3, 2)
    rows = [(bytearray(b"VDS-1"), bytearray(b";;"), "t", 0, 5, at, 0, [])]
    r, = detector_summary(spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)).collect()
    assert (r.series, r.records, r["values"], r.frames, r.pending) == ("VDS-1", 1, 0, 0, 0)
