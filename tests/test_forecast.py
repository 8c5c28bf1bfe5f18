"""Forecast messages, report and the keyed merge."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamwright.operators import forecast
from streamwright.plans.merge import merge_forecasts


def _frames(spark, rows):
    return spark.createDataFrame(rows, "series string, frame_no long, partition int, offset long, "
                                       "flows array<double>, supplied_flow double, time double")


def test_message_and_report(spark):
    flows = [10.0 * i for i in range(1, 13)]
    fc = forecast.last_value_forecasts(_frames(spark, [("d", 0, 0, 5, flows, 999.0, 1538352000.0)]))
    msg = forecast.forecast_messages(fc).first().value
    assert msg == "10.0;20.0;30.0;40.0;50.0;60.0;70.0;80.0;90.0;100.0;110.0;120.0;165.0;1.538352E9"
    rep = forecast.forecast_report(fc).first()
    assert (rep.predicted, rep.actual, rep.time) == (165.0, 120.0, 1538352000.0)


def test_round_trip(spark):
    rows = [("d", i, 0, i, [float(i) + 0.25] * 11 + [float("nan")], -1.0, 1.77241044e9) for i in range(3)]
    assert all(r.same for r in forecast.flow_message_roundtrip(_frames(spark, rows)).collect())


def test_merge_is_idempotent_and_order_free(spark, tmp_path):
    rows = [("d", 0, 0, 10, [90.0] * 12, 1.0, 100.0), ("d", 1, 0, 11, [120.0] * 12, 1.0, 130.0),
            ("d", 2, 1, 3, [50.0] * 12, 1.0, 100.0), ("e", 0, 0, 12, [85.0] * 12, 1.0, 100.0)]
    fc = forecast.last_value_forecasts(_frames(spark, rows)).select(
        "series", "time", "predicted", "actual", "partition", "offset", "frame_no")
    once = sorted(merge_forecasts(spark, str(tmp_path / "a"), fc).collect())
    twice = merge_forecasts(spark, str(tmp_path / "a"), fc)
    assert sorted(twice.collect()) == once
    merge_forecasts(spark, str(tmp_path / "b"), fc.where(F.col("frame_no") >= 1))
    split = merge_forecasts(spark, str(tmp_path / "b"), fc.where(F.col("frame_no") < 1))
    assert sorted(split.collect()) == once
    winner = [r for r in once if r.series == "d" and r.time == 100.0][0]
    assert (winner.partition, winner.offset, winner.actual) == (1, 3, 50.0)
