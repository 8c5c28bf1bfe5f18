"""Forecast operators over frames: correction, reports, messages, statistics.

Frames are rows ``series, frame_no, flows ARRAY<DOUBLE>(12), supplied_flow,
time``.  The last-value stand-in forecasts the 12th flow; stored recurrent
models are scored by :mod:`streamwright.operators.scoring`.  Everything here
is a native column expression or a partially aggregated group-by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamwright.functions.columns import is_finite
from streamwright.functions.correction import (DEFAULT_CORRECTION, Correction, apply_correction,
                                               correction_branch, scale_flows)
from streamwright.functions.numbers import join_doubles, parse_every_field

SERIES = "series"


def last_flow(lag: int = 12):
    """The 12th input flow: the last-value forecast, and what the job calls 'actual'."""
    return F.try_element_at(F.col("flows"), F.lit(lag))


def last_value_forecasts(frames: DataFrame, correction: Correction | None = DEFAULT_CORRECTION,
                         lag: int = 12) -> DataFrame:
    """Add ``raw`` (12th flow), ``predicted`` (corrected raw) and ``actual``.

    ``actual`` is the 12th input flow, as the job reports it: neither the
    value being forecast nor the 13th slot.  ``correction=None`` skips the
    correction step.
    """
    y = last_flow(lag)
    predicted = apply_correction(y, correction) if correction is not None else y
    return frames.withColumn("raw", y).withColumn("predicted", predicted).withColumn("actual", y)


def correct_forecast(frames: DataFrame, c: Correction = DEFAULT_CORRECTION) -> DataFrame:
    """The correction applied to each frame's last-value forecast, with its branch."""
    y = last_flow()
    return frames.select(SERIES, "frame_no", y.alias("y"),
                         apply_correction(y, c).alias("corrected"),
                         correction_branch(y, c.low, c.high, c.high_gain, c.cap).alias("branch"))


def correction_branch_counts(frames: DataFrame, c: Correction = DEFAULT_CORRECTION) -> DataFrame:
    """Frames per series and correction branch."""
    return (correct_forecast(frames, c).groupBy(SERIES, "branch")
            .agg(F.count(F.lit(1)).alias("frames")))


def forecast_report(forecasts: DataFrame) -> DataFrame:
    """Per frame: predicted flow, the 'actual' (12th input) flow and the time."""
    return forecasts.select(SERIES, "frame_no", "predicted", "actual", "time")


def forecast_message(flows="flows", predicted="predicted", time="time", lag: int = 12):
    """The output message: 12 flows, the prediction and the time joined by ``;``.

    Numbers are written as Java writes doubles (``12.0``, ``1.538352E9``),
    with no trailing ``;``.  Frames never hold nulls (rejected before), which
    matters because nulls are skipped.
    """
    def col(c):
        return F.col(c) if isinstance(c, str) else c
    f = col(flows)
    return join_doubles([f[i] for i in range(lag)] + [col(predicted), col(time)])


def forecast_messages(forecasts: DataFrame) -> DataFrame:
    return forecasts.select(SERIES, "frame_no", forecast_message().alias("value"))


def flow_message_roundtrip(frames: DataFrame) -> DataFrame:
    """Format each frame as a message, parse it back and compare all 14 numbers.

    Spark's equality treats NaN as equal to NaN, which is what a round trip
    needs.
    """
    msg = forecast_message("flows", "supplied_flow", "time")
    original = F.concat("flows", F.array("supplied_flow", "time"))
    back = parse_every_field("message")
    return (frames.select(SERIES, "frame_no", msg.alias("message"), original.alias("original"))
            .select(SERIES, "frame_no", "message",
                    ((F.size(back) == F.size("original"))
                     & F.coalesce(back == F.col("original"), F.lit(False))).alias("same")))


def scaled_flows(frames: DataFrame, scale: float) -> DataFrame:
    """Each frame's flows multiplied by the model's input scale."""
    return frames.select(SERIES, "frame_no", scale_flows("flows", scale).alias("scaled"))


def flow_hourly_profile(frames: DataFrame) -> DataFrame:
    """Mean supplied flow per series and UTC hour of day of the frame time.

    Frames with a non-finite supplied flow or time are left out.
    """
    hour = F.floor(F.pmod(F.col("time"), F.lit(86400.0)) / F.lit(3600.0)).cast("int")
    return (frames.where(is_finite("supplied_flow") & is_finite("time"))
            .groupBy(SERIES, hour.alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("frames"), F.avg("supplied_flow").alias("mean_flow")))


def flow_quantiles(frames: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of the supplied flow per series.

    NaN flows are excluded; ``frames`` counts the rest exactly.
    """
    q = F.percentile_approx("supplied_flow", [0.5, 0.95], accuracy)
    return (frames.where(~F.isnan("supplied_flow"))
            .groupBy(SERIES)
            .agg(F.count(F.lit(1)).alias("frames"), q.alias("q"))
            .select(SERIES, "frames", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Error per series and model against each frame's supplied flow.

    Input rows: ``series, model_id, predicted, supplied_flow``.  Only frames
    where both are finite count.
    """
    err = F.col("predicted") - F.col("supplied_flow")
    return (forecasts.where(is_finite("predicted") & is_finite("supplied_flow"))
            .groupBy(SERIES, "model_id")
            .agg(F.count(F.lit(1)).alias("frames"),
                 F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse")))


def upsert_winners(rows: DataFrame) -> DataFrame:
    """One row per (series, time): the one from the largest (partition, offset).

    Two frames ending in the same record are told apart by frame number.  The
    choice is a maximum, so it is commutative and idempotent: merging the
    same rows again, or in any split of batches, leaves the same result.
    """
    best = F.max_by(F.struct("predicted", "actual", "partition", "offset", "frame_no"),
                    F.struct("partition", "offset", "frame_no"))
    return (rows.groupBy(SERIES, "time").agg(best.alias("b"))
            .select(SERIES, "time", "b.predicted", "b.actual", "b.partition", "b.offset", "b.frame_no"))
