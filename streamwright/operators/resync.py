"""Frames cut at their times, for detectors whose records lost or gained a field.

Cutting every 14 values goes wrong for all later frames once one value is
missing.  No flow is as large as an epoch time, so a time can also be told by
its size: here it ends a segment, and a bad segment costs only itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamwright.functions.columns import is_finite
from streamwright.operators.framing import (CHUNK_OFFSETS, LAG, SERIES, parsed_records, reporting_interval,
                                            with_start_ordinals)

EARLIEST_TIME = 1e9  # epoch seconds; flows stay far below
# So many segments of a series stay together: neighbours report the same moments, which are then counted before they are shuffled.
BLOCK_SEGMENTS = 256


def _is_time(value: Column) -> Column:
    """A finite value that is an epoch time (NaN sorts above infinity)."""
    return F.coalesce((value >= EARLIEST_TIME) & (value < float("inf")), F.lit(False))


def segments(records: DataFrame, lag: int = LAG, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """All segments that end in a time: ``series, segment_no, partition, offset, size, bad_fields, vals``.

    The times before a record, counted by the two-level prefix sum of the
    framing, number its segments.  ``vals`` is filled only for segments of
    ``lag + 2`` values, so a series that sends no times gathers no values.
    """
    width = lag + 2
    ends = F.array_compact(F.transform("vals", lambda x, i: F.when(_is_time(x), i + 1)))
    times = lambda vals: F.size(F.filter(vals, _is_time))
    recs = parsed_records(records, chunk_offsets=chunk_offsets, count=times).withColumn("ends", ends)
    edges = F.concat(F.array(F.lit(0)), "ends", F.array(F.size("vals")))
    pieces = (with_start_ordinals(recs).withColumn("edges", edges)
              .select(SERIES, "topic", "partition", "offset", "vals", "edges", "start", "n",
                      F.explode(F.sequence(F.lit(0), F.col("n"))).alias("k"))
              .select(SERIES, (F.col("start") + F.col("k")).alias("segment_no"), (F.col("k") < F.col("n")).alias("ended"),
                      F.struct("topic", "partition", "offset").alias("at"),
                      F.expr("slice(vals, edges[k] + 1, edges[k + 1] - edges[k])").alias("piece"))
              .where(F.size("piece") > 0)
              .withColumn("block", F.floor(F.col("segment_no") / BLOCK_SEGMENTS)).repartition(SERIES, "block"))
    whole = Window.partitionBy(SERIES, "block", "segment_no")
    sized = pieces.withColumn("size", F.sum(F.size("piece")).over(whole))
    stitched = F.sort_array(F.collect_list(F.when(F.col("size") == width, F.struct("at", "piece"))))
    return (sized.groupBy(SERIES, "block", "segment_no", "size")
            .agg(stitched.alias("pieces"), F.max("at").alias("at"), F.max("ended").alias("ended"),
                 F.sum(F.size("piece") - F.size(F.array_compact("piece"))).alias("bad_fields"))
            .where("ended")
            .select(SERIES, "segment_no", "at.partition", "at.offset", "size", "bad_fields",
                    F.flatten(F.transform("pieces", lambda p: p["piece"])).alias("vals")))


def is_frame(lag: int = LAG) -> Column:
    return (F.col("size") == lag + 2) & (F.col("bad_fields") == 0)


def resynced_frames(cut: DataFrame, lag: int = LAG) -> DataFrame:
    """The segments that are frames, with named fields."""
    return cut.where(is_frame(lag)).select(
        SERIES, "segment_no", "partition", "offset", F.slice("vals", 1, lag).alias("flows"),
        F.try_element_at("vals", F.lit(lag + 1)).alias("supplied_flow"),
        F.try_element_at("vals", F.lit(lag + 2)).alias("time"))


def rebuilt_series(frames: DataFrame, interval: float = 30.0, intervals: dict[str, float] | None = None,
                   lag: int = LAG) -> DataFrame:
    """One flow per detector and moment, from all frames that report it.

    A frame reports the supplied flow at its time and its flows at the
    intervals before.  The value reported most often wins (ties: the
    smallest); ``reports`` counts all values and ``disputed`` those that differ.
    Values that are not finite and frames without a detector are left out.
    """
    back = reporting_interval(interval, intervals)
    reports = F.transform(F.concat("flows", F.array("supplied_flow")),
                          lambda flow, i: F.struct((F.col("time") - (lag - i) * back).alias("time"), flow.alias("flow")))
    counted = (frames.where(F.col(SERIES).isNotNull()).select(SERIES, F.explode(reports).alias("r"))
               .select(SERIES, "r.time", "r.flow").where(is_finite("flow"))
               .groupBy(SERIES, "time", "flow").agg(F.count(F.lit(1)).alias("n")))
    winner = F.max(F.struct("n", (-F.col("flow")).alias("low"), "flow"))
    return (counted.groupBy(SERIES, "time").agg(winner.alias("best"), F.sum("n").alias("reports"))
            .select(SERIES, "time", "best.flow", "reports", (F.col("reports") - F.col("best.n")).alias("disputed")))


def latest_frames(frames: DataFrame) -> DataFrame:
    """Per series, ``flows`` and ``time`` of the last frame by time whose flows are all finite."""
    last = F.max_by(F.struct("flows", "time"), F.struct("time", "segment_no"))
    return (frames.where(F.forall("flows", is_finite)).groupBy(SERIES).agg(last.alias("last"))
            .select(SERIES, "last.flows", "last.time"))


def fitted_corrections(scored: DataFrame, low: float = 82.0, high: float = 100.0) -> DataFrame:
    """Per model, the correction gains with the least squared error against the supplied flow.

    Takes ``model_id, raw, supplied_flow``.  A forecast below ``low`` moves by
    its distance from there times the low gain, one above ``high`` likewise, so
    both gains follow from sums over the frames.  A side without frames has a
    null gain.
    """
    raw, error = F.col("raw"), F.col("raw") - F.col("supplied_flow")
    below, above = F.when(raw < low, low - raw), F.when(raw > high, raw - high)
    sums = scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("frames"), F.sum(error * error).alias("squares"),
        F.count(below).alias("low_frames"), F.sum(below * error).alias("low_xy"), F.sum(below * below).alias("low_xx"),
        F.count(above).alias("high_frames"), F.sum(-above * error).alias("high_xy"), F.sum(above * above).alias("high_xx"))
    gain = lambda side: F.col(f"{side}_xy") / F.col(f"{side}_xx")
    saved = sum(F.coalesce(gain(side) * F.col(f"{side}_xy"), F.lit(0.0)) for side in ("low", "high"))
    return sums.select("model_id", "low_frames", "high_frames", gain("low").alias("low_gain"), gain("high").alias("high_gain"),
                       F.sqrt(F.col("squares") / F.col("frames")).alias("raw_rmse"),
                       F.sqrt(F.greatest(F.col("squares") - saved, F.lit(0.0)) / F.col("frames")).alias("fitted_rmse"))
