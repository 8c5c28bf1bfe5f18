"""Cutting a number stream into fixed-length frames.

A frame is ``lag + 2`` consecutive values of one series (12 flows, the
supplied flow, the time).  Frames run across record boundaries: a record may
hold part of a frame, exactly one, or several.  Values are ordered by
(topic, partition, offset, position) within a series and cut into groups of
``width`` numbered from 0.  A non-number keeps its slot as null, so one bad
field rejects only its own frame and never shifts later ones.  The last
group of a series, when shorter than ``width``, is pending and emits nothing.

Distributed plan (no series is ever gathered into one task):

1. Skip tombstones, count each record's values and bring the records of one
   series and chunk (see 2) together, still as text, which is shorter than the
   numbers.  This one shuffle and its sort serve the removal of repeated record
   identities, the prefix sum and its join; the values are parsed after it.
2. Give every record the ordinal of its first value inside its series with a
   two-level prefix sum: records are grouped into chunks of
   ``chunk_offsets`` consecutive offsets of one Kafka partition; a window
   inside each chunk gives the local start, and a window over the (small)
   per-chunk totals of a series gives the chunk's start.  A chunk holds a
   bounded number of records whatever the skew between series, and the
   per-chunk table is small enough for adaptive execution to broadcast it
   when its measured size allows.
3. Each record emits one row per frame it overlaps; one hash aggregation on
   (series, frame number) fills the ``width`` slots of each frame.  The slots
   are plain numbers, not lists, so nothing is sorted.  Records holding whole
   frames emit one row per frame, so the shuffle moves about one row per frame,
   never one row per value.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamwright.functions.numbers import count_values, parse_values
from streamwright.functions.text import decode_utf8

LAG = 12
WIDTH = LAG + 2
# Offsets per chunk for the two-level prefix sum.  Bounds the rows one
# window task sorts; the chunk table has about (records / CHUNK_OFFSETS) rows.
CHUNK_OFFSETS = 1 << 16

SERIES = "series"
_ORDER = ["topic", "partition", "chunk"]
# The series as text that is never null, so that plain joins and groupings share one shuffle.
SERIES_KEY = "series_key"
# Below every offset: what stands before the first record of a chunk.
_NO_OFFSET = -(1 << 63)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other (one null series)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def series_key(series: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), series), F.lit(""))


def _values_before() -> Column:
    """The number of values before a record in its chunk."""
    chunk = Window.partitionBy(SERIES_KEY, *_ORDER).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("n").over(chunk), F.lit(0)).cast("long")


def parsed_records(records: DataFrame, series: Column | None = None,
                   chunk_offsets: int = CHUNK_OFFSETS, distinct_identities: bool = False,
                   count: Callable[[Column], Column] | None = None) -> DataFrame:
    """Distinct live records with ``series``, ``chunk`` and their parsed ``vals``.

    ``series`` defaults to the key decoded as UTF-8 (null keys form one
    series).  Non-empty fields that are not numbers are null in their slot.
    ``chunk`` numbers runs of ``chunk_offsets`` consecutive offsets of a Kafka
    partition; it bounds the rows of one window partition in the prefix sum.
    ``n`` is the number of ``vals``, or what ``count`` gives for them, and
    ``inside`` the sum of ``n`` over the records before it in its chunk, taken
    while the values are still text.
    ``distinct_identities=True`` skips the de-duplication shuffle for input
    that holds each record once (a read of the topic itself, not a dump).
    """
    series = decode_utf8("key") if series is None else series
    text = F.col("value").cast("string")  # bytes that are not text are no number, so they need no replacing
    chunk = F.floor(F.col("offset") / F.lit(int(chunk_offsets)))
    recs = records.where(F.col("value").isNotNull()).select(
        series_key(series).alias(SERIES_KEY), "topic", "partition", chunk.alias("chunk"), "offset", "value")
    if not distinct_identities:  # copies of a record are equal, so they share its series
        keys = [SERIES_KEY, *_ORDER]
        previous = F.lag("offset", 1, _NO_OFFSET).over(Window.partitionBy(*keys).orderBy("offset"))
        recs = (recs.repartition(*keys).withColumn("previous", previous)
                .where(~F.col("previous").eqNullSafe(F.col("offset"))).drop("previous"))
    # Counted after the shuffle: both sides of the join in with_start_ordinals then read the same one.
    counted = ([parse_values(text).alias("vals"), count(parse_values(text)).alias("n")] if count
               else ["value", count_values(text).alias("n")])
    recs = recs.select(SERIES_KEY, *_ORDER, "offset", *counted).withColumn("inside", _values_before())
    return recs.select(SERIES_KEY, *_ORDER, "offset", "vals" if count else parse_values(text).alias("vals"), "n", "inside",
                       F.when(F.col(SERIES_KEY) != "", F.substr(SERIES_KEY, F.lit(2))).alias(SERIES))


def with_start_ordinals(recs: DataFrame) -> DataFrame:
    """Add ``start``: the series ordinal of each record's first value.

    Two-level prefix sum over (topic, partition, offset) order; see the module
    docstring.  ``recs`` carries ``chunk`` from :func:`parsed_records`.
    """
    if SERIES_KEY not in recs.columns:
        recs = recs.withColumn(SERIES_KEY, series_key(F.col(SERIES)))
    if "inside" not in recs.columns:
        recs = recs.withColumn("inside", _values_before())
    # Said for both sides of the join below, so that they can share one shuffle.
    recs = recs.where("topic is not null and partition is not null and chunk is not null")
    keys = [SERIES_KEY, *_ORDER]
    before = Window.partitionBy(SERIES_KEY).orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    chunk_starts = recs.groupBy(*keys).agg(F.sum("n").alias("chunk_n")).select(
        *keys, F.coalesce(F.sum("chunk_n").over(before), F.lit(0)).alias("chunk_start"))
    return (recs.join(chunk_starts, keys)
            .withColumn("start", (F.col("chunk_start") + F.col("inside")).cast("long"))
            .drop("chunk_start", "inside", SERIES_KEY))


def frame_groups(recs: DataFrame, width: int = WIDTH) -> DataFrame:
    """All groups of ``width`` values per series, complete or pending.

    Input: records with ``series, topic, partition, offset, vals, n, start``.
    Each record emits one row per frame it overlaps, and one hash aggregation
    on (series, frame number) takes every slot's value from the one record
    that holds it.  A record holding whole frames emits one row per frame, so
    the shuffle moves about one row per frame, not one per value.

    Output columns: ``series, frame_no, size`` (values present, ``width`` for
    a complete group), ``bad_fields`` (null slots), ``vals`` (the values in
    order, ``size`` long) and ``partition``/``offset`` of the record holding
    the group's last value (null for a pending group).
    """
    w = F.lit(int(width))
    s, n = F.col("start"), F.col("n")
    first = F.floor(s / w)
    last = F.floor((s + n - 1) / w)
    frames = F.when(n > 0, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
    # ``at`` is the place of the frame's first slot in the record, negative when an earlier record holds it.
    pieces = (recs.select(SERIES, "partition", "offset", "vals", "start", "n", F.explode(frames).alias("frame_no"))
              .select(SERIES, F.col("frame_no").cast("long").alias("frame_no"), "partition", "offset", "vals", "n",
                      (F.col("frame_no") * w - s).cast("int").alias("at")))
    at, end = F.col("at"), F.col("at") + w
    slots = [f"slot_{i}" for i in range(width)]
    present = F.least(end, n) - F.greatest(at, F.lit(0))
    grouped = pieces.groupBy(SERIES, "frame_no").agg(
        *[F.max(F.get("vals", at + i)).alias(slot) for i, slot in enumerate(slots)],
        F.sum(present).cast("int").alias("size"),
        F.max(F.when(end <= n, F.col("partition"))).alias("partition"),
        F.max(F.when(end <= n, F.col("offset"))).alias("offset"))
    vals = F.when(F.col("size") == w, F.array(*slots)).otherwise(F.slice(F.array(*slots), F.lit(1), F.col("size")))
    numbers = reduce(lambda a, b: a + b, [F.col(slot).isNotNull().cast("int") for slot in slots])
    return grouped.select(SERIES, "frame_no", "size", (F.col("size") - numbers).alias("bad_fields"), vals.alias("vals"),
                          "partition", "offset")


def frame_columns(groups: DataFrame, lag: int = LAG) -> DataFrame:
    """Complete groups with named fields: flows, supplied_flow, time."""
    return groups.select(
        SERIES, "frame_no", "partition", "offset",
        F.slice("vals", 1, lag).alias("flows"),
        F.try_element_at(F.col("vals"), F.lit(lag + 1)).alias("supplied_flow"),
        F.try_element_at(F.col("vals"), F.lit(lag + 2)).alias("time"),
        "bad_fields")


def framed(records: DataFrame, series: Column | None = None, lag: int = LAG,
           chunk_offsets: int = CHUNK_OFFSETS, distinct_identities: bool = False) -> DataFrame:
    """Every group of a table of flow records (complete and pending)."""
    recs = with_start_ordinals(parsed_records(records, series, chunk_offsets, distinct_identities))
    return frame_groups(recs, lag + 2)


def frames_with_rejects(records: DataFrame, **kw) -> DataFrame:
    """Complete frames per detector, rejected ones included (``bad_fields > 0``)."""
    lag = kw.get("lag", LAG)
    groups = framed(records, **kw)
    return frame_columns(groups.where(F.col("size") == lag + 2), lag)


def frames_by_key(records: DataFrame, **kw) -> DataFrame:
    """Accepted frames per detector: complete groups without a null slot."""
    return (frames_with_rejects(records, **kw).where(F.col("bad_fields") == 0)
            .drop("bad_fields"))


def frame_rejects(records: DataFrame, **kw) -> DataFrame:
    """Complete frames holding at least one non-number, for the quarantine."""
    return (frames_with_rejects(records, **kw).where(F.col("bad_fields") > 0)
            .select(SERIES, "frame_no", "partition", "offset", "bad_fields"))


def pending_remainder(records: DataFrame, **kw) -> DataFrame:
    """Per series, the values still waiting for a full frame at the end."""
    lag = kw.get("lag", LAG)
    groups = framed(records, **kw)
    return (groups.where(F.col("size") < lag + 2)
            .select(SERIES, F.col("frame_no").alias("frames"),
                    F.col("size").alias("pending"), F.col("vals").alias("pending_values")))


def frames_by_partition(records: DataFrame, lag: int = LAG, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Framing keyed by Kafka partition (keys ignored; a frame may mix detectors).

    The series is (topic, partition), the closest per-key form of reading
    each partition as one queue in offset order.
    """
    series = F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"))
    groups = framed(records, series=series, lag=lag, chunk_offsets=chunk_offsets)
    frames = frame_columns(groups.where((F.col("size") == lag + 2) & (F.col("bad_fields") == 0)), lag)
    return frames.select("partition", "frame_no", "offset", "flows", "supplied_flow", "time")


def single_queue_frames(records: DataFrame, lag: int = LAG, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """All partitions' numbers as one queue, partition after partition, cut every 14.

    This is the original job's framing when a batch's partitions are
    concatenated in order.  The two-level prefix sum keeps it distributed:
    only the per-chunk totals are ordered across the whole topic.
    """
    groups = framed(records, series=F.lit(None).cast("string"), lag=lag, chunk_offsets=chunk_offsets)
    frames = frame_columns(groups.where((F.col("size") == lag + 2) & (F.col("bad_fields") == 0)), lag)
    return frames.select("frame_no", "partition", "offset", "flows", "supplied_flow", "time")


def frames_by_message(records: DataFrame, lag: int = LAG) -> DataFrame:
    """Stateless framing: each record's own values cut into frames from its start.

    Values left over at a record's end are discarded; groups with a null are
    skipped.  No state and no shuffle beyond the identity de-duplication.
    """
    width = lag + 2
    recs = parsed_records(records)
    k = F.floor(F.col("n") / F.lit(width)).cast("int")
    per_record = F.when(k > 0, F.sequence(F.lit(0), k - 1)).otherwise(F.array().cast("array<int>"))
    out = (recs.select("partition", "offset", SERIES, "vals",
                       F.explode(per_record).alias("frame_in_record"))
           .withColumn("frame", F.slice("vals", F.col("frame_in_record") * width + 1, width))
           .where(F.forall("frame", lambda x: x.isNotNull())))
    return out.select("partition", "offset", F.col("frame_in_record").cast("int"), SERIES,
                      F.slice("frame", 1, lag).alias("flows"),
                      F.try_element_at(F.col("frame"), F.lit(lag + 1)).alias("supplied_flow"),
                      F.try_element_at(F.col("frame"), F.lit(lag + 2)).alias("time"))


def misaligned_series(records: DataFrame, width: int = WIDTH,
                      chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Series whose field count does not end on a frame boundary.

    Uses the same per-record running count as framing.  For a misaligned
    series, reports the first record after the last point where the running
    count was a multiple of ``width`` (from there on it never is again), and
    the final count modulo ``width``.
    """
    recs = with_start_ordinals(parsed_records(records, chunk_offsets=chunk_offsets))
    ends = recs.select(SERIES, "topic", "partition", "offset",
                       (F.col("start") + F.col("n")).alias("end"))
    pos = F.struct("topic", "partition", "offset")
    per_series = (ends.groupBy(SERIES)
                  .agg(F.max("end").alias("total"),
                       F.max(F.when(F.col("end") % width == 0, pos)).alias("last_aligned"))
                  .where(F.col("total") % width != 0))
    after = _null_safe_join(ends, per_series, [SERIES]).where(
        F.col("last_aligned").isNull() | (pos > F.col("last_aligned")))
    first = (after.groupBy(SERIES)
             .agg(F.min(pos).alias("first"), F.max("total").alias("total")))
    return first.select(SERIES, F.col("first.partition").alias("first_partition"),
                        F.col("first.offset").alias("first_offset"),
                        (F.col("total") % width).cast("int").alias("shift"))


def late_frames(frames: DataFrame, chunk_frames: int = 4096) -> DataFrame:
    """Frames whose time is below the largest time of an earlier frame.

    Running maximum over frame numbers with the same two-level scheme as the
    prefix sums: the maximum of all earlier chunks of the series, combined
    with the running maximum inside the frame's chunk.  NaN times neither set
    nor receive a maximum.
    """
    t = F.when(~F.isnan("time"), F.col("time"))
    f = frames.select(SERIES, "frame_no", F.col("time"),
                      F.floor(F.col("frame_no") / F.lit(int(chunk_frames))).alias("fchunk"))
    inside = Window.partitionBy(SERIES, "fchunk").orderBy("frame_no") \
        .rowsBetween(Window.unboundedPreceding, -1)
    f = f.withColumn("local_max", F.max(t).over(inside))
    chunk_max = f.groupBy(SERIES, "fchunk").agg(F.max(t).alias("cmax"))
    earlier = Window.partitionBy(SERIES).orderBy("fchunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prev = chunk_max.select(SERIES, "fchunk", F.max("cmax").over(earlier).alias("prev_max"))
    j = _null_safe_join(f, chunk_prev, [SERIES, "fchunk"])
    max_earlier = F.greatest("local_max", "prev_max")
    return (j.withColumn("max_earlier_time", max_earlier)
            .where(~F.isnan("time") & (F.col("time") < F.col("max_earlier_time")))
            .select(SERIES, "frame_no", "time", "max_earlier_time",
                    (F.col("max_earlier_time") - F.col("time")).alias("lateness_seconds")))


def reporting_interval(interval: float, intervals: dict[str, float] | None = None) -> Column:
    """Seconds between a detector's reports: ``interval``, but for those named in ``intervals``."""
    usual = F.lit(float(interval))
    for name, seconds in (intervals or {}).items():
        usual = F.when(F.col(SERIES) == name, float(seconds)).otherwise(usual)
    return usual


def detector_gaps(frames: DataFrame, interval: float = 30.0, intervals: dict[str, float] | None = None,
                  earliest: float = 1e9, chunk_seconds: int = 86_400) -> DataFrame:
    """Times more than one reporting interval after the detector's previous time.

    ``intervals`` gives the detectors that do not report every ``interval``
    seconds.  Previous means by time, so a late frame closes its gap; equal
    times count once.  Times that are not finite or lie before ``earliest``
    (misaligned frames hold a flow there) and frames without a detector are
    left out.  ``missing`` counts the reports that should lie in the gap.

    The previous time is found inside chunks of ``chunk_seconds``; only the
    last time of each chunk is compared across chunks.
    """
    times = (frames.where(F.col(SERIES).isNotNull() & (F.col("time") >= earliest) & (F.col("time") < float("inf")))
             .select(SERIES, F.floor(F.col("time") / chunk_seconds).alias("chunk"), "time").distinct())
    inside = times.withColumn("inside", F.lag("time").over(Window.partitionBy(SERIES, "chunk").orderBy("time")))
    before = F.lag("last").over(Window.partitionBy(SERIES).orderBy("chunk"))
    chunks = times.groupBy(SERIES, "chunk").agg(F.max("time").alias("last")).select(SERIES, "chunk", before.alias("before"))
    usual = reporting_interval(interval, intervals)
    gap = F.col("time") - F.col("previous_time")
    return (inside.join(chunks, [SERIES, "chunk"])
            .select(SERIES, "time", F.coalesce("inside", "before").alias("previous_time"))
            .where(gap > usual)
            .select(SERIES, "time", "previous_time", gap.alias("gap_seconds"), (F.ceil(gap / usual) - 1).alias("missing")))


def detector_summary(records: DataFrame, lag: int = LAG, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Per detector: records, values, accepted and rejected frames, pending values, time span.

    One pass of the framing plus one small aggregation per series; the
    record counts come from the same de-duplicated records.
    """
    width = lag + 2
    recs = with_start_ordinals(parsed_records(records, chunk_offsets=chunk_offsets))
    per_records = recs.groupBy(SERIES).agg(F.count(F.lit(1)).alias("records"),
                                           F.sum("n").cast("long").alias("values"))
    groups = frame_groups(recs, width)
    complete = F.col("size") == width
    ok = complete & (F.col("bad_fields") == 0)
    time = F.try_element_at(F.col("vals"), F.lit(width))
    per_frames = groups.groupBy(SERIES).agg(
        F.count(F.when(ok, True)).alias("frames"),
        F.count(F.when(complete & (F.col("bad_fields") > 0), True)).alias("rejected_frames"),
        F.coalesce(F.max(F.when(~complete, F.col("size"))), F.lit(0)).alias("pending"),
        F.min(F.when(ok & ~F.isnan(time), time)).alias("first_time"),
        F.max(F.when(ok & ~F.isnan(time), time)).alias("last_time"))
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)  # a series whose records hold no values has no frames
    return _null_safe_join(per_records, per_frames, [SERIES], "left").select(
        SERIES, "records", "values", none("frames"), none("rejected_frames"), none("pending").cast("int").alias("pending"),
        "first_time", "last_time")
