"""Frames cut at their times and what is built on them, against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction

import brute
import numpy as np
import pytest
from pyspark.sql import functions as F
from support import norm

from streamwright.operators import framing, resync
from streamwright.plans import flow_jobs, word_jobs
from streamwright.sources.tables import read_table

T0 = 1_772_410_440.0


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def _frames(tables):
    """(series, segment number) -> (values, partition, offset)."""
    series = defaultdict(list)
    for r in brute.records(f"{tables}/flow_records.parquet"):
        key = None if r["key"] is None else r["key"].decode("utf-8", "replace")
        fields = [f for f in r["value"].decode("utf-8", "replace").split(";") if f]
        series[key] += [(brute.parse(f), r["partition"], r["offset"]) for f in fields]
    frames = {}
    for key, values in series.items():
        number, segment = 0, []
        for value, partition, offset in values:
            segment.append(value)
            if value is not None and 1e9 <= value < math.inf:
                if len(segment) == 14 and None not in segment:
                    frames[key, number] = (segment, partition, offset)
                number, segment = number + 1, []
    return frames


def test_frames_end_at_their_times(spark, tables):
    got = {(r.series, r.segment_no): norm(([*r.flows, r.supplied_flow, r.time], r.partition, r.offset))
           for r in flow_jobs.resync_frames(spark, tables).collect()}
    assert got == {k: norm(v) for k, v in _frames(tables).items()}


def test_a_lost_field_costs_one_frame(spark, tmp_path):
    frame = lambda i, n=12: ";".join(["5"] * (n + 1) + [str(T0 + 30 * i)])
    values = [frame(0), frame(1, 11), frame(2)[:9], frame(2)[9:], "7;" * 40, frame(3), frame(4) + ";" + frame(5), "1;2"]
    rows = [(b"a", v.encode(), "t", 0, i) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    for chunk in (2, 1 << 16):
        cut = resync.segments(records, chunk_offsets=chunk)
        assert sorted((r.segment_no, r.offset, r.size) for r in cut.collect()) == [
            (0, 0, 14), (1, 1, 13), (2, 3, 14), (3, 5, 54), (4, 6, 14), (5, 6, 14)]
        assert sorted(r.segment_no for r in resync.resynced_frames(cut).collect()) == [0, 2, 4, 5]
    assert resync.segments(records.where("false")).count() == 0


def test_rebuilt_series_takes_the_majority(spark, tables):
    reports = defaultdict(Counter)
    for (series, _), (values, _, _) in _frames(tables).items():
        step = 2.0 if series == "VDS-0000417-N" else 30.0
        for i, flow in enumerate(values[:13]):
            if series is not None and math.isfinite(flow):
                reports[series, values[13] - (12 - i) * step][flow] += 1
    expected = {}
    for moment, flows in reports.items():
        best = min(flows, key=lambda f: (-flows[f], f))
        expected[moment] = (best, sum(flows.values()), sum(flows.values()) - flows[best])
    got = {(r.series, r.time): (r.flow, r.reports, r.disputed) for r in flow_jobs.flow_series_rebuild(spark, tables).collect()}
    assert got == expected


def test_fitted_gains_are_least_squares(spark):
    random = np.random.default_rng(3)
    raw = random.uniform(20, 200, 300)
    flow = raw + random.normal(0, 9, 300) + np.where(raw > 100, (raw - 100) * 0.5, 0)
    rows = [("m", float(a), float(b)) for a, b in zip(raw, flow)] + [("middle", 90.0, 93.0)]
    got = {r.model_id: r for r in resync.fitted_corrections(
        spark.createDataFrame(rows, "model_id string, raw double, supplied_flow double")).collect()}
    sides = np.column_stack([np.where(raw < 82, raw - 82, 0), np.where(raw > 100, raw - 100, 0)])
    gains = np.linalg.lstsq(sides, flow - raw, rcond=None)[0]
    rmse = lambda y: float(np.sqrt(np.mean((y - flow) ** 2)))
    assert tuple(got["m"]) == pytest.approx(("m", (raw < 82).sum(), (raw > 100).sum(), *gains, rmse(raw), rmse(raw + sides @ gains)))
    assert tuple(got["middle"]) == ("middle", 0, 0, None, None, 3.0, 3.0)


def test_fitted_correction_of_stored_models(spark, odd_tables):
    rows = flow_jobs.fit_correction(spark, odd_tables).collect()
    assert rows and all(r.fitted_rmse <= r.raw_rmse for r in rows)


def test_trending_words(spark, tables):
    minutes = defaultdict(Counter)
    for d in brute.deliveries(f"{tables}/nsq_messages.parquet"):
        words = brute.java_words((d["body"] or b"").decode("utf-8", "replace")) if d["body"] is not None else []
        minutes[int(d["received_at"].timestamp()) // 60].update(words)
    expected = {}
    for minute, words in minutes.items():
        before = minutes.get(minute - 1, Counter())
        share = lambda counts, w: Fraction(counts[w], max(1, sum(counts.values())))
        rises = sorted((-(share(words, w) - share(before, w)), w.encode(), w) for w in words)
        for rank, (fall, _, word) in enumerate([r for r in rises if r[0] < 0][:10], 1):
            expected[minute, rank] = (word, words[word], pytest.approx(float(-fall), abs=1e-12))
    rows = word_jobs.trending_words(spark, tables).selectExpr("unix_seconds(minute_start) div 60 as minute", "*").collect()
    assert {(r.minute, r["rank"]): (r.word, r["count"], r.rise) for r in rows} == expected


def test_neighbours_share_a_shuffle(spark, tables):
    """Records of a series and chunk lie in one partition, and so do neighbouring segments."""
    records = read_table(spark, tables, "flow_records").repartition(5)
    split = lambda rows, *keys: (rows.withColumn("place", F.spark_partition_id()).groupBy(*keys)
                                 .agg(F.count_distinct("place").alias("places")).where("places > 1").count())
    assert split(framing.parsed_records(records), "series", "topic", "partition", "chunk") == 0
    assert split(resync.segments(records), "series", F.floor(F.col("segment_no") / resync.BLOCK_SEGMENTS)) == 0
