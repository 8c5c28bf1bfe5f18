"""Jobs against plain-Python statements of the same rules, on small and odd tables."""

from __future__ import annotations

import collections
import math

import pytest

import brute
from streamwright.operators import framing, words
from streamwright.sources.tables import read_table


def _same(a, b):
    return (a is None and b is None) or (a is not None and b is not None
                                         and ((math.isnan(a) and math.isnan(b)) or a == b))


@pytest.mark.parametrize("chunk", [7, 1000, framing.CHUNK_OFFSETS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_framing_matches_python(spark, small_tables, odd_tables, which, chunk):
    tables = small_tables if which == "small" else odd_tables
    expected, pending = brute.frames(f"{tables}/flow_records.parquet")
    rows = framing.framed(read_table(spark, tables, "flow_records"), chunk_offsets=chunk).collect()
    got = {(r.series, r.frame_no): r for r in rows if r.size == 14}
    assert set(got) == set(expected)
    for k, (vals, part, off) in expected.items():
        r = got[k]
        assert all(_same(a, b) for a, b in zip(r.vals, vals)) and (r.partition, r.offset) == (part, off)
        assert r.bad_fields == sum(v is None for v in vals)
    got_pending = {r.series: r for r in rows if r.size < 14}
    assert set(got_pending) == set(pending)
    for k, (n_frames, vals) in pending.items():
        assert got_pending[k].frame_no == n_frames
        assert all(_same(a, b) for a, b in zip(got_pending[k].vals, vals))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_word_counts_match_python(spark, small_tables, odd_tables, which):
    tables = small_tables if which == "small" else odd_tables
    want = collections.Counter()
    for d in brute.deliveries(f"{tables}/nsq_messages.parquet"):
        second = d["received_at"].replace(microsecond=0, tzinfo=None)
        for w in brute.java_words(d["body"].decode("utf-8", "replace")):
            want[(second, w)] += 1
    got = {(r.batch_start, r.word): r["count"]
           for r in words.word_count_per_batch(read_table(spark, tables, "nsq_messages")).collect()}
    assert got == dict(want)


def test_approximate_words_within_bounds(spark, odd_tables):
    d = read_table(spark, odd_tables, "nsq_messages")
    exact = {}
    totals = collections.Counter()
    for r in brute.deliveries(f"{odd_tables}/nsq_messages.parquet"):
        second = r["received_at"].replace(microsecond=0, tzinfo=None)
        ws = brute.java_words(r["body"].decode("utf-8", "replace"))
        exact.setdefault(second, set()).update(ws)
        totals.update(ws)
    est = {r.batch_start: r.distinct_words for r in words.distinct_words_per_batch_approx(d).collect()}
    assert set(est) == {s for s, ws in exact.items() if ws}
    for s, ws in exact.items():
        if not ws:
            continue
        n = len(ws)
        if n <= 100:
            assert est[s] == n
        else:
            assert abs(est[s] - n) <= 0.15 * n
    n_words = sum(totals.values())
    heavy = {r.word: r["count"] for r in words.frequent_words(d).collect()}
    assert {w for w, c in totals.items() if c >= 0.01 * n_words} <= set(heavy)
    assert all(totals[w] >= 0.005 * n_words and abs(c - totals[w]) <= 0.001 * n_words for w, c in heavy.items())


def test_latency_quantiles_within_rank_bounds(spark, odd_tables):
    d = read_table(spark, odd_tables, "nsq_messages")
    lat = collections.defaultdict(list)
    seen = set()
    for r in brute.deliveries(f"{odd_tables}/nsq_messages.parquet"):
        if r["attempts"] != 1 or (r["msg_id"], r["attempts"]) in seen:
            continue
        seen.add((r["msg_id"], r["attempts"]))
        lat[r["nsqd_address"]].append((r["received_at"] - r["published_at"]).total_seconds() * 1000.0)
    for r in words.delivery_latency_quantiles(d).collect():
        vals = sorted(lat[r.nsqd_address])
        n = len(vals)
        assert r.first_deliveries == n
        for q, v in ((0.5, r.p50_ms), (0.99, r.p99_ms)):
            lo = max(0, math.floor(q * n - 0.01 * n) - 1)
            hi = min(n - 1, math.ceil(q * n + 0.01 * n))
            assert vals[lo] - 1e-6 <= v <= vals[hi] + 1e-6


def test_distinct_input_needs_no_deduplication(spark, small_tables):
    recs = read_table(spark, small_tables, "flow_records").dropDuplicates(["topic", "partition", "offset"])
    a = sorted(map(repr, framing.frames_by_key(recs).collect()))
    b = sorted(map(repr, framing.frames_by_key(recs, distinct_identities=True).collect()))
    assert a == b


def test_window_counts_sum_from_seconds(spark, odd_tables):
    d = read_table(spark, odd_tables, "nsq_messages")
    five = {(r.window_start, r.word): r["count"] for r in words.word_count_by_window(d, 5).collect()}
    summed = collections.Counter()
    for r in words.word_count_by_window(d, 1).collect():
        ts = r.window_start
        start = ts.replace(second=ts.second - ts.second % 5)
        summed[(start, r.word)] += r["count"]
    assert five == dict(summed)


def test_stateless_framing_equals_keyed_for_whole_frame_series(spark, small_tables):
    recs = read_table(spark, small_tables, "flow_records")
    by_msg = framing.frames_by_message(recs).collect()
    parsed = framing.parsed_records(recs).collect()
    whole = {}
    for r in parsed:
        whole[r.series] = whole.get(r.series, True) and r.n % 14 == 0
    keyed = {}
    for r in framing.frames_by_key(recs).collect():
        if whole.get(r.series):
            keyed.setdefault(r.series, []).append((r.partition, r.offset, r.frame_no, r.flows))
    stateless = {}
    for r in by_msg:
        if whole.get(r.series):
            stateless.setdefault(r.series, []).append((r.partition, r.offset, r.frame_in_record, r.flows))
    assert keyed, "some series hold whole frames only"
    for series, frames in keyed.items():
        a = [(p, o, f) for p, o, _, f in sorted(frames)]
        b = [(p, o, f) for p, o, _, f in sorted(stateless[series])]
        assert repr(a) == repr(b)
