"""Delivery-log jobs against plain-Python statements, on the odd-rows tables."""

from __future__ import annotations

import collections
import math

import brute

from streamwright.operators import framing, words
from streamwright.sources.tables import read_table


def _log(tables):
    return brute.deliveries(f"{tables}/nsq_messages.parquet")


def _second(ts):
    return ts.replace(microsecond=0, tzinfo=None)


def test_decoded_text_and_tokens(spark, odd_tables):
    d = read_table(spark, odd_tables, "nsq_messages")
    want_text = collections.Counter((r["msg_id"], r["attempts"], r["body"].decode("utf-8", "replace"))
                                    for r in _log(odd_tables))
    got_text = collections.Counter((r.msg_id, r.attempts, r.text) for r in words.decode_message_text(d).collect())
    assert got_text == want_text
    want_tokens = collections.Counter()
    for r in _log(odd_tables):
        for pos, w in enumerate(brute.java_words(r["body"].decode("utf-8", "replace"))):
            want_tokens[(r["msg_id"], r["attempts"], pos, w)] += 1
    got_tokens = collections.Counter((r.msg_id, r.attempts, r.pos, r.word) for r in words.word_tokens(d).collect())
    assert got_tokens == want_tokens


def test_preview_is_top_ten(spark, odd_tables):
    counts = collections.defaultdict(collections.Counter)
    for r in _log(odd_tables):
        for w in brute.java_words(r["body"].decode("utf-8", "replace")):
            counts[_second(r["received_at"])][w] += 1
    want = {}
    for sec, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], [ord(ch) for ch in kv[0]]))[:10]
        for rank, (w, n) in enumerate(ranked, 1):
            want[(sec, rank)] = (w, n)
    d = read_table(spark, odd_tables, "nsq_messages")
    got = {(r.batch_start, r["rank"]): (r.word, r["count"])
           for r in words.word_count_preview(words.word_count_per_batch(d)).collect()}
    assert got == want


def test_each_message_counts_once(spark, odd_tables):
    first = {}
    for r in _log(odd_tables):
        if r["msg_id"] not in first or r["attempts"] < first[r["msg_id"]]["attempts"]:
            first[r["msg_id"]] = r
    want = collections.Counter()
    for r in first.values():
        for w in brute.java_words(r["body"].decode("utf-8", "replace")):
            want[(_second(r["received_at"]), w)] += 1
    got = {(r.batch_start, r.word): r["count"]
           for r in words.word_count_once(read_table(spark, odd_tables, "nsq_messages")).collect()}
    assert got == dict(want)


def test_single_queue_framing(spark, odd_tables):
    want = brute.single_queue(f"{odd_tables}/flow_records.parquet")
    rows = framing.single_queue_frames(read_table(spark, odd_tables, "flow_records"), chunk_offsets=50).collect()
    accepted = {f: v for f, v in want.items() if all(x is not None for x in v[0])}
    assert {r.frame_no for r in rows} == set(accepted)
    for r in rows:
        vals, part, off = accepted[r.frame_no]
        got = list(r.flows) + [r.supplied_flow, r.time]
        assert (r.partition, r.offset) == (part, off)
        assert all((math.isnan(a) and math.isnan(b)) or a == b for a, b in zip(got, vals))
