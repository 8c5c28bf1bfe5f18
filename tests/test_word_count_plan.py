"""Counting each message once: words are counted where the messages of a batch lie together."""

from __future__ import annotations

import datetime as dt

from streamwright.operators.words import word_count_once


def test_messages_of_a_batch_are_counted_together(spark, capsys):
    # Made-up deliveries: "a" comes twice, the second time in a later batch.
    at = lambda second: dt.datetime(2026, 3, 2, 8, 0, second, tzinfo=dt.timezone.utc)
    rows = [("a", 1, at(0), at(0), b"x y x"), ("a", 2, at(5), at(0), b"x y x"), ("b", 1, at(0), at(0), b"y"), ("c", 1, at(5), at(5), b"x")]
    deliveries = spark.createDataFrame(rows, "msg_id string, attempts int, received_at timestamp, published_at timestamp, body binary")
    counts = word_count_once(deliveries)
    assert sorted((r.batch_start.second, r.word, r["count"]) for r in counts.collect()) == [(0, "x", 2), (0, "y", 2), (5, "x", 1)]
    counts.explain()
    plan = capsys.readouterr().out
    before_words = plan[plan.index("Generate"):]
    assert "hashpartitioning(date_trunc(second" in before_words
