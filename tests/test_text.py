"""Word splitting, UTF-8 decoding, count lines and per-batch counting."""

from __future__ import annotations

import datetime as dt

import pytest

from streamwright.functions.text import count_line, decode_utf8, is_valid_utf8, split_words, window_start
from streamwright.operators import words

SPLIT_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    (" ", []),
    ("a\tb\nc", ["a\tb\nc"]),
    ("A a a,", ["A", "a", "a,"]),
    ("a \n", ["a", "\n"]),
    ("  ", []),
    ("a\r\n", ["a\r\n"]),
]


def test_split_words_follows_java_split(spark):
    df = spark.createDataFrame([(t,) for t, _ in SPLIT_CASES], "t string")
    got = [r[0] for r in df.select(split_words("t")).collect()]
    assert got == [expected for _, expected in SPLIT_CASES]


@pytest.mark.parametrize("raw, text", [
    (b"a\xffb", "a�b"),
    (b"x\xe2\x82y", "x�y"),
    (b"\xed\xa0\x80", "���"),
    (b"\xc0\xaf", "��"),
    ("é".encode(), "é"),
    ("é".encode(), "é"),
    (b"", ""),
])
def test_decode_replaces_maximal_subparts(spark, raw, text):
    df = spark.createDataFrame([(bytearray(raw),)], "b binary")
    row = df.select(decode_utf8("b").alias("t"), is_valid_utf8("b").alias("ok")).first()
    assert row.t == text
    assert row.t == raw.decode("utf-8", "replace")
    assert row.ok == (text.encode() == raw)


def test_count_line_has_no_escaping(spark):
    df = spark.createDataFrame([("a", 3), ("", 3), ("x,y\n", 1)], "w string, c long")
    assert [r[0] for r in df.select(count_line("w", "c")).collect()] == ["(a,3)", "(,3)", "(x,y\n,1)"]


def _deliveries(spark, rows):
    return spark.createDataFrame(
        [(f"m{i}", bytearray(body.encode()), 1, ts) for i, (body, ts) in enumerate(rows)],
        "msg_id string, body binary, attempts int, received_at timestamp")


def test_counts_are_per_batch_not_cumulative(spark):
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0, 100)
    t1 = dt.datetime(2026, 3, 2, 8, 0, 1, 999999)
    d = _deliveries(spark, [("a b a", t0), ("b c", t0), ("a  c", t1)])
    got = {(r.batch_start.second, r.word, r["count"]) for r in words.word_count_per_batch(d).collect()}
    assert got == {(0, "a", 2), (0, "b", 2), (0, "c", 1), (1, "a", 1), (1, "", 1), (1, "c", 1)}
    lines = {r.line for r in words.word_count_lines(words.word_count_per_batch(d)).collect()}
    assert "(,1)" in lines and "(a,2)" in lines


def test_preview_orders_by_count_then_code_point(spark):
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0)
    body = " ".join(["b"] * 3 + ["a"] * 3 + ["B"] * 3 + [f"w{i}" for i in range(12)])
    prev = words.word_count_preview(words.word_count_per_batch(_deliveries(spark, [(body, t0)])))
    got = [(r["rank"], r.word, r["count"]) for r in prev.orderBy("rank").collect()]
    assert got[:3] == [(1, "B", 3), (2, "a", 3), (3, "b", 3)]
    assert len(got) == 10 and [r[0] for r in got] == list(range(1, 11))


def test_window_start_is_epoch_aligned(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 8, 0, 7, 500),)], "ts timestamp")
    assert df.select(window_start("ts", 5)).first()[0] == dt.datetime(2026, 3, 2, 8, 0, 5)
    assert df.select(window_start("ts", 1)).first()[0] == dt.datetime(2026, 3, 2, 8, 0, 7)


def test_first_delivery_counts_once(spark):
    t0, t1 = dt.datetime(2026, 3, 2, 8, 0, 0), dt.datetime(2026, 3, 2, 8, 0, 5)
    d = spark.createDataFrame(
        [("m1", bytearray(b"x y"), 1, t0, t0), ("m1", bytearray(b"x y"), 2, t1, t0),
         ("m1", bytearray(b"x y"), 1, t0, t0)],
        "msg_id string, body binary, attempts int, received_at timestamp, published_at timestamp")
    got = {(r.batch_start, r.word, r["count"]) for r in words.word_count_once(d).collect()}
    assert got == {(t0, "x", 1), (t0, "y", 1)}
