"""Framing by slots: the right frames, without sorting lists of values."""

from __future__ import annotations

from streamwright.operators.framing import frame_groups, parsed_records, with_start_ordinals


def test_frames_are_filled_by_hash_aggregation(spark, capsys):
    # Made-up records: a frame over three of them, a copy, an empty field, a bad field and a rest.
    text = lambda numbers: ";".join(map(str, numbers))
    values = [text(range(5)), ";" + text(range(5, 9)), text(range(9, 20)), text(range(20, 27)) + ";n/a", text([28, 29])]
    rows = [(b"d", value.encode(), "t", 0, offset) for offset, value in enumerate(values)]
    records = spark.createDataFrame([*rows, rows[1]], "key binary, value binary, topic string, partition int, offset long")
    groups = frame_groups(with_start_ordinals(parsed_records(records)))
    got = {r.frame_no: (r.size, r.bad_fields, r.vals, r.partition, r.offset) for r in groups.collect()}
    assert got == {0: (14, 0, [float(x) for x in range(14)], 0, 2),
                   1: (14, 1, [*map(float, range(14, 27)), None], 0, 3),
                   2: (2, 0, [28.0, 29.0], None, None)}
    groups.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_records_move_once_to_be_numbered(spark, capsys, tmp_path):
    # Made-up records of one detector.
    rows = [(b"d", b"1;2;3", "t", 0, offset) for offset in range(5)]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long").write.parquet(f"{tmp_path}/records")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with_start_ordinals(parsed_records(spark.read.parquet(f"{tmp_path}/records"))).explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_bytes_that_are_no_text_only_spoil_their_field(spark, capsys):
    # Deliberately broken UTF-8, made up for the test.
    values = [b"1;\xff2;3", b"4;\xe2\x82;5", b"\xc3;6\xff", b"7;;8"]
    rows = [(b"d", value, "t", 0, offset) for offset, value in enumerate(values)]
    parsed = parsed_records(spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long"))
    got = {r.offset: (r.vals, r.n) for r in parsed.collect()}
    assert got == {0: ([1.0, None, 3.0], 3), 1: ([4.0, None, 5.0], 3), 2: ([None, None], 2), 3: ([7.0, 8.0], 2)}
    parsed.select("vals").explain()
    assert capsys.readouterr().out.count("makeValid") == 1  # only the key is searched for broken text
