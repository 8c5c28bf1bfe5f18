"""Missing reports and misaligned or late frames, on rows whose results are worked out by hand."""

from __future__ import annotations

from streamwright.operators import framing

START = 1.5e9


def test_gaps_go_by_time(spark):
    days = 86_400.0
    rows = [("a", START), ("a", START + 120), ("a", START + 30), ("a", START + 30),  # 120 comes early, 30 twice
            ("a", START + 3 * days), ("a", 250.0), ("a", float("nan")), ("a", float("inf")),
            ("fast", START), ("fast", START + 2), ("fast", START + 7), (None, START), (None, START + 900)]
    frames = spark.createDataFrame(rows, "series string, time double")
    got = sorted(map(tuple, framing.detector_gaps(frames, 30, {"fast": 2}).collect()))
    assert got == [("a", START + 120, START + 30, 90.0, 2),
                   ("a", START + 3 * days, START + 120, 3 * days - 120, 8635),
                   ("fast", START + 7, START + 2, 5.0, 2)]
    assert framing.detector_gaps(frames.where("false")).count() == 0


def _records(spark, rows):
    return spark.createDataFrame([(k.encode(), v.encode(), "t", 0, i) for i, (k, v) in enumerate(rows)],
                                 "key binary, value binary, topic string, partition int, offset long")


def test_misaligned_from_the_record_after_the_last_whole_frame(spark):
    whole = ";".join(["1"] * 14)
    records = _records(spark, [("a", whole), ("b", whole), ("a", "1;2;3"), ("a", whole), ("b", "1;" * 14)])
    assert [tuple(r) for r in framing.misaligned_series(records).collect()] == [("a", 0, 2, 3)]


def test_late_frames_against_the_largest_earlier_time(spark):
    times = [10.0, 40.0, float("nan"), 30.0, 40.0, 20.0, 50.0]
    frames = spark.createDataFrame([("a", i, t) for i, t in enumerate(times)], "series string, frame_no long, time double")
    for chunk in (2, 4096):
        got = sorted(map(tuple, framing.late_frames(frames, chunk).collect()))
        assert got == [("a", 3, 30.0, 40.0, 10.0), ("a", 5, 20.0, 40.0, 20.0)]
