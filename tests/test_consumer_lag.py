"""Lag of groups that have committed on the topic, and of one that has not."""

from datetime import datetime

from streamwright.operators.records import consumer_lag


def test_group_with_commits_on_another_topic_only(spark):
    records = spark.createDataFrame([("flows", 0, 5), ("flows", 0, 9), ("flows", 1, 0)],
                                    "topic string, partition int, offset long")
    at = datetime(2024, 1, 1)
    offsets = spark.createDataFrame([("reader", "flows", 0, 7, at), ("other", "words", 0, 3, at)],
                                    "group_id string, topic string, partition int, committed_offset long, committed_at timestamp")
    rows = {tuple(r) for r in consumer_lag(records, offsets).collect()}
    assert rows == {("reader", 0, 10, 7, 3), ("reader", 1, 1, None, 1), ("other", 0, 10, None, 5), ("other", 1, 1, None, 1)}
