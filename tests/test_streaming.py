"""Streaming jobs: results over batches and restarts equal the table forms."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from streamwright.operators import words
from streamwright.sources.tables import NSQ_DELIVERY_SCHEMA, read_folder_stream, read_table
from streamwright.streaming import deliveries
from support import rows_of_spark

BATCHES = 3


def _land_flow_batches(spark, tables, landing):
    """Split the topic dump into offset ranges per partition, one landing folder each."""
    recs = read_table(spark, tables, "flow_records")
    bounds = recs.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    with_batch = recs.join(bounds, "partition").withColumn(
        "b", F.least(F.floor((F.col("offset") - F.col("lo")) * BATCHES / (F.col("hi") - F.col("lo") + 1)),
                     F.lit(BATCHES - 1)))
    paths = []
    for b in range(BATCHES):
        path = f"{landing}/batch-{b}"
        (with_batch.where(F.col("b") == b).drop("lo", "hi", "b")
         .repartition("partition").sortWithinPartitions("offset")
         .write.mode("overwrite").parquet(path))
        paths.append(path)
    return paths


def _run_in_pieces(spark, paths, watched, start_query):
    """Copy each batch into the watched folder, then run the query to the end of what is there."""
    for i, p in enumerate(paths):
        spark.read.parquet(p).write.mode("append").parquet(watched)
        q = start_query()
        q.awaitTermination()
        assert q.exception() is None


def _values(rows):
    """Rows as sorted tuples, with NaN equal to itself."""
    return rows_of_spark(rows)


def _records(rows):
    return [(bytearray(k.encode()) if k else None, bytearray(";".join(map(str, v)).encode()), "t", p, o, None, 0, None) for k, p, o, v in rows]


def _land_delivery_batches(spark, tables, landing):
    d = read_table(spark, tables, "nsq_messages")
    lo, hi = d.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    step = (hi - lo) // BATCHES + 1
    paths = []
    for b in range(BATCHES):
        path = f"{landing}/batch-{b}"
        (d.where(F.floor((F.unix_micros("received_at") - F.lit(lo)) / F.lit(step)) == b)
         .write.mode("overwrite").parquet(path))
        paths.append(path)
    return paths


def test_stream_dedup_keeps_first_delivery(spark, odd_tables, tmp_path):
    paths = _land_delivery_batches(spark, odd_tables, str(tmp_path / "landing"))
    watched, out, ckpt = str(tmp_path / "watched"), str(tmp_path / "out"), str(tmp_path / "ckpt")

    def start():
        stream = read_folder_stream(spark, watched, NSQ_DELIVERY_SCHEMA, 1)
        return deliveries.start_first_deliveries(stream, out, ckpt)

    _run_in_pieces(spark, paths, watched, start)
    got = spark.read.parquet(out).select("msg_id", "attempts", "received_at", "body")
    w = Window.partitionBy("msg_id").orderBy("received_at", "attempts")
    want = (read_table(spark, odd_tables, "nsq_messages").withColumn("rn", F.row_number().over(w))
            .where("rn = 1").select("msg_id", "attempts", "received_at", "body"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_word_totals_equal_batch_sum(spark, small_tables, tmp_path):
    paths = _land_delivery_batches(spark, small_tables, str(tmp_path / "landing"))
    watched, out, ckpt = str(tmp_path / "watched"), str(tmp_path / "out"), str(tmp_path / "ckpt")

    def start():
        stream = read_folder_stream(spark, watched, NSQ_DELIVERY_SCHEMA, 1)
        return deliveries.start_appending(deliveries.word_total_updates(stream), out, ckpt,
                                          output_mode="update")

    _run_in_pieces(spark, paths, watched, start)
    got = sorted(deliveries.latest_totals(spark, out).collect())
    assert got == sorted(words.word_totals(read_table(spark, small_tables, "nsq_messages")).collect())
