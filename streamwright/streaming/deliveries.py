"""Streaming state over NSQ deliveries: redelivery removal and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamwright.functions.text import decode_utf8, split_words

def start_first_deliveries(deliveries: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                           batch_seconds: int | None = None) -> StreamingQuery:
    """Pass each message id once, at its earliest delivery, to ``out_dir/epoch=<id>``.

    The earliest delivery has the smallest ``received_at``, then the fewest
    ``attempts``; deliveries are expected in ``received_at`` order, in any
    batches.  Spark's state store remembers each id with the time of the
    micro-batch that brought it, so a micro-batch looks up only its own ids,
    however long the stream runs, also after a restart.
    """
    now = F.current_timestamp()  # one value within a micro-batch, kept when it is retried
    first = (deliveries.withColumn("now", now).groupBy("msg_id")
             .agg(F.min_by(F.struct("attempts", "received_at", "body"), F.struct("received_at", "attempts")).alias("first"),
                  F.min("now").alias("since"))
             .where(F.col("since") == now).select("msg_id", "first.*"))
    return start_appending(first, out_dir, checkpoint_dir, "update", available_now, batch_seconds)


def word_total_updates(deliveries: DataFrame) -> DataFrame:
    """Running total per word (a streaming aggregation; use update mode)."""
    return (deliveries.select(F.explode(split_words(decode_utf8("body"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def start_appending(df: DataFrame, out_dir: str, checkpoint_dir: str, output_mode: str = "append",
                    available_now: bool = True, batch_seconds: int | None = None) -> StreamingQuery:
    """Write each micro-batch of ``df`` to ``out_dir/epoch=<id>`` (retry-safe)."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/epoch={int(epoch_id)}")

    return _started(df.writeStream.outputMode(output_mode).foreachBatch(write), checkpoint_dir, available_now, batch_seconds)


def _started(writer, checkpoint_dir: str, available_now: bool, batch_seconds: int | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif batch_seconds:
        writer = writer.trigger(processingTime=f"{int(batch_seconds)} seconds")
    return writer.start()


def latest_totals(spark, out_dir: str) -> DataFrame:
    """Current word totals from the per-epoch updates: the newest value per word."""
    updates = spark.read.parquet(out_dir)
    return (updates.groupBy("word").agg(F.max_by("count", "epoch").alias("count")))
