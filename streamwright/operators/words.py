"""Word-count operators over NSQ deliveries.

A delivery's batch is its ``received_at`` cut to the whole UTC second, the
table form of the job's one-second micro-batches.  Counts are per batch and
never carry over (see :func:`word_totals` for the cumulative counterpart).

Counting is one hash aggregation with a map-side partial step, so a Zipf head
word costs one partial row per task before the shuffle, not one row per use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamwright.functions.text import (count_line, decode_utf8, is_valid_utf8, second_of,
                                         split_words, window_start, word_count)

# Tasks that may share the words of one batch before its counts are added up.
BATCH_PARTS = 8


def decode_message_text(deliveries: DataFrame) -> DataFrame:
    """One row per delivery (repeats kept) with its decoded text."""
    return deliveries.select("msg_id", "attempts", "received_at",
                             decode_utf8("body").alias("text"))


def word_tokens(deliveries: DataFrame) -> DataFrame:
    """One row per word of every delivery, with its zero-based position."""
    return deliveries.select(
        "msg_id", "attempts", "received_at",
        F.posexplode(split_words(decode_utf8("body"))).alias("pos", "word"))


def words_by_batch(deliveries: DataFrame, batch_col: str = "batch_start",
                   batch_expr=None) -> DataFrame:
    """(batch, word) rows, one per word occurrence."""
    batch = batch_expr if batch_expr is not None else second_of("received_at")
    return deliveries.select(batch.alias(batch_col),
                             F.explode(split_words(decode_utf8("body"))).alias("word"))


def count_words(words: DataFrame, batch_col: str = "batch_start") -> DataFrame:
    """Occurrences of each word within each batch."""
    return words.groupBy(batch_col, "word").agg(F.count(F.lit(1)).alias("count"))


def word_count_per_batch(deliveries: DataFrame) -> DataFrame:
    """Words per one-second batch of receive time; every delivery counts."""
    return count_words(words_by_batch(deliveries))


def word_count_by_window(deliveries: DataFrame, window_seconds: int = 1) -> DataFrame:
    """Words per fixed window of receive time, windows aligned to the epoch."""
    words = words_by_batch(deliveries, "window_start",
                           window_start("received_at", window_seconds))
    return count_words(words, "window_start")


def word_count_lines(counts: DataFrame, batch_col: str = "batch_start") -> DataFrame:
    """The ``(word,count)`` lines the job writes for each batch."""
    return counts.select(batch_col, count_line("word", "count").alias("line"))


def word_count_preview(counts: DataFrame, top: int = 10, batch_col: str = "batch_start") -> DataFrame:
    """Per batch, the ``top`` words by count (ties: word in code point order).

    ``row_number() <= top`` lets Spark insert a partial per-partition group
    limit before the shuffle, so no batch's whole vocabulary moves or sorts in
    one task.
    """
    w = Window.partitionBy(batch_col).orderBy(F.col("count").desc(), F.col("word").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select(batch_col, F.col("rank").cast("int").alias("rank"), "word", "count"))


def word_totals(deliveries: DataFrame) -> DataFrame:
    """Total occurrences of each word over all deliveries."""
    return (deliveries.select(F.explode(split_words(decode_utf8("body"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per message id: its delivery with the smallest ``attempts``.

    Exact repeats of that delivery are one delivery.  A single hash
    aggregation keyed by ``msg_id`` with partial aggregation, so a message
    repeated many times costs one partial row per task.
    """
    first = F.min_by(F.struct("received_at", "published_at", "body"), F.col("attempts"))
    return (deliveries.groupBy("msg_id")
            .agg(F.min("attempts").alias("attempts"), first.alias("first"))
            .select("msg_id", "attempts", "first.received_at", "first.published_at", "first.body"))


def word_count_once(deliveries: DataFrame) -> DataFrame:
    """Per-batch word counts where each message counts once, at its first delivery.

    Finding first deliveries leaves each task with messages of all batches, and
    so with nearly every word of every batch to count.  The messages are
    therefore brought together by batch first, a large one in ``BATCH_PARTS``
    parts.
    """
    part = F.pmod(F.hash("msg_id"), F.lit(BATCH_PARTS))
    return word_count_per_batch(first_deliveries(deliveries).repartition(second_of("received_at"), part))


def dedup_redeliveries(deliveries: DataFrame) -> DataFrame:
    """Collapse redeliveries and replayed rows to one row per message id.

    Body, publish time and first receive time come from the delivery with
    the smallest ``attempts``; ``deliveries`` counts distinct attempts values
    and ``last_received_at`` is the latest receive time of any row.
    """
    first = F.min_by(F.struct("body", "published_at", "received_at"), F.col("attempts"))
    return (deliveries.groupBy("msg_id")
            .agg(first.alias("first"),
                 F.max("received_at").alias("last_received_at"),
                 F.size(F.collect_set("attempts")).cast("long").alias("deliveries"))
            .select("msg_id", "first.body", "first.published_at",
                    F.col("first.received_at").alias("first_received_at"),
                    "last_received_at", "deliveries"))


def batch_volume(deliveries: DataFrame) -> DataFrame:
    """Per one-second batch: deliveries, distinct messages, body bytes, words.

    Aggregated first per (batch, message) and then per batch, so the distinct
    count needs no separate expand-and-shuffle pass.
    """
    per_message = (deliveries
                   .select(second_of("received_at").alias("batch_start"), "msg_id",
                           F.length("body").alias("bytes"),
                           word_count(decode_utf8("body")).alias("words"))
                   .groupBy("batch_start", "msg_id")
                   .agg(F.count(F.lit(1)).alias("deliveries"),
                        F.sum("bytes").alias("bytes"), F.sum("words").alias("words")))
    return (per_message.groupBy("batch_start")
            .agg(F.sum("deliveries").alias("deliveries"),
                 F.count(F.lit(1)).alias("messages"),
                 F.sum("bytes").cast("long").alias("body_bytes"),
                 F.sum("words").cast("long").alias("words")))


def distinct_words_per_batch_approx(deliveries: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct words per one-second batch (HLL sketch).

    The sketch keeps exact hashed entries while a batch is small, so batches
    with few words come out exact; large ones have about 0.8% standard error
    at ``lg_k=14``.  Sketches merge map-side, so only one small sketch per
    batch and task is shuffled.  The sketch skips empty input and ``''`` is a
    real word, so every word is prefixed with one fixed byte.
    """
    words = words_by_batch(deliveries)
    key = F.concat(F.lit(bytearray(b"\x01")), F.encode("word", "UTF-8"))
    return (words.groupBy("batch_start")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("distinct_words")))


def frequent_words(deliveries: DataFrame, share: float = 0.01) -> DataFrame:
    """Words making up at least ``share`` of all words, with their counts.

    Counts come from the same partially aggregated word count as the job, so
    they are exact.  The grand total is a separate scalar subquery that sums
    each delivery's word count map-side, without exploding or shuffling words.
    """
    n = deliveries.agg(F.sum(word_count(decode_utf8("body")))).scalar()
    totals = word_totals(deliveries)
    return totals.where(F.col("count") >= n * F.lit(share)).select("word", "count")


def invalid_text_quarantine(deliveries: DataFrame) -> DataFrame:
    """Deliveries whose body is not valid UTF-8, bytes kept unchanged."""
    return (deliveries.where(~is_valid_utf8("body"))
            .select("msg_id", "attempts", "received_at", "body"))


def redelivery_report(deliveries: DataFrame) -> DataFrame:
    """Per broker: messages, messages delivered more than once, repeated rows.

    One aggregation per (broker, message) with a bounded attempts set, then a
    small one per broker.
    """
    per_message = (deliveries.groupBy("nsqd_address", "msg_id")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.size(F.collect_set("attempts")).alias("attempt_values"),
                        F.max("attempts").alias("max_attempts")))
    return (per_message.groupBy("nsqd_address")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("attempt_values") > 1, True)).alias("redelivered"),
                 F.max("max_attempts").cast("int").alias("max_attempts"),
                 (F.sum("rows") - F.sum("attempt_values")).cast("long").alias("repeated_rows")))


def delivery_latency_quantiles(deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 99th percentile publish-to-receive latency per broker.

    First deliveries only (``attempts = 1``), exact repeats once.  Latency is
    in milliseconds and may be negative.  ``percentile_approx`` keeps a
    mergeable quantile summary per task, rank error about ``1/accuracy``.
    """
    firsts = (deliveries.where(F.col("attempts") == 1)
              .dropDuplicates(["msg_id", "attempts"])
              .select("nsqd_address",
                      ((F.unix_micros("received_at") - F.unix_micros("published_at"))
                       / F.lit(1000.0)).alias("latency_ms")))
    q = F.percentile_approx("latency_ms", [0.5, 0.99], accuracy)
    return (firsts.groupBy("nsqd_address")
            .agg(F.count(F.lit(1)).alias("first_deliveries"), q.alias("q"))
            .select("nsqd_address", "first_deliveries",
                    F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p99_ms")))


def trending_words(deliveries: DataFrame, top: int = 10) -> DataFrame:
    """Per minute, the words whose share of all words rose most against the minute before.

    Each count also stands as the earlier count of the next minute, so one
    aggregation pairs the two.  Within a minute, rises are compared as whole
    numbers (both shares over their common denominator), so ties are exact.
    """
    counts = count_words(words_by_batch(deliveries, "minute_start", window_start("received_at", 60)), "minute_start")
    none, count = F.lit(0).cast("long"), F.col("count")
    both = F.array(F.struct(F.col("minute_start").alias("minute_start"), count.alias("count"), none.alias("earlier")),
                   F.struct((F.col("minute_start") + F.expr("interval 1 minute")).alias("minute_start"), none.alias("count"), count.alias("earlier")))
    paired = (counts.select("word", F.explode(both).alias("m")).groupBy("m.minute_start", "word")
              .agg(F.sum("m.count").alias("count"), F.sum("m.earlier").alias("earlier")))
    totals = paired.groupBy("minute_start").agg(F.sum("count").alias("words"), F.sum("earlier").alias("words_earlier"))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    gain = exact("count") * F.greatest(exact("words_earlier"), F.lit(1)) - exact("earlier") * exact("words")
    share_before = F.when(F.col("words_earlier") > 0, F.col("earlier") / F.col("words_earlier")).otherwise(0.0)
    ranked = Window.partitionBy("minute_start").orderBy(F.desc("gain"), "word")
    return (paired.where("count > 0").join(totals, "minute_start").withColumn("gain", gain).where("gain > 0")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
            .select("minute_start", "rank", "word", "count", (F.col("count") / F.col("words") - share_before).alias("rise")))
