"""Word-count jobs over a folder of tables (``nsq_messages``).

Each function takes the session and the folder holding the tables and
returns the job's result as a DataFrame; the batch forms replay the
delivery log, one-second batches taken from ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamwright.operators import words
from streamwright.session import new_work_dir
from streamwright.sources.tables import NSQ_MESSAGES, read_table


def _deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, NSQ_MESSAGES)


def decode_message_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's body as text, invalid UTF-8 replaced by U+FFFD."""
    return words.decode_message_text(_deliveries(spark, tables_dir))


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of every delivery with its position."""
    return words.word_tokens(_deliveries(spark, tables_dir))


def word_count_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word in each one-second batch of receive time."""
    return words.word_count_per_batch(_deliveries(spark, tables_dir))


def word_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``(word,count)`` lines of each one-second batch."""
    return words.word_count_lines(words.word_count_per_batch(_deliveries(spark, tables_dir)))


def word_count_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent words of each batch, as the job prints them."""
    return words.word_count_preview(words.word_count_per_batch(_deliveries(spark, tables_dir)))


def word_count_by_window(spark: SparkSession, tables_dir: str, window_seconds: int = 1) -> DataFrame:
    """Word counts per fixed window of receive time."""
    return words.word_count_by_window(_deliveries(spark, tables_dir), window_seconds)


def dedup_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message id, from its first delivery."""
    return words.dedup_redeliveries(_deliveries(spark, tables_dir))


def word_count_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch counts where each message counts once, at its first delivery."""
    return words.word_count_once(_deliveries(spark, tables_dir))


def distinct_words_per_batch_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct words per one-second batch."""
    return words.distinct_words_per_batch_approx(_deliveries(spark, tables_dir))


def frequent_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words making up at least 1% of all words, with their counts."""
    return words.frequent_words(_deliveries(spark, tables_dir), 0.01)


def batch_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, messages, bytes and words per one-second batch."""
    return words.batch_volume(_deliveries(spark, tables_dir))


def invalid_text_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliveries whose body is not valid UTF-8, written to a quarantine table.

    The quarantine is written under ``out_dir`` (a fresh folder under the
    session's checkpoint root by default) and the written table is returned.
    """
    bad = words.invalid_text_quarantine(_deliveries(spark, tables_dir))
    out = out_dir or new_work_dir(spark, "invalid-text-quarantine")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def delivery_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 99th percentile latency per broker, first deliveries only."""
    return words.delivery_latency_quantiles(_deliveries(spark, tables_dir))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, redelivered messages and repeated rows per broker."""
    return words.redelivery_report(_deliveries(spark, tables_dir))


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words of each minute whose share rose most against the minute before."""
    return words.trending_words(_deliveries(spark, tables_dir))
