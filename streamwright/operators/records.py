"""Record-level checks of the flow topic: copies, retries, lag, start positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamwright.functions.text import decode_utf8
from streamwright.sources.kafka import IDENTITY, decoded_records, distinct_records, latest_commits

# Up to this many committed partitions the positions become one pushed-down
# scan predicate; past it they are joined.
MAX_PREDICATE_PARTITIONS = 256


def retried_records(records: DataFrame) -> DataFrame:
    """Producer retries: a record equal in key and value to the one just before it.

    A self-join of the distinct records on (topic, partition, offset - 1),
    hash-partitioned on the full identity so no Kafka partition lands in a
    single task.  Keys compare null-safely; values must be non-null and equal
    byte for byte.
    """
    recs = distinct_records(records).select(*IDENTITY, "key", "value")
    prev = recs.select(F.col("topic").alias("p_topic"), F.col("partition").alias("p_partition"),
                       (F.col("offset") + 1).alias("p_next"),
                       F.col("key").alias("p_key"), F.col("value").alias("p_value"))
    joined = recs.where(F.col("value").isNotNull()).join(
        prev,
        (F.col("topic") == F.col("p_topic")) & (F.col("partition") == F.col("p_partition"))
        & (F.col("offset") == F.col("p_next")),
        "inner")
    return (joined.where(F.col("key").eqNullSafe(F.col("p_key")) & (F.col("value") == F.col("p_value")))
            .select("partition", "offset", decode_utf8("key").alias("key")))


def partition_bounds(records: DataFrame) -> DataFrame:
    """Smallest offset and end offset (largest + 1) of each topic partition."""
    return (records.groupBy("topic", "partition")
            .agg(F.min("offset").alias("start_offset"),
                 (F.max("offset") + 1).alias("end_offset")))


def consumer_lag(records: DataFrame, consumer_offsets: DataFrame) -> DataFrame:
    """Offsets between each group's latest commit and the end of each partition.

    Every group gets a row for each partition, with a null commit where it
    never committed, be it that it has committed on other topics only.  Lag
    then falls back to the whole partition.
    """
    pairs = partition_bounds(records).crossJoin(consumer_offsets.select("group_id").distinct())
    commits = (consumer_offsets
               .groupBy("group_id", "topic", "partition")
               .agg(F.max_by("committed_offset",
                             F.struct("committed_at", "committed_offset")).alias("committed_offset")))
    out = pairs.join(commits, ["group_id", "topic", "partition"], "left")
    return (out.select("group_id", "partition", "end_offset", "committed_offset",
                       (F.col("end_offset") - F.coalesce("committed_offset", "start_offset")).alias("lag")))


def records_from_positions(records: DataFrame, consumer_offsets: DataFrame,
                           group_id: str) -> DataFrame:
    """Records at or above the group's committed position on their partition.

    Up to ``MAX_PREDICATE_PARTITIONS`` positions become one pushed-down scan
    predicate, so Parquet row groups wholly below a partition's start are
    never read; more of them are joined.  A partition the group never committed
    on is read from its start, which is no filter at all.
    """
    commits = latest_commits(consumer_offsets, group_id)
    rows = commits.limit(MAX_PREDICATE_PARTITIONS + 1).collect()
    if len(rows) > MAX_PREDICATE_PARTITIONS:
        positions = commits.toDF("p_topic", "p_partition", "p_start")
        joined = records.join(positions,
                              (F.col("topic") == F.col("p_topic")) & (F.col("partition") == F.col("p_partition")),
                              "left")
        return (joined.where(F.col("p_start").isNull() | (F.col("offset") >= F.col("p_start")))
                .drop("p_topic", "p_partition", "p_start"))
    keep = F.lit(True)
    if rows:
        below = F.lit(False)
        for r in rows:
            below = below | ((F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"])
                             & (F.col("offset") < F.lit(int(r["committed_offset"]))))
        keep = ~below
    return records.where(keep)


def flow_backfill_records(records: DataFrame, consumer_offsets: DataFrame,
                          group_id: str) -> DataFrame:
    """Decoded records a restarted group would read: from its position onward."""
    return decoded_records(records_from_positions(records, consumer_offsets, group_id)).select(
        "partition", "offset", "key", "value")
