"""Balanced shards by range partitioning with sampled splitters.

Records are ordered by a key (the text's hash, then the id's, so equal texts
lie together).  Splitters are quantiles of a sample drawn by size; ranges that
still hold too many rows are subdivided, and running sizes inside the ranges
place every record exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamwright.llm.groups import store
from streamwright.session import new_work_dir

RANGES = 64
SAMPLE_PER_RANGE = 128  # a bounded sample: it places the splitters only, every row is counted
RANGE_ROWS = 250_000


def sampled_splitters(keyed: DataFrame, ranges: int, per_range: int) -> list[tuple[int, int]]:
    """``ranges - 1`` quantiles of the keys ``k1, k2``, drawn with weight ``size``."""
    u = (F.xxhash64(F.lit("splitters"), "k1", "k2").bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    drawn = keyed.orderBy(-F.log(u) / F.col("size"), "k1", "k2").select("k1", "k2").limit(ranges * per_range)
    keys = sorted((r.k1, r.k2) for r in drawn.collect())
    return sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else []


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                  carry: list[str] | None = None) -> DataFrame:
    """Put every record into one of ``shards`` shards of nearly equal bytes.

    A record's ``size`` is the UTF-8 bytes of its text (null: none) plus one;
    shards differ by less than twice the largest record.  Returns one row per
    record: ``doc_id``, ``size``, ``text_crc32`` (null text: that of no bytes),
    ``shard``, ``slot`` (gapless from 0 within the shard) and, if ``carry``
    names columns, the struct ``record`` of them.  Null and repeated ids and
    repeated rows are records like any other.
    """
    folder = new_work_dir(docs.sparkSession, "shards")
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    extra = [F.struct(*carry).alias("record")] if carry else []
    keyed = store(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("k1"), F.xxhash64(F.col(id_col)).alias("k2"), *extra),
        f"{folder}/keys")

    splitters = sampled_splitters(keyed, RANGES, SAMPLE_PER_RANGE)
    passed = [((F.col("k1") > a) | ((F.col("k1") == a) & (F.col("k2") >= b))).cast("int") for a, b in splitters]
    ranged = keyed.withColumn("range", reduce(lambda x, y: x + y, passed, F.lit(0)))
    parts = ranged.groupBy("range").agg(F.ceil(F.count(F.lit(1)) / RANGE_ROWS).alias("parts"))  # at most RANGES rows
    ranged = (ranged.join(F.broadcast(parts), "range")
              .withColumn("part", F.pmod(F.xxhash64("k2", F.lit("part")), F.col("parts")).cast("int")).drop("parts"))

    totals = ranged.groupBy("range", "part").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    totals = store(totals.select("range", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
                                 F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before")), f"{folder}/ranges")
    all_bytes = keyed.agg(F.sum("size")).first()[0] or 1
    inside = Window.partitionBy("range", "part").orderBy("k1", "k2", "doc_id", "size", "text_crc32")
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("bytes_before") + F.sum("size").over(running) - F.col("size")
    placed = store(ranged.join(totals, ["range", "part"]).select(
        "doc_id", "size", "text_crc32", F.floor(start * F.lit(shards) / F.lit(all_bytes)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("at"), *(["record"] if carry else [])), f"{folder}/placed")
    first = placed.groupBy("shard").agg(F.min("at").alias("first"))  # one row per shard
    return (placed.join(F.broadcast(first), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("at") - F.col("first")).alias("slot"),
                    *(["record"] if carry else [])))


def write_shards(docs: DataFrame, folder: str, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write all columns of ``docs`` to ``folder``, one ``shard=N`` folder per shard."""
    placed = assign_shards(docs, shards, id_col, text_col, carry=docs.columns)
    placed.select("record", "shard", "slot").repartition("shard", F.floor(F.col("slot") / RANGE_ROWS)).write.partitionBy("shard").parquet(folder)
