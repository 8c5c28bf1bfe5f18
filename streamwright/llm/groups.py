"""Helpers for comparing rows within groups and for joining links into groups.

A group (rows with one key) may hold a third of a table, so no group is ever
gathered: :func:`cells` deals large groups into bounded pairs of blocks, and
:func:`components` finds connected components with joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamwright.session import new_work_dir


def store(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to ``folder`` and read them back, which cuts their lineage.

    The shuffles behind ``rows`` are then done with, but their files stay on
    the executors' disks until the driver's JVM collects its garbage.  It is
    asked to here, so that a job of many steps needs the disk of one step.
    """
    spark = rows.sparkSession
    rows.write.mode("overwrite").parquet(folder)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(rows.schema).parquet(folder)


def cells(rows: DataFrame, key: str, member: str, block_rows: int, alone: bool = False) -> DataFrame:
    """Deal groups into cells in which every two members of a group meet.

    A group of at most ``block_rows`` rows is one cell.  A larger one is cut
    by the hash of ``member`` into blocks, and each pair of blocks (and each
    block with itself) is a cell, so a cell holds about two blocks at most
    and no pair is lost.  Adds ``cell`` (long) and ``side`` (0 or 1: the block
    within the cell; rows of one side also meet in the cell of their own
    block, where all sides are 0).  Groups of one row are left out unless
    ``alone`` is set; rows whose key is null always are.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.lit(alone) | (F.col("_n") > 1))
    blocks = F.ceil(F.col("_n") / block_rows).cast("int")
    dealt = (rows.join(sizes, key)
             .withColumn("_blocks", blocks)
             .withColumn("_own", F.pmod(F.xxhash64(F.col(member)), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    return (dealt.withColumn("cell", F.xxhash64(F.col(key), low, high))
            .withColumn("side", (F.col("_own") > F.col("_other")).cast("int"))
            .drop("_n", "_blocks", "_own", "_other"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (two long columns ``a`` and ``b``).

    Returns ``node`` and ``component``, the smallest node reachable from it,
    for each node that has a link to another one.  Large and small stars
    alternate (every node links its larger neighbours, then its smaller ones,
    to its smallest neighbour) until nothing changes; each step is an
    aggregation and a join, and its result is written to shared storage.
    Links with a null end and links from a node to itself count for nothing.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    edges = store(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .where("a is not null and b is not null and a != b").distinct(), f"{folder}/0")
    before, step = _digest(edges), 0
    while before[0]:
        step += 1
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = store(large, f"{folder}/{step}-large")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest.select("u", F.col("m").alias("v"))).distinct())
        edges = store(small, f"{folder}/{step}")
        after = _digest(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))


def _digest(edges: DataFrame) -> tuple:
    """Number of edges and an order-free checksum of them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                           F.sum(F.xxhash64("v", "u").bitwiseAND(F.lit((1 << 31) - 1)))).first())
