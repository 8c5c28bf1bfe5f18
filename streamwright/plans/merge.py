"""Merging forecasts into a table keyed by (series, time).

Plain Parquet has no MERGE, so the target is a sequence of immutable
snapshots ``snapshot=N`` under one folder.  A merge reads the newest
snapshot, combines it with the new rows through the same winner rule
(largest partition and offset), and writes snapshot ``N + 1``; readers take
the newest.  Because the winner rule is a maximum, merging the same input
twice or in any split of batches leaves the same table, and a retried merge
that rewrites snapshot ``N + 1`` writes the same rows again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamwright.operators.forecast import upsert_winners

COLUMNS = ["series", "time", "predicted", "actual", "partition", "offset", "frame_no"]
REPORTED = COLUMNS[:-1]


def latest_snapshot(spark: SparkSession, target_dir: str) -> tuple[int | None, DataFrame | None]:
    """The newest snapshot number and its rows, or (None, None) for a new target."""
    try:
        snaps = spark.read.parquet(target_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, None
    newest = snaps.agg(F.max("snapshot")).first()[0]
    if newest is None:
        return None, None
    return int(newest), snaps.where(F.col("snapshot") == newest).select(*COLUMNS)


def merge_forecasts(spark: SparkSession, target_dir: str, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the target and return the new snapshot's rows."""
    version, current = latest_snapshot(spark, target_dir)
    rows = updates.select(*COLUMNS)
    if current is not None:
        rows = current.unionByName(rows)
    nxt = 0 if version is None else version + 1
    path = f"{target_dir.rstrip('/')}/snapshot={nxt}"
    upsert_winners(rows).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*REPORTED)
