"""Parquet tables that stand for the jobs' inputs.

``flow_records`` is a dump of the Kafka topic in the Kafka source's own row
layout, ``nsq_messages`` the delivery log of the NSQ channel,
``consumer_offsets`` the consumer groups' commits, ``flow_models`` and
``model_weights`` the stored forecast models.  Reading through Spark's
Parquet scan gives column pruning and filter pushdown for free.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLOW_RECORDS = "flow_records"
NSQ_MESSAGES = "nsq_messages"
CONSUMER_OFFSETS = "consumer_offsets"
FLOW_MODELS = "flow_models"
MODEL_WEIGHTS = "model_weights"

# The Kafka source's row layout (plus headers, which the jobs never read).
KAFKA_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))),
])

# One NSQ delivery as the consumer sees it.
NSQ_DELIVERY_SCHEMA = T.StructType([
    T.StructField("msg_id", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("nsqd_address", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("channel", T.StringType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_pattern(tables_dir: str, name: str) -> str:
    """A pattern that only the table's path fits.

    A file stream takes a single file only by pattern; the same pattern also
    names a folder of part files.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of the folder, a file or a folder of part files, as a file stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(table_pattern(tables_dir, name))


def read_folder_stream(spark: SparkSession, folder: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Read the Parquet files landing in ``folder`` (those matching ``glob``) as a file stream."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def read_if_written(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The table in ``folder``, wherever Spark resolves that path; no rows if it was never written."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
