"""Batch and streaming readers for the request log, the topic and the landed tables.

Each table is stored as Parquet under ``folder/<name>.parquet`` (a file or a
folder of files).  Streaming readers need a folder to watch, so they watch the
parent folder with a file-name filter and an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventforge import model

REQUEST_LOG = "request_log"
TOPIC = "topic_messages"

REQUEST_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
])

# The columns a message source (such as Kafka) gives every record.
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def table_schema(table: str) -> T.StructType:
    """Declared schema of a landed table: every column a nullable string."""
    et = model.by_table(table)
    return T.StructType([T.StructField(c, T.StringType()) for c in et.columns])


ENVELOPE_SCHEMA = T.StructType([
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])


def read_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a folder a job wrote, with its known schema, so a job that
    wrote no rows reads as an empty table rather than failing to infer one."""
    return spark.read.schema(schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of ``folder`` as a batch DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def request_log(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, REQUEST_LOG)


def topic(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, TOPIC)


def landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read(spark, folder, table)


def stream_files(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` as a stream of its Parquet files.

    A table stored as a folder of files is watched as that folder, so new
    files are picked up as they arrive; a table stored as a single file is
    read from its parent folder with a file-name filter.  Files are taken
    oldest first, so a new query starts from the earliest data.
    """
    from eventforge.sources import storage

    path = table_path(folder, name)
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_topic(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic dump read as a stream, from the earliest message."""
    return stream_files(spark, folder, TOPIC, TOPIC_SCHEMA, max_files_per_trigger)


def stream_request_log(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_files(spark, folder, REQUEST_LOG, REQUEST_LOG_SCHEMA, max_files_per_trigger)


def stream_kafka(spark: SparkSession, servers: str, topic_name: str = "events",
                 starting_offsets: str = "earliest", min_partitions: int | None = None,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The live topic from Kafka, with the same columns as the topic dump.

    Needs the Spark Kafka connector on the classpath.  Starts from the earliest
    offset by default, as a file source does, so a new landing job misses no
    message that is still retained.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic_name)
              .option("startingOffsets", starting_offsets))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*[f.name for f in TOPIC_SCHEMA.fields])
