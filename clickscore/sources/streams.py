"""Streaming sources: the raw input topic and typed clicks.

Topics are Kafka topics (Spark's Kafka connector, read from the earliest
offset on first start) or folders of Parquet files that stand in for them;
both yield the record columns topic, partition, offset, timestamp,
timestampType, key and value. File sources need a fixed schema and pick up
files in modification-time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

CLICK_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("cookie", T.StringType()),
    T.StructField("campId", T.StringType()),
    T.StructField("isFake", T.BooleanType()),
    T.StructField("timestamp", T.StringType()),
])


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A file source over ``folder``; ``glob`` selects file names within it."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def kafka_records_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         max_offsets_per_trigger: int | None = None, **options: str) -> DataFrame:
    """The input topic from Kafka, from the earliest offset on first start
    (Spark's own default is the latest). Needs the spark-sql-kafka package."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(*[f.name for f in RECORD_SCHEMA.fields])


def records_stream(spark: SparkSession, folder: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw click records from a folder of exported Parquet files."""
    return file_stream(spark, folder, RECORD_SCHEMA, glob, max_files_per_trigger)


def clicks_stream(spark: SparkSession, folder: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed clicks from a folder of Parquet files."""
    return file_stream(spark, folder, CLICK_LOG_SCHEMA, glob, max_files_per_trigger)
