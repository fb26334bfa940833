"""A keyed message log: a Kafka topic, or a Parquet folder with Kafka's columns.

Both backends produce Kafka's read schema (key, value, topic, partition,
offset, timestamp, timestampType), so every job downstream is the same.
Give ``servers`` to use Kafka; give ``path`` to use a Parquet log.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.schemas import MESSAGE_LOG_SCHEMA


def _check_backend(servers: str | None, path: str | None) -> None:
    if (servers is None) == (path is None):
        raise ValueError("give exactly one of servers (Kafka) or path (Parquet log)")


def read_log(spark: SparkSession, *, topic: str | None = None, servers: str | None = None,
             path: str | None = None) -> DataFrame:
    """Read a whole log from its earliest offset to the current end, as a batch.

    For a Parquet log, ``topic`` (when given) keeps that topic's messages.
    """
    _check_backend(servers, path)
    if servers is not None:
        if not topic:
            raise ValueError("a Kafka read needs a topic")
        return (spark.read.format("kafka")
                .option("kafka.bootstrap.servers", servers)
                .option("subscribe", topic)
                .option("startingOffsets", "earliest")
                .option("endingOffsets", "latest")
                .load())
    df = spark.read.schema(MESSAGE_LOG_SCHEMA).parquet(path)
    return df.where(F.col("topic") == topic) if topic else df


def stream_log(spark: SparkSession, *, topic: str | None = None, servers: str | None = None,
               path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a log as a stream from its earliest offset.

    The Parquet backend is a file stream over ``path`` (a folder or glob):
    each file is one segment of the log, read once.
    """
    _check_backend(servers, path)
    if servers is not None:
        if not topic:
            raise ValueError("a Kafka read needs a topic")
        return (spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", servers)
                .option("subscribe", topic)
                .option("startingOffsets", "earliest")
                .load())
    reader = spark.readStream.schema(MESSAGE_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    df = reader.parquet(path)
    return df.where(F.col("topic") == topic) if topic else df


def write_log(df: DataFrame, *, topic: str, servers: str | None = None,
              path: str | None = None, mode: str = "append") -> None:
    """Append the ``key`` and ``value`` columns of ``df`` to a log.

    Offsets and create times are the log's own. In a Parquet log each write
    task becomes a log partition with increasing offsets, and offsets keep
    rising across appends, so (topic, partition, offset) stays unique.
    """
    _check_backend(servers, path)
    out = df.select(F.col("key").cast("binary").alias("key"),
                    F.col("value").cast("binary").alias("value"))
    if servers is not None:
        (out.write.format("kafka")
         .option("kafka.bootstrap.servers", servers)
         .option("topic", topic)
         .save())
        return
    spark = df.sparkSession
    base = 0
    if mode == "append":
        try:
            existing = spark.read.schema(MESSAGE_LOG_SCHEMA).parquet(path)
            last = existing.agg(F.max("offset")).first()[0]
            base = 0 if last is None else last + 1
        except AnalysisException:  # no log at that path yet
            base = 0
    (out.select(
        "key", "value",
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() + F.lit(base)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
     .write.mode(mode).parquet(path))
