"""Booking files read with a declared schema, as a batch or a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staycast.schemas import BOOKING_RECORD_SCHEMA, BOOKING_SCHEMA
from staycast.sources.formats import resolve_format


def read_bookings(spark: SparkSession, path: str, fmt: str = "parquet",
                  schema: StructType = BOOKING_SCHEMA) -> DataFrame:
    """Read booking files with a declared schema.

    Only the declared columns are read (the scan's read schema is exactly
    them); columns match by name and a file lacking one gives nulls for it.
    Nothing is inferred from the files.
    """
    return spark.read.format(resolve_format(spark, fmt)).schema(schema).load(path)


def read_booking_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read whole booking records (all 20 columns) with their declared schema."""
    return read_bookings(spark, path, fmt, BOOKING_RECORD_SCHEMA)


def stream_bookings(spark: SparkSession, path: str, fmt: str = "parquet",
                    schema: StructType = BOOKING_SCHEMA,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read booking files as a file stream with a declared schema.

    ``path`` is a folder or a glob. Each file is read once; which files were
    read is kept in the query's checkpoint, so a restart reads no file twice.
    """
    reader = spark.readStream.format(resolve_format(spark, fmt)).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)
