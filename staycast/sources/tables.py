"""Input tables of a data folder, and tables that are written once.

``HotelTables`` names the three inputs of the hotel-stay service inside one
folder: ``hotel_bookings``, ``weather_messages`` and ``stay_baselines``
(each a Parquet file or folder).

``HotelSources`` reads the same inputs from where a service keeps them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from staycast.schemas import BOOKING_RECORD_SCHEMA, BOOKING_SCHEMA, PROFILE_SCHEMA
from staycast.sources.bookings import read_bookings, stream_bookings
from staycast.sources.message_log import read_log, stream_log


@dataclass(frozen=True)
class HotelTables:
    """The hotel-stay inputs stored as ``<folder>/<table>.parquet``."""

    spark: SparkSession
    folder: str
    files_at_once: int | None = None

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def stream_path(self, table: str) -> str:
        """A pattern that matches this table only; file streams take a folder or a pattern."""
        return f"{self.folder.rstrip('/')}/{table}[.]parquet"

    def bookings(self) -> DataFrame:
        """Bookings with the four declared profile columns."""
        return read_bookings(self.spark, self.path("hotel_bookings"), schema=BOOKING_SCHEMA)

    def booking_records(self) -> DataFrame:
        """Bookings with all 20 declared columns."""
        return read_bookings(self.spark, self.path("hotel_bookings"), schema=BOOKING_RECORD_SCHEMA)

    def weather_log(self) -> DataFrame:
        """The hotel-weather topic, read whole from its earliest offset."""
        return read_log(self.spark, path=self.path("weather_messages"))

    def booking_stream(self, schema: T.StructType = BOOKING_SCHEMA) -> DataFrame:
        """Booking files as a stream, ``files_at_once`` per micro-batch when given."""
        return stream_bookings(self.spark, self.stream_path("hotel_bookings"), schema=schema,
                               max_files_per_trigger=self.files_at_once)

    def weather_stream(self) -> DataFrame:
        """The hotel-weather topic as a stream from its earliest offset."""
        return stream_log(self.spark, path=self.stream_path("weather_messages"),
                          max_files_per_trigger=self.files_at_once)

    def baselines(self) -> DataFrame:
        """Saved stay profiles, one row per (hotel_id, withChildren)."""
        return self.spark.read.schema(PROFILE_SCHEMA).parquet(self.path("stay_baselines"))


@dataclass(frozen=True)
class HotelSources:
    """Booking files of any format, and a weather topic: a Kafka one (``servers``) or a Parquet log (``log_path``)."""

    spark: SparkSession
    booking_path: str
    booking_format: str = "avro"
    topic: str | None = None
    servers: str | None = None
    log_path: str | None = None
    files_at_once: int | None = None

    def bookings(self) -> DataFrame:
        return read_bookings(self.spark, self.booking_path, self.booking_format)

    def booking_stream(self) -> DataFrame:
        return stream_bookings(self.spark, self.booking_path, self.booking_format,
                               max_files_per_trigger=self.files_at_once)

    def weather_log(self) -> DataFrame:
        return read_log(self.spark, topic=self.topic, servers=self.servers, path=self.log_path)


def finished_copy(spark: SparkSession, path: str) -> str | None:
    """The completely written copy of a table that ``write_once`` keeps under ``path``, if any."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/copy-*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return min((f.getPath().getParent().toString() for f in found or ()), default=None)


def write_once(df: DataFrame, path: str) -> str:
    """Write ``df`` to a new copy under ``path`` and return the copy's folder.

    What an interrupted write left behind stays where it is: it has no commit
    marker, so it is never read, and never in the way of the next attempt.
    """
    copy = f"{path.rstrip('/')}/copy-{uuid.uuid4().hex[:12]}"
    df.write.parquet(copy)
    return copy
