"""Readers and writers with declared schemas.

* ``bookings``    - booking files (Parquet, Avro, or any file format) as a
  batch or a file stream.
* ``message_log`` - a keyed message log: a Kafka topic, or a Parquet folder
  holding Kafka's columns.
* ``tables``      - the input-table folder layout and tables written once.
"""

from staycast.sources.bookings import read_bookings, stream_bookings
from staycast.sources.message_log import (
    read_log,
    stream_log,
    write_log,
)
from staycast.sources.tables import HotelTables

__all__ = ["read_bookings", "stream_bookings", "read_log", "stream_log", "write_log", "HotelTables"]
