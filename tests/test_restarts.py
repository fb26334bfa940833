"""Interrupted writes, neighbouring tables and late bookings."""

from __future__ import annotations

import os

import pytest

from builders import H1, booking, bookings_df, log_df, message
from staycast.plans import streams
from staycast.plans.jobs import compact_topic
from staycast.sources.tables import HotelTables, finished_copy, write_once


def test_unfinished_copy_is_passed_over(spark, scratch):
    path = f"{scratch}/table"
    first = write_once(spark.range(3), path)
    os.remove(f"{first}/_SUCCESS")
    assert finished_copy(spark, path) is None
    second = write_once(spark.range(5), path)
    assert spark.read.parquet(finished_copy(spark, path)).count() == 5
    assert second != first


def test_compaction_rejects_its_own_source_in_any_spelling(spark, scratch):
    log_df(spark, [message("a", "1", "2016-01-01 00:00:00", 0)]).write.parquet(f"{scratch}/log")
    for target in (f"{scratch}/log/", f"file:{scratch}//log", f"{scratch}/x/../log"):
        with pytest.raises(ValueError, match="must differ"):
            compact_topic(spark, "t", "u", source_path=f"{scratch}/log", target_path=target)


def test_stream_reads_only_its_own_table(spark, scratch):
    for name, n in (("hotel_bookings", 2), ("hotel_bookings_old", 5)):
        bookings_df(spark, [booking(H1, "2017-07-01", 1, booking_id=i) for i in range(n)]).write.parquet(
            f"{scratch}/{name}.parquet")
    assert streams.stream_bookings_scan(spark, scratch).count() == 2
    assert HotelTables(spark, scratch).bookings().count() == 2
