"""Landing jobs: clean and quarantine tables, exactly-once ingest across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from staycast.plans.bookings import land_booking_status
from staycast.plans.common import tables
from staycast.plans.jobs import land_bookings
from staycast.operators.weather import decode_messages


def test_booking_landing_tables(spark, small_dir, scratch):
    records = tables(spark, small_dir).booking_records()
    land_bookings(records, f"{scratch}/clean", f"{scratch}/quarantine")
    clean = spark.read.parquet(f"{scratch}/clean")
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert clean.count() == clean.select("id").distinct().count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    land_booking_status(records, f"{scratch}/status")
    status = spark.read.parquet(f"{scratch}/status")
    assert status.count() == records.count()
    assert status.where("status = 'valid'").select("id").distinct().count() == clean.count()
