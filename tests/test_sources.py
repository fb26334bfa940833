"""Readers and writers: declared-schema booking scans, Avro, message logs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import H1, booking, bookings_df, log_df, message
from staycast.schemas import BOOKING_SCHEMA
from staycast.sources.bookings import read_bookings
from staycast.sources.message_log import read_log, write_log


def test_scan_reads_only_declared_columns(spark, scratch):
    bookings_df(spark, [booking(H1, "2016-01-01", 2)]).write.parquet(f"{scratch}/b")
    df = read_bookings(spark, f"{scratch}/b")
    assert df.schema == BOOKING_SCHEMA
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "srch_ci:string,srch_co:string,srch_children_cnt:int,hotel_id:bigint>" in plan


def test_scan_gives_nulls_for_missing_column(spark, scratch):
    spark.createDataFrame([("2016-01-01", 5)], "srch_ci string, hotel_id bigint").write.parquet(f"{scratch}/b")
    row = read_bookings(spark, f"{scratch}/b").first()
    assert (row["srch_ci"], row["srch_co"], row["srch_children_cnt"], row["hotel_id"]) == ("2016-01-01", None, None, 5)


def test_parquet_log_round_trip_keeps_nulls_and_bytes(spark, scratch):
    # Made-up messages, including null keys and values and non-ASCII text.
    rows = [message("k1", "v1", "2016-01-01 00:00:00", 0), message(None, "v2", "2016-01-01 00:00:00", 1),
            message("k3", None, "2016-01-01 00:00:00", 2), message("k4", "Halñnor Résort", "2016-01-01 00:00:00", 3)]
    src = log_df(spark, rows)
    write_log(src, topic="copy", path=f"{scratch}/log")
    write_log(src, topic="copy", path=f"{scratch}/log")
    back = read_log(spark, path=f"{scratch}/log", topic="copy")
    pairs = sorted(((r["key"], r["value"]) for r in back.collect()), key=repr)
    want = sorted(((r["key"], r["value"]) for r in src.collect() for _ in range(2)), key=repr)
    assert pairs == want
    assert back.select("partition", "offset").distinct().count() == 8
    assert back.where(F.col("timestampType") != 0).count() == 0


def test_log_backend_must_be_single(spark):
    with pytest.raises(ValueError):
        read_log(spark, topic="t")
    with pytest.raises(ValueError):
        read_log(spark, topic="t", servers="b:9092", path="/x")
