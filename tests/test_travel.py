"""Reports over time and place when one key holds most rows, and nearest hotels all over the globe."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from builders import H1, booking, bookings_df, log_df, message, weather_value
from compare import rows_of_spark
from staycast.operators import places as P
from staycast.operators import travel as T


def test_stretches_of_time_change_nothing(spark, small_dir):
    """One user and one hotel hold half of all searches, and a time is cut after every few rows."""
    records = spark.read.parquet(f"{small_dir}/hotel_bookings.parquet").withColumn(
        "user_id", F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("user_id") % 50))
    log = spark.read.parquet(f"{small_dir}/weather_messages.parquet")
    for whole, cut in ((T.usual_paths(records, 1), T.usual_paths(records, 1, block_rows=40)),
                       (T.weather_when_booked(records, log), T.weather_when_booked(records, log, block_rows=40))):
        rows = rows_of_spark(whole)
        assert len(rows) > 100 and rows == rows_of_spark(cut)


def test_corrections_after_a_booking_are_not_known(spark):
    day = f"{H1}/2016-05-01"
    readings = [("2016-05-01", 10.0, "2016-05-02T10:00:00"), ("2016-05-01", 11.0, "2016-05-02T10:00:01"),
                ("2016-04-30", 5.0, "2016-05-03T00:00:00"), ("2016-05-02", 20.0, "2016-05-04T00:00:00")]
    log = log_df(spark, [message(day, weather_value(H1, d, c), t, i) for i, (d, c, t) in enumerate(readings)])
    times = ["2016-05-02 09:59:59", "2016-05-02 10:00:00", "2016-05-03 12:00:00", "2016-05-04 00:00:00"]
    frame = bookings_df(spark, [booking(H1, "2016-06-01", 1, booking_id=i, date_time=t) for i, t in enumerate(times)])
    assert [r["avg_tmpr_c"] for r in T.weather_when_booked(frame, log).orderBy("id").collect()] == [None, 10.0, 11.0, 20.0]


@pytest.mark.parametrize("spread", [0.01, 180.0])
def test_nearest_readings_equal_measuring_every_hotel(spark, spread):
    """Crowded or scattered hotels, some at the poles, at the date line or in one spot; few readings on the second day."""
    pick = random.Random(7)
    spots = [(i, pick.uniform(-1, 1) * spread / 2, (pick.uniform(-1, 1) * spread + 360 + 180) % 360 - 180) for i in range(120)]
    spots += [(200, 90.0, 5.0), (201, -90.0, 0.0), (202, 0.0, 180.0), (203, 0.0, -180.0), (204, *spots[3][1:]), (205, None, 1.0), (206, 91.0, 1.0)]
    directory = spark.createDataFrame(spots, "hotel_id bigint, latitude double, longitude double")
    has = {(i, day): float(i) for i, *_ in spots for day in ("2016-01-01", "2016-01-02") if pick.random() < (0.5 if day[-1] == "1" else 0.03)}
    lacks = [(i, day) for i, *_ in spots for day in ("2016-01-01", "2016-01-02", "2016-01-03") if (i, day) not in has]
    readings = spark.createDataFrame([(i, d, c) for (i, d), c in has.items()], "hotel_id bigint, wthr_date string, avg_tmpr_c double")
    missing = spark.createDataFrame(lacks, "hotel_id bigint, missing_date string")
    place = {i: (math.radians(a), math.radians(b)) for i, a, b in spots if a is not None and abs(a) <= 90}

    def km(one, other):
        (a, b), (c, d) = place[one], place[other]
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((a - c) / 2)**2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2)**2)))

    got = P.nearest_readings(missing, readings, directory).collect()
    assert len(got) == len(lacks)
    for r in got:
        near = [km(r["hotel_id"], i) for i, day in has if day == r["missing_date"] and i in place and i != r["hotel_id"]] if r["hotel_id"] in place else []
        if near:
            assert r["distance_km"] == pytest.approx(min(near), abs=1e-4)
            assert r["avg_tmpr_c"] == r["source_hotel_id"] and km(r["hotel_id"], r["source_hotel_id"]) == pytest.approx(min(near), abs=1e-4)
        else:
            assert r["source_hotel_id"] is r["distance_km"] is r["avg_tmpr_c"] is None
