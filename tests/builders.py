"""Small input builders for tests: bookings, weather messages and baselines."""

from __future__ import annotations

import datetime as dt
import json

from staycast.schemas import (
    BOOKING_RECORD_COLUMNS,
    BOOKING_RECORD_SCHEMA,
    MESSAGE_LOG_SCHEMA,
    PROFILE_SCHEMA,
)

H1 = 5_200_000_000_017
H2 = 5_200_000_000_400


def booking(hotel, check_in, nights, children=0, booking_id=None, date_time="2016-01-01 10:00:00",
            check_out=None):
    """One raw booking record; check-out is check-in plus ``nights`` unless given."""
    if check_out is None and nights is not None:
        check_out = (dt.date.fromisoformat(check_in) + dt.timedelta(days=nights)).isoformat()
    row = dict.fromkeys(BOOKING_RECORD_COLUMNS)
    row.update(id=booking_id, date_time=date_time, srch_ci=check_in, srch_co=check_out,
               srch_children_cnt=children, hotel_id=hotel)
    return row


def bookings_df(spark, rows):
    """Booking records; ids default to the row position (arrival order)."""
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        if r["id"] is None:
            r["id"] = i + 1
        out.append(tuple(r[c] for c in BOOKING_RECORD_COLUMNS))
    return spark.createDataFrame(out, BOOKING_RECORD_SCHEMA)


def weather_value(hotel, date, temp, **extra):
    doc = {"Id": hotel, "wthr_date": date, "avg_tmpr_c": temp,
           "year": date[:4], "month": str(int(date[5:7])), "day": str(int(date[8:10]))}
    doc.update(extra)
    return json.dumps(doc)


def message(key, value, ts, offset, partition=0):
    """One message-log row; key and value are text (None for null)."""
    return (None if key is None else key.encode(), None if value is None else value.encode(),
            "hotel_daily_weather", partition, offset,
            dt.datetime.fromisoformat(ts), 0)


def weather_df(spark, readings):
    """Messages for (hotel, date, temperature) readings, one per key, in order."""
    rows = [message(f"{h}/{d}", weather_value(h, d, t), f"{d} 12:00:00", i)
            for i, (h, d, t) in enumerate(readings)]
    return spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA)


def log_df(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA)


def profile(hotel, with_children, counts, label):
    return (hotel, with_children, *counts, label)


def profiles_df(spark, rows):
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def counts_of(rows):
    """{(hotel, withChildren): ((five counts), label)} from profile rows."""
    return {(r["hotel_id"], r["withChildren"]): (
        (r["erroneous_data_cnt"], r["short_stay_cnt"], r["standard_stay_cnt"],
         r["standard_extended_stay_cnt"], r["long_stay_cnt"]), r["most_popular_stay_type"]) for r in rows}
