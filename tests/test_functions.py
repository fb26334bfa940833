"""Column functions: lenient dates, booking times, stay types, labels, checked counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staycast.functions import (
    booking_time,
    checked_int,
    children_flag,
    join_key,
    lenient_date,
    most_popular_label,
    stay_type,
)
from staycast.operators.weather import parse_weather, validate_weather


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("2016-08-04", dt.date(2016, 8, 4)),
    ("2016-8-4", dt.date(2016, 8, 4)),
    (" 2016-12-08", dt.date(2016, 12, 8)),
    ("2016-12-08 ", dt.date(2016, 12, 8)),
    ("2016", dt.date(2016, 1, 1)),
    ("2016-8", dt.date(2016, 8, 1)),
    ("2016-02-30", None),
    ("2017-02-29", None),
    ("2016/08/04", None),
    ("n/a", None),
    ("", None),
    ("x", None),
    ("tbd", None),
    ("2016-08-04 junk", None),
    (None, None),
])
def test_lenient_date(spark, text, expected):
    assert _one(spark, lenient_date, text, "string") == expected


@pytest.mark.parametrize("text,expected", [
    ("2016-03-01 10:11:12", dt.datetime(2016, 3, 1, 10, 11, 12)),
    ("2016-02-30 10:11:12", None),
    ("2016-03-01 24:00:00", None),
    ("2016-03-01 10:11:60", None),
    ("2016-3-1 10:11:12", None),
    ("2016-03-01T10:11:12", None),
    (None, None),
])
def test_booking_time_is_utc_and_strict(spark, text, expected):
    assert _one(spark, booking_time, text, "string") == expected


@pytest.mark.parametrize("nights,label", [
    (None, "Erroneous"), (-1, "Erroneous"), (0, "Erroneous"), (31, "Erroneous"),
    (1, "Short Stay"), (2, "Standard Stay"), (7, "Standard Stay"),
    (8, "Standard Extended Stay"), (14, "Standard Extended Stay"),
    (15, "Long Stay"), (30, "Long Stay"),
])
def test_stay_type_bounds(spark, nights, label):
    assert _one(spark, stay_type, nights, "int") == label


def test_zero_nights_as_long(spark):
    assert _one(spark, lambda c: stay_type(c, zero_nights="long"), 0, "int") == "Long Stay"
    assert _one(spark, lambda c: stay_type(c, zero_nights="long"), -1, "int") == "Erroneous"
    with pytest.raises(ValueError):
        stay_type("x", zero_nights="sometimes")


@pytest.mark.parametrize("children,flag", [(None, False), (-1, False), (0, False), (1, True), (42, True)])
def test_children_flag(spark, children, flag):
    assert _one(spark, children_flag, children, "int") is flag


def test_join_key_keeps_text_and_nulls(spark):
    df = spark.createDataFrame([(5, "2016-8-4"), (None, "2016-08-04"), (7, None), (8, " 2016-01-02")],
                               "hotel_id bigint, srch_ci string")
    keys = [r["k"] for r in df.select(join_key().alias("k")).collect()]
    assert keys == ["5/2016-8-4", None, None, "8/ 2016-01-02"]


@pytest.mark.parametrize("counts,label", [
    ((2, 0, 0, 0, 2), "Long Stay"),
    ((3, 0, 0, 0, 2), "Erroneous"),
    ((0, 0, 0, 0, 0), "Short Stay"),
    ((0, 1, 1, 1, 1), "Short Stay"),
    ((0, 0, 4, 4, 1), "Standard Stay"),
    ((0, 0, 0, 5, 5), "Standard Extended Stay"),
])
def test_most_popular_label_ties(spark, counts, label):
    cols = "erroneous_data_cnt int, short_stay_cnt int, standard_stay_cnt int, " \
           "standard_extended_stay_cnt int, long_stay_cnt int"
    df = spark.createDataFrame([counts], cols)
    assert df.select(most_popular_label().alias("l")).first()["l"] == label


def test_checked_int_fails_instead_of_wrapping(spark):
    df = spark.createDataFrame([(2**31 - 1,)], "v bigint")
    assert df.select(checked_int("v").alias("r")).first()["r"] == 2**31 - 1
    with pytest.raises(Exception, match="32 bits"):
        df.select(checked_int(F.col("v") + 1).alias("r")).collect()


def test_a_closing_newline_is_no_date(spark):
    from pyspark.sql import functions as F

    from staycast.functions.dates import strict_date

    rows = spark.createDataFrame([("2016-08-04",), ("2016-08-04\n",)], "day string")
    assert [r[0] is None for r in rows.select(strict_date(F.col("day"))).collect()] == [False, True]


def test_weather_values_must_be_one_object_with_fields_of_the_right_kind(spark):
    """Deliberately broken JSON documents, made up for this test."""
    values = {
        '{"Id": 1, "wthr_date": "2016-01-01", "avg_tmpr_c": NaN}': (1, "2016-01-01", "nan"),
        '{"Id": 1, "wthr_date": "2016-01-01", "avg_tmpr_c": "NaN"}': (1, "2016-01-01", "None"),
        '{"Id": 1, "avg_tmpr_c": "Infinity"}': (1, None, "None"),
        '{"Id": 1, "wthr_date": 20160101, "avg_tmpr_c": 2}': (1, None, "2.0"),
        '{"Id": 1, "avg_tmpr_c": 2.0} xyz': (None, None, "None"),
        '{"Id": 1}{"Id": 2}': (None, None, "None"),
        '{"Id": 1}, {"Id": 2}': (None, None, "None"),
        '{"Id": 1}] {"Id": 2}': (None, None, "None"),
        '[{"Id": 1}]': (None, None, "None"),
        "": (None, None, "None"),
    }
    frame = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "key string, value string")
    rows = parse_weather(frame, ("Id", "wthr_date", "avg_tmpr_c")).orderBy(F.col("key").cast("int")).collect()
    assert [(r["Id"], r["wthr_date"], str(r["avg_tmpr_c"])) for r in rows] == list(values.values())
    reasons = {r["key"]: r["reason"] for r in validate_weather(frame).collect()}
    assert all(reasons[str(i)] == "bad_json" for i in range(4, 10))
