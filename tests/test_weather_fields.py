"""Every field of a weather document is read by itself."""

from __future__ import annotations

import math

import pytest

from builders import log_df, message
from staycast.operators import weather as W

PLAIN = '"Id": 7, "wthr_date": "2016-08-04", "avg_tmpr_c": %s, "year": "2016", "month": "8", "day": "4"'
# Made up: the same names one level down, with other kinds of values.
NESTED = '{"extra": {"avg_tmpr_c": "x", "wthr_date": 5, "Id": "y"}, "list": [{"avg_tmpr_c": "1", "year": "z"}], %s}'


@pytest.mark.parametrize("wrap", ["{%s}", NESTED])
@pytest.mark.parametrize(("text", "want"), [("1.5", 1.5), ("NaN", math.nan), ('"NaN"', None), ('"12.3"', None), ("null", None)])
def test_nested_fields_change_nothing(spark, wrap, text, want):
    log = log_df(spark, [message("7/2016-08-04", wrap % (PLAIN % text), "2016-08-05 00:00:00", 0)])
    row = W.parse_weather(W.decode_messages(log)).first()
    assert (row["Id"], row["wthr_date"], row["year"], row["month"], row["day"]) == (7, "2016-08-04", "2016", "8", "4")
    assert row["avg_tmpr_c"] == want or math.isnan(row["avg_tmpr_c"]) and math.isnan(want)
    assert W.warm_weather_keys(log).count() == (want is not None)
    tagged = W.validate_weather(W.decode_messages(log)).first()
    assert tagged["reason"] == {"1.5": None, "null": "no_temperature"}.get(text, "bad_temperature")


def test_numbers_are_no_texts(spark):
    value = NESTED % '"Id": 7, "wthr_date": 20160804, "year": 2016, "month": true, "day": {"year": "1"}, "city": ["x"], "name": "{a}"'
    messages = W.decode_messages(log_df(spark, [message("k", value, "2016-08-05 00:00:00", 0)]))
    row = W.parse_weather(messages).first()
    assert (row["Id"], row["wthr_date"], row["year"], row["month"], row["day"]) == (7, None, None, None, None)
    place = W.hotel_directory(messages).first()
    assert (place["hotel_id"], place["city"], place["name"]) == (7, None, "{a}")
