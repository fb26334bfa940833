"""Declared schemas and the stay-type table.

Schemas are always declared, never inferred from the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The four booking columns the profile jobs read; the files may hold more.
BOOKING_SCHEMA = T.StructType([
    T.StructField("srch_ci", T.StringType()),
    T.StructField("srch_co", T.StringType()),
    T.StructField("srch_children_cnt", T.IntegerType()),
    T.StructField("hotel_id", T.LongType()),
])

# A whole booking-search record as the booking feed delivers it.
BOOKING_RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date_time", T.StringType()),
    T.StructField("site_name", T.IntegerType()),
    T.StructField("posa_continent", T.IntegerType()),
    T.StructField("user_location_country", T.IntegerType()),
    T.StructField("user_location_region", T.IntegerType()),
    T.StructField("user_location_city", T.IntegerType()),
    T.StructField("orig_destination_distance", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("is_mobile", T.IntegerType()),
    T.StructField("is_package", T.IntegerType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("srch_ci", T.StringType()),
    T.StructField("srch_co", T.StringType()),
    T.StructField("srch_adults_cnt", T.IntegerType()),
    T.StructField("srch_children_cnt", T.IntegerType()),
    T.StructField("srch_rm_cnt", T.IntegerType()),
    T.StructField("srch_destination_id", T.IntegerType()),
    T.StructField("srch_destination_type_id", T.IntegerType()),
    T.StructField("hotel_id", T.LongType()),
])
BOOKING_RECORD_COLUMNS = [f.name for f in BOOKING_RECORD_SCHEMA.fields]

# Columns of a message-log read, named as Spark's Kafka source names them.
MESSAGE_LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Fields of the daily hotel-weather JSON document that the jobs use.
# Names match case-sensitively: a field spelled "id" does not fill Id.
WEATHER_VALUE_SCHEMA = T.StructType([
    T.StructField("Id", T.LongType()),
    T.StructField("wthr_date", T.StringType()),
    T.StructField("avg_tmpr_c", T.DoubleType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
])

# Fields of the same document that describe the hotel.
HOTEL_PLACE_SCHEMA = T.StructType([
    *(T.StructField(name, T.StringType()) for name in ("name", "address", "city", "country", "geoHash")),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

PROFILE_KEY = ["hotel_id", "withChildren"]


@dataclass(frozen=True)
class StayType:
    label: str
    counter: str
    min_nights: int | None
    max_nights: int | None


# The five stay types in profile column order: label, counter column, and
# the inclusive range of nights; Erroneous takes every other length.
ERRONEOUS = StayType("Erroneous", "erroneous_data_cnt", None, None)
SHORT = StayType("Short Stay", "short_stay_cnt", 1, 1)
STANDARD = StayType("Standard Stay", "standard_stay_cnt", 2, 7)
STANDARD_EXTENDED = StayType("Standard Extended Stay", "standard_extended_stay_cnt", 8, 14)
LONG = StayType("Long Stay", "long_stay_cnt", 15, 30)

STAY_TYPES = (ERRONEOUS, SHORT, STANDARD, STANDARD_EXTENDED, LONG)
COUNTERS = [t.counter for t in STAY_TYPES]
LABELS = [t.label for t in STAY_TYPES]

# Tie order of the batch label rule: the first listed wins a tie; Erroneous
# comes last, so it wins only with a strictly greater count.
TIE_ORDER = (SHORT, STANDARD, STANDARD_EXTENDED, LONG, ERRONEOUS)

PROFILE_SCHEMA = T.StructType(
    [T.StructField("hotel_id", T.LongType()), T.StructField("withChildren", T.BooleanType())]
    + [T.StructField(c, T.IntegerType()) for c in COUNTERS]
    + [T.StructField("most_popular_stay_type", T.StringType())]
)
PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields]
