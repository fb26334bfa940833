"""Building blocks shared by the plans: warm stays of a year from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.operators.bookings import classify_stays, prepare_bookings
from staycast.operators.enrich import enrich_bookings
from staycast.operators.weather import warm_weather_keys
from staycast.sources.tables import HotelTables, finished_copy, write_once


def tables(spark: SparkSession, data_dir: str) -> HotelTables:
    return HotelTables(spark, data_dir)


def warm_keys_of(t: HotelTables) -> DataFrame:
    """The topic's warm keys with their temperature (only that field is parsed)."""
    return warm_weather_keys(t.weather_log(), fields=("avg_tmpr_c",))


def classified_bookings(t: HotelTables, year: int | None, zero_nights: str = "erroneous",
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Prepared bookings of ``year`` with ``stay_type``, before any weather join."""
    bookings = t.booking_records() if keep else t.bookings()
    return classify_stays(prepare_bookings(bookings, year, keep=keep), zero_nights)


def warm_stays(t: HotelTables, year: int | None, zero_nights: str = "erroneous",
               keep: tuple[str, ...] = (), warm: DataFrame | None = None) -> DataFrame:
    """Prepared bookings of ``year`` joined to warm weather keys, with ``stay_type``."""
    bookings = t.booking_records() if keep else t.bookings()
    prepared = prepare_bookings(bookings, year, keep=keep)
    warm = warm if warm is not None else warm_weather_keys(t.weather_log(), fields=("avg_tmpr_c",))
    return classify_stays(enrich_bookings(prepared, warm), zero_nights)


def saved_warm_keys(t: HotelTables, path: str) -> DataFrame:
    """Warm keys (key, avg_tmpr_c) of the topic, written once to ``path`` and read back.

    The written table is the static side of the streams and is shared by
    every year: the weather topic is reduced once, and a restart or a new
    micro-batch reads the table instead of recomputing the reduction.
    """
    spark = t.spark
    copy = finished_copy(spark, path) or write_once(warm_weather_keys(t.weather_log(), fields=("avg_tmpr_c",)), path)
    return spark.read.schema("key string, avg_tmpr_c double").parquet(copy)
