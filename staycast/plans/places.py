"""Reports that need to know where hotels are, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import places as P
from staycast.operators import weather as W
from staycast.plans import sql_fragments as Q
from staycast.plans.common import tables
from staycast.plans.hotels import HOTEL_DIRECTORY_SQL, hotel_directory
from staycast.plans.profiles import STAY_PROFILE_2016_SQL, stay_profile
from staycast.plans.weather import WEATHER_GAP_FILL_SQL, WEATHER_MISSING_DAYS_SQL
from staycast.schemas import COUNTERS
from staycast.session import scratch_dir
from staycast.sources.tables import write_once


def neighbour_weather_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hotel-day without a usable temperature, filled from the nearest hotel that has one."""
    reduced = W.latest_readings(tables(spark, data_dir).weather_log(), ("Id", "wthr_date", "avg_tmpr_c"))
    # Written once: the topic is parsed once for all the steps that need its readings.
    latest = spark.read.schema(reduced.schema).parquet(write_once(reduced, scratch_dir(spark, "latest-readings")))
    readings = W.gap_fill(latest).where("filled = false").select("hotel_id", "wthr_date", "avg_tmpr_c")
    return P.nearest_readings(W.missing_days(latest), readings, hotel_directory(spark, data_dir))


def stay_profiles_by_place(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Warm-day stay profiles of ``year`` per hotel, city, country and over all hotels."""
    return P.profiles_by_place(stay_profile(spark, data_dir, year), hotel_directory(spark, data_dir))


# Reference SQL (DuckDB) of the reports above, over the input tables.
NEIGHBOUR_WEATHER_FILL_SQL = (
    f"WITH m AS ({WEATHER_MISSING_DAYS_SQL}), g AS ({WEATHER_GAP_FILL_SQL}), d AS ({HOTEL_DIRECTORY_SQL}), "
    "p AS (SELECT hotel_id, radians(latitude) AS lat, radians(longitude) AS lon FROM d "
    "WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180), "
    "s AS (SELECT p.*, wthr_date, avg_tmpr_c FROM g JOIN p USING (hotel_id) WHERE NOT filled), "
    "k AS (SELECT m.hotel_id, missing_date, s.hotel_id AS source_hotel_id, s.avg_tmpr_c, 2 * 6371.0 * asin(least(1, sqrt("
    "pow(sin((p.lat - s.lat) / 2), 2) + cos(p.lat) * cos(s.lat) * pow(sin((p.lon - s.lon) / 2), 2)))) AS distance_km "
    "FROM m JOIN p USING (hotel_id) JOIN s ON s.wthr_date = missing_date AND s.hotel_id <> m.hotel_id "
    "QUALIFY row_number() OVER (PARTITION BY m.hotel_id, missing_date ORDER BY distance_km, s.hotel_id) = 1) "
    "SELECT m.hotel_id, m.missing_date, source_hotel_id, distance_km, avg_tmpr_c FROM m LEFT JOIN k USING (hotel_id, missing_date)")

STAY_PROFILES_BY_PLACE_SQL = (
    f"WITH s AS ({STAY_PROFILE_2016_SQL}), d AS ({HOTEL_DIRECTORY_SQL}), "
    "g AS (SELECT grouping(country, city, hotel_id) AS bits, country, city, s.hotel_id AS hotel_id, withChildren, "
    + ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in COUNTERS)
    + " FROM s LEFT JOIN (SELECT hotel_id AS known, country, city FROM d) ON known = hotel_id GROUP BY GROUPING SETS "
      "((country, city, hotel_id, withChildren), (country, city, withChildren), (country, withChildren), (withChildren))) "
      "SELECT CASE bits WHEN 0 THEN 'hotel' WHEN 1 THEN 'city' WHEN 3 THEN 'country' ELSE 'all' END AS level, country, city, hotel_id, "
      f"withChildren, {', '.join(COUNTERS)}, {Q.LABEL_SELECT} FROM g")
