"""Reports on whom hotels reach, what to suggest to users and how demand follows the weather, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import demand as D
from staycast.operators.hotels import night_counts
from staycast.operators.suggestions import suggest_hotels
from staycast.plans.common import tables
from staycast.plans.hotels import HOTEL_OCCUPANCY_CALENDAR_SQL
from staycast.plans.weather import WEATHER_GAP_FILL_SQL, weather_gap_fill
from staycast.session import scratch_dir


def hotel_reach(spark: SparkSession, data_dir: str, from_day: str = "2016-01-01", to_day: str = "2016-12-31") -> DataFrame:
    """Booking days and estimated distinct users of each hotel over a range of days, from saved daily summaries."""
    path = scratch_dir(spark, "daily-reach")
    D.save_daily_reach(tables(spark, data_dir).booking_records(), path)
    return D.reach_between(spark.read.schema(D.REACH_SCHEMA).parquet(path), from_day, to_day)


def hotel_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten hotels for every user that they have not searched yet, best first."""
    return suggest_hotels(tables(spark, data_dir).booking_records())


def weather_demand_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many more or fewer stays a night each degree brings to a hotel, with the season taken out."""
    readings = weather_gap_fill(spark, data_dir).where("filled = false").withColumnRenamed("wthr_date", "night")
    return D.weather_effect(readings.select("hotel_id", "night", "avg_tmpr_c"), night_counts(tables(spark, data_dir).booking_records()))


# Reference SQL (DuckDB) of the weather report, over the input tables.
WEATHER_DEMAND_EFFECT_SQL = (
    f"WITH g AS ({WEATHER_GAP_FILL_SQL}), o AS ({HOTEL_OCCUPANCY_CALENDAR_SQL}), "
    "d AS (SELECT g.hotel_id, date_trunc('month', wthr_date) AS m, g.avg_tmpr_c AS c, coalesce(o.stays, 0) AS s "
    "FROM g LEFT JOIN o ON o.hotel_id = g.hotel_id AND o.night = wthr_date WHERE NOT filled), "
    "v AS (SELECT hotel_id, CASE WHEN min(c) OVER w = max(c) OVER w THEN 0 ELSE c - avg(c) OVER w END AS x, "
    "CASE WHEN min(s) OVER w = max(s) OVER w THEN 0 ELSE s - avg(s) OVER w END AS y FROM d WINDOW w AS (PARTITION BY hotel_id, m)) "
    "SELECT hotel_id, count(*) AS days, sum(x * y) / nullif(sum(x * x), 0) AS stays_per_degree, "
    "sum(x * y) / nullif(sqrt(sum(x * x) * sum(y * y)), 0) AS correlation FROM v GROUP BY hotel_id")
