"""Booking-feed jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import approx as A
from staycast.operators import bookings as B
from staycast.operators import mix as M
from staycast.operators.audit import late_bookings as _late
from staycast.operators.enrich import weather_join_coverage as _coverage
from staycast.operators.weather import latest_readings
from staycast.plans import sql_fragments as Q
from staycast.plans.common import classified_bookings, tables, warm_keys_of
from staycast.session import scratch_dir


def land_booking_status(records: DataFrame, root: str) -> None:
    """Validate raw booking rows and land them in one pass: valid rows in
    ``<root>/status=valid``, invalid rows with their reason in ``<root>/status=quarantined``."""
    B.booking_status(records).write.partitionBy("status").mode("errorifexists").parquet(root)


def booking_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw booking row, landed as valid or quarantined, with the first rule it breaks."""
    root = scratch_dir(spark, "booking-validation")
    land_booking_status(tables(spark, data_dir).booking_records(), root)
    return spark.read.parquet(root).select("id", "reason", "ci_date", "co_date", "nights")


def dedupe_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per booking id; re-delivered copies removed."""
    return B.dedupe_bookings(tables(spark, data_dir).booking_records())


def booking_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking ids delivered more than once, with the number of copies."""
    return B.booking_replays(tables(spark, data_dir).booking_records())


def children_share_per_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel and check-in year: bookings, bookings with children, share."""
    return B.children_share(tables(spark, data_dir).booking_records())


def booking_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel and check-in year: mean and longest lead time in days."""
    return B.booking_lead_time(tables(spark, data_dir).booking_records())


def late_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings whose booking time is over a day before that of a smaller id."""
    return _late(tables(spark, data_dir).booking_records())


def weather_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel and check-in year: bookings with any, a warm, or no latest weather reading."""
    t = tables(spark, data_dir)
    return _coverage(t.bookings(), latest_readings(t.weather_log(), ("avg_tmpr_c",)))


def approx_distinct_users_per_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel and check-in year: bookings and estimated distinct users."""
    return A.approx_distinct_users(tables(spark, data_dir).booking_records())


def approx_stay_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile stay length per hotel, 2016 warm stays (exact, from a 30-bin histogram)."""
    t = tables(spark, data_dir)
    return A.stay_length_quantiles(classified_bookings(t, 2016), warm_keys_of(t))


def approx_top_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotels holding at least 1% of all bookings, with their counts and shares."""
    return A.heavy_hotels(tables(spark, data_dir).booking_records())


def sample_bookings(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A repeatable 1% sample of booking rows, decided by row content and seed."""
    return A.sample_rows(tables(spark, data_dir).booking_records(), 0.01, seed)


def stay_mix_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Hotels clustered by the shares of the five stay types among their bookings."""
    return M.stay_mix_clusters(tables(spark, data_dir).booking_records(), k=k)


def stay_type_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-year bookings per hotel and stay type from a linear trend over 2016-2017."""
    return M.demand_forecast(tables(spark, data_dir).booking_records())


# Reference SQL (DuckDB) of the jobs above, over the input tables.
DEDUPE_BOOKINGS_SQL = "SELECT DISTINCT ON (id) * FROM hotel_bookings"

BOOKING_REPLAYS_SQL = (
    "SELECT id, count(*) AS copies, any_value(hotel_id) AS hotel_id FROM hotel_bookings "
    "GROUP BY id HAVING count(*) > 1")

CHILDREN_SHARE_PER_HOTEL_SQL = (
    Q.with_ctes(Q.BOOKINGS)
    + 'SELECT hotel_id, year(ci_date) AS "year", count(*) AS bookings, '
      "count(*) FILTER (WHERE srch_children_cnt > 0) AS with_children, "
      "count(*) FILTER (WHERE srch_children_cnt > 0) / count(*) AS share "
      "FROM bk WHERE hotel_id IS NOT NULL AND ci_date IS NOT NULL GROUP BY ALL")

BOOKING_QUARANTINE_SQL = (
    Q.with_ctes(Q.BOOKINGS,
                f"t AS (SELECT *, CAST(co_date - ci_date AS INTEGER) AS nights, "
                f"{Q.booking_time_sql('date_time')} AS bt FROM bk)")
    + "SELECT id, CASE WHEN hotel_id IS NULL THEN 'no_hotel' WHEN ci_date IS NULL THEN 'bad_checkin' "
      "WHEN co_date IS NULL THEN 'bad_checkout' WHEN nights <= 0 THEN 'checkout_not_after_checkin' "
      "WHEN nights > 30 THEN 'stay_over_30' WHEN srch_children_cnt IS NULL OR srch_children_cnt < 0 THEN 'bad_children' "
      "WHEN bt IS NULL THEN 'bad_booking_time' END AS reason, ci_date, co_date, nights FROM t")

BOOKING_LEAD_TIME_SQL = (
    Q.with_ctes(Q.BOOKINGS,
                f"t AS (SELECT DISTINCT ON (id) id, hotel_id, ci_date, {Q.booking_time_sql('date_time')} AS bt "
                "FROM bk WHERE hotel_id IS NOT NULL AND ci_date IS NOT NULL "
                f"AND {Q.booking_time_sql('date_time')} IS NOT NULL)",
                "l AS (SELECT *, CAST(ci_date - CAST(bt AS DATE) AS INTEGER) AS lead FROM t)")
    + 'SELECT hotel_id, year(ci_date) AS "year", count(*) AS bookings, avg(lead) AS avg_lead_days, '
      "CAST(max(lead) AS INTEGER) AS max_lead_days, count(*) FILTER (WHERE lead < 0) AS negative_leads "
      "FROM l GROUP BY ALL")

LATE_BOOKINGS_SQL = (
    Q.with_ctes(f"t AS (SELECT DISTINCT ON (id) id, {Q.booking_time_sql('date_time')} AS bt FROM hotel_bookings "
                f"WHERE {Q.booking_time_sql('date_time')} IS NOT NULL)",
                "h AS (SELECT id, bt, max(bt) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw FROM t)")
    + "SELECT id, bt AS date_time, hw AS high_water, "
      "(epoch_us(hw) - epoch_us(bt)) / 3600000000.0 AS lateness_hours "
      "FROM h WHERE hw IS NOT NULL AND epoch_us(hw) - epoch_us(bt) > 24 * 3600000000")

WEATHER_JOIN_COVERAGE_SQL = (
    Q.with_ctes(*Q.BASE[:-1])
    + 'SELECT p.hotel_id, p.ci_year AS "year", count(*) AS bookings, '
      "count(l.key) AS matched, count(w.key) AS warm, count(*) - count(l.key) AS unmatched "
      "FROM prep p LEFT JOIN latest l ON p.key = l.key LEFT JOIN warm w ON p.key = w.key "
      "WHERE p.hotel_id IS NOT NULL GROUP BY ALL")
