"""Hotel reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import hotels as H
from staycast.operators import weather as W
from staycast.plans import sql_fragments as Q
from staycast.plans.common import tables
from staycast.plans.jobs import BOOKINGS_LANDING_SQL
from staycast.plans.weather import WEATHER_GAP_FILL_SQL, weather_gap_fill
from staycast.schemas import COUNTERS, PROFILE_SCHEMA


def hotel_booking_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per hotel by user distance and package flag, beside the stay types they ask for."""
    return H.booking_funnel(tables(spark, data_dir).booking_records())


def hotel_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, address and place of every hotel in the weather topic, to read and map profiles by."""
    return W.hotel_directory(W.decode_messages(tables(spark, data_dir).weather_log()))


def hotel_occupancy_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night-by-night occupancy of every hotel beside the day's temperature."""
    return H.occupancy_calendar(tables(spark, data_dir).booking_records(), weather_gap_fill(spark, data_dir))


def profile_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and label changes between two saved snapshots of the stay profiles."""
    t = tables(spark, data_dir)
    return H.snapshot_diff(t.baselines(), spark.read.schema(PROFILE_SCHEMA).parquet(t.path("later_baselines")))


# Reference SQL (DuckDB) of the reports above, over the input tables.
HOTEL_BOOKING_FUNNEL_SQL = (
    Q.with_ctes(Q.BOOKINGS,
                "s AS (SELECT DISTINCT ON (id) hotel_id, is_package, orig_destination_distance AS km, "
                f"{Q.stay_type_sql('(co_date - ci_date)')} AS stay_type FROM bk WHERE hotel_id IS NOT NULL)")
    + "SELECT hotel_id, CASE WHEN km IS NULL OR isnan(km) OR km < 0 THEN 'unknown' WHEN km < 100 THEN 'near' "
      "WHEN km < 1000 THEN 'middle' ELSE 'far' END AS distance_band, is_package, count(*) AS searches, "
      f"{Q.COUNTS_SELECT} FROM s GROUP BY ALL")

HOTEL_DIRECTORY_SQL = (
    Q.with_ctes(Q.MSGS,
                "j AS (SELECT ts, part, off, CASE WHEN json_valid(jv) AND json_type(jv) = 'OBJECT' THEN jv END AS j FROM msgs)")
    + "SELECT CAST(json_extract_string(j, '$.Id') AS BIGINT) AS hotel_id, "
    + ", ".join(f"CASE WHEN json_type(j, '$.{c}') = 'VARCHAR' THEN json_extract_string(j, '$.{c}') END AS {c}"
                for c in ("name", "address", "city", "country", "geoHash")) + ", "
    + ", ".join(f"CASE WHEN json_type(j, '$.{c}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
                f"THEN CAST(json_extract_string(j, '$.{c}') AS DOUBLE) END AS {c}" for c in ("latitude", "longitude"))
    + ", ts AS updated_at FROM j WHERE json_type(j, '$.Id') IN ('BIGINT', 'UBIGINT') "
      "QUALIFY row_number() OVER (PARTITION BY json_extract_string(j, '$.Id') ORDER BY ts DESC, off DESC, part DESC) = 1")

HOTEL_OCCUPANCY_CALENDAR_SQL = (
    f"WITH clean AS ({BOOKINGS_LANDING_SQL}), gaps AS ({WEATHER_GAP_FILL_SQL}), "
    "n AS (SELECT *, CAST(unnest(generate_series(ci_date, co_date - 1, INTERVAL 1 DAY)) AS DATE) AS night FROM clean) "
    "SELECT n.hotel_id, night, count(*) AS stays, count(*) FILTER (WHERE night = ci_date) AS arrivals, "
    "CAST(sum(coalesce(srch_rm_cnt, 0)) AS BIGINT) AS rooms, "
    "CAST(sum(coalesce(srch_adults_cnt, 0) + coalesce(srch_children_cnt, 0)) AS BIGINT) AS guests, "
    "any_value(g.avg_tmpr_c) AS avg_tmpr_c "
    "FROM n LEFT JOIN gaps g ON g.hotel_id = n.hotel_id AND g.wthr_date = n.night GROUP BY n.hotel_id, night")

PROFILE_SNAPSHOT_DIFF_SQL = (
    "SELECT coalesce(a.hotel_id, b.hotel_id) AS hotel_id, coalesce(a.withChildren, b.withChildren) AS withChildren, "
    "CASE WHEN a.side IS NULL THEN 'added' WHEN b.side IS NULL THEN 'removed' ELSE 'changed' END AS change, "
    + ", ".join(f"CAST(coalesce(b.{c}, 0) AS BIGINT) - coalesce(a.{c}, 0) AS {c.replace('_cnt', '_diff')}" for c in COUNTERS)
    + ", a.most_popular_stay_type AS old_label, b.most_popular_stay_type AS new_label "
      "FROM (SELECT *, 1 AS side FROM stay_baselines) a FULL JOIN (SELECT *, 1 AS side FROM later_baselines) b "
      "ON a.hotel_id = b.hotel_id AND a.withChildren = b.withChildren "
      "WHERE a.side IS NULL OR b.side IS NULL OR a.most_popular_stay_type IS DISTINCT FROM b.most_popular_stay_type OR "
    + " OR ".join(f"a.{c} <> b.{c}" for c in COUNTERS))
