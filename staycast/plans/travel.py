"""Reports on what users knew, planned and searched, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import travel as T
from staycast.plans import sql_fragments as Q
from staycast.plans.common import tables
from staycast.plans.jobs import BOOKINGS_LANDING_SQL


def booking_time_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booking with its hotel's newest weather as known when it was made, to study demand without looking ahead."""
    t = tables(spark, data_dir)
    return T.weather_when_booked(t.booking_records(), t.weather_log())


def user_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping and adjoining stays of each user joined into trips, with the hotels weighed up for each."""
    return T.user_trips(tables(spark, data_dir).booking_records())


def usual_search_paths(spark: SparkSession, data_dir: str, min_users: int = 5) -> DataFrame:
    """Paths of two or three hotels that many users follow one after another in their searches."""
    return T.usual_paths(tables(spark, data_dir).booking_records(), min_users)


# Reference SQL (DuckDB) of the reports above, over the input tables.
_SEARCHES = (f"searches AS (SELECT DISTINCT ON (id) id, user_id, hotel_id, {Q.booking_time_sql('date_time')} AS bt "
             f"FROM hotel_bookings WHERE hotel_id IS NOT NULL AND {Q.booking_time_sql('date_time')} IS NOT NULL)")

BOOKING_TIME_WEATHER_SQL = (
    Q.with_ctes(Q.MSGS, Q.PARSED, _SEARCHES,
                f"r AS (SELECT Id AS hotel_id, {Q.strict_date_sql('wthr_date')} AS d, ts, off, part, avg_tmpr_c AS c FROM parsed "
                "WHERE isfinite(avg_tmpr_c))")
    + "SELECT s.id, s.hotel_id, bt AS booking_time, max(d) AS weather_date, "
      "first(c ORDER BY d DESC, ts DESC, off DESC, part DESC) AS avg_tmpr_c FROM searches s "
      "LEFT JOIN r ON r.hotel_id = s.hotel_id AND r.d IS NOT NULL AND r.ts <= s.bt GROUP BY s.id, s.hotel_id, bt")

USER_TRIPS_SQL = (
    f"WITH stays AS (SELECT * FROM ({BOOKINGS_LANDING_SQL}) WHERE user_id IS NOT NULL), "
    "n AS (SELECT user_id, CAST(unnest(generate_series(ci_date, co_date - 1, INTERVAL 1 DAY)) AS DATE) AS night FROM stays), "
    "c AS (SELECT user_id, night, count(*) AS stays FROM n GROUP BY ALL), "
    "i AS (SELECT *, night - CAST(row_number() OVER (PARTITION BY user_id ORDER BY night) AS INTEGER) AS run FROM c), "
    "t AS (SELECT user_id, min(night) AS first_night, max(night) + 1 AS end_date, max(stays) AS most_per_night FROM i GROUP BY user_id, run) "
    "SELECT t.user_id, first_night, end_date, CAST(end_date - first_night AS INTEGER) AS nights, count(*) AS searches, "
    "count(DISTINCT hotel_id) AS hotels, any_value(most_per_night) AS most_per_night FROM t JOIN stays s "
    "ON s.user_id = t.user_id AND s.ci_date >= first_night AND s.ci_date < end_date GROUP BY t.user_id, first_night, end_date")

USUAL_SEARCH_PATHS_SQL = (
    Q.with_ctes(_SEARCHES,
                "o AS (SELECT *, lag(hotel_id) OVER (PARTITION BY user_id ORDER BY bt, id) AS before FROM searches WHERE user_id IS NOT NULL)",
                "steps AS (SELECT user_id, hotel_id AS c, lag(hotel_id) OVER w AS b, lag(hotel_id, 2) OVER w AS a FROM o "
                "WHERE before IS DISTINCT FROM hotel_id WINDOW w AS (PARTITION BY user_id ORDER BY bt, id))",
                "p AS (SELECT user_id, [b, c] AS path FROM steps WHERE b IS NOT NULL "
                "UNION SELECT user_id, [a, b, c] FROM steps WHERE a IS NOT NULL)")
    + "SELECT path, count(*) AS users FROM p GROUP BY path HAVING count(*) >= 5")
