"""Folding 2017 warm stays into the saved baselines, as batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import update as U
from staycast.plans import sql_fragments as Q
from staycast.plans.common import classified_bookings, tables, warm_keys_of, warm_stays


def baseline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 2017 warm-day stay with its hotel's saved baseline profile."""
    t = tables(spark, data_dir)
    return U.baseline_lookup(warm_stays(t, 2017), t.baselines())


def profile_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved baselines plus 2017 warm stays; ties keep the seed label, then go by rank."""
    t = tables(spark, data_dir)
    return U.fold_deltas(U.warm_stay_deltas(classified_bookings(t, 2017), warm_keys_of(t)), t.baselines(), "rank")


def profile_update_zero_as_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``profile_update`` with 0-night stays counted as Long Stay."""
    t = tables(spark, data_dir)
    classified = classified_bookings(t, 2017, zero_nights="long")
    return U.fold_deltas(U.warm_stay_deltas(classified, warm_keys_of(t)), t.baselines(), "rank")


def profile_update_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``profile_update``; ties go to the type that reached the top first in id order."""
    t = tables(spark, data_dir)
    deltas = U.warm_stay_deltas(classified_bookings(t, 2017, keep=("id",)), warm_keys_of(t), order_col="id")
    return U.fold_deltas(deltas, t.baselines(), "arrival")


def profile_leader_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles whose most popular stay type changed with the 2017 fold."""
    t = tables(spark, data_dir)
    seeds = t.baselines()
    deltas = U.warm_stay_deltas(classified_bookings(t, 2017), warm_keys_of(t))
    return U.leader_changes(U.fold_deltas(deltas, seeds, "rank"), seeds)


def leader_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a profile's label while replaying 2017 warm stays in id order."""
    t = tables(spark, data_dir)
    return U.leader_change_events(warm_stays(t, 2017, keep=("id",)), t.baselines(), order_col="id")


# Reference SQL (DuckDB) of the jobs above, over the input tables.
BASELINE_LOOKUP_SQL = (
    Q.with_ctes(*Q.BASE)
    + "SELECT s.hotel_id, s.withChildren, s.durationOfStay, b.erroneous_data_cnt, b.short_stay_cnt, "
      "b.standard_stay_cnt, b.standard_extended_stay_cnt, b.long_stay_cnt, b.most_popular_stay_type "
      "FROM stays s LEFT JOIN stay_baselines b ON b.hotel_id = s.hotel_id AND b.withChildren = s.withChildren "
      "WHERE s.ci_year = 2017")

PROFILE_UPDATE_SQL = Q.fold_sql()
PROFILE_UPDATE_ZERO_AS_LONG_SQL = Q.fold_sql(zero_as_long=True)
PROFILE_UPDATE_ARRIVAL_ORDER_SQL = Q.fold_sql(arrival=True)

PROFILE_LEADER_CHANGES_SQL = (
    "WITH u AS (" + Q.fold_sql() + ") "
    "SELECT u.hotel_id, u.withChildren, coalesce(b.most_popular_stay_type, 'Erroneous') AS old_label, "
    "u.most_popular_stay_type AS new_label, "
    "CAST(u.erroneous_data_cnt AS BIGINT) + u.short_stay_cnt + u.standard_stay_cnt "
    "+ u.standard_extended_stay_cnt + u.long_stay_cnt AS total "
    "FROM u LEFT JOIN stay_baselines b ON b.hotel_id = u.hotel_id AND b.withChildren = u.withChildren "
    "WHERE coalesce(b.most_popular_stay_type, 'Erroneous') <> u.most_popular_stay_type")
