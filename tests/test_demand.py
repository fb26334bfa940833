"""Reach from saved daily summaries, and hotel suggestions, against exact results on small rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from staycast.operators import demand as D
from staycast.operators.suggestions import suggest_hotels
from staycast.plans.common import tables


def test_reach_is_near_exact_and_takes_in_late_bookings(spark, data_root, scratch):
    """Half of the bookings arrive later, some of them twice; the saved summaries alone give any range."""
    records = tables(spark, f"{data_root}/sf0.01").booking_records()
    saved = f"{scratch}/reach"
    for part in (records.where("id % 2 = 0"), records.where("id % 2 = 1 or id % 10 = 0")):
        D.save_daily_reach(part, saved)
    summaries = spark.read.schema(D.REACH_SCHEMA).parquet(saved)
    day = F.to_date(F.substring("date_time", 1, 10))
    for first, last in (("2016-01-01", "2016-12-31"), ("2016-03-15", "2016-05-02")):
        exact = (records.where("hotel_id is not null and user_id is not null and date_time is not null").where(day.between(first, last))
                 .groupBy("hotel_id").agg(F.count_distinct(day).alias("days"), F.count_distinct("user_id").alias("users")))
        want = {r["hotel_id"]: r for r in exact.collect()}
        got = {r["hotel_id"]: r for r in D.reach_between(summaries, first, last).collect()}
        assert got.keys() == want.keys() and want
        assert all(got[h]["active_days"] == want[h]["days"] for h in want)
        errors = [abs(got[h]["users_est"] / want[h]["users"] - 1) for h in want]
        assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("groups", [2, 5])
def test_suggestions_stay_in_the_users_group(spark, groups):
    """Made-up users who each search some hotels of one group; one more user has searched all but three hotels."""
    pick = random.Random(groups)
    rows = [(1000 * g + u, 100 * g + h) for g in range(groups) for u in range(100) for h in pick.sample(range(30), pick.randint(5, 15))]
    hotels = sorted({h for _, h in rows})
    rows += rows[:500] + [(-1, h) for h in hotels[3:]] + [(None, 1), (1, None)]
    got = suggest_hotels(spark.createDataFrame(rows, "user_id bigint, hotel_id bigint")).orderBy("user_id", "rank").collect()
    known, own = set(rows), {}
    for r in got:
        own.setdefault(r["user_id"], []).append(r)
    assert {r["hotel_id"] for r in own.pop(-1)} == set(hotels[:3])
    assert len(own) == 100 * groups
    for user, suggested in own.items():
        assert [r["rank"] for r in suggested] == list(range(1, 11))
        assert len({r["hotel_id"] for r in suggested}) == 10 and not {(user, r["hotel_id"]) for r in suggested} & known
        assert sorted((r["score"] for r in suggested), reverse=True) == [r["score"] for r in suggested]
    hits = [r["hotel_id"] // 100 == user // 1000 for user, suggested in own.items() for r in suggested]
    assert sum(hits) >= 0.85 * len(hits)


def test_no_searches_give_no_suggestions(spark):
    assert suggest_hotels(spark.createDataFrame([(None, 1)], "user_id bigint, hotel_id bigint")).collect() == []
