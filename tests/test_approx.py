"""Approximate, sampled and fitted jobs checked against exact computations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.functions.dates import lenient_date
from staycast.plans import bookings as B
from staycast.plans.common import tables, warm_stays


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_users_within_bounds(spark, mid_dir):
    got = B.approx_distinct_users_per_hotel(spark, mid_dir)
    recs = tables(spark, mid_dir).booking_records()
    ci = lenient_date("srch_ci")
    exact = (recs.where(F.col("hotel_id").isNotNull() & F.col("user_id").isNotNull() & ci.isNotNull())
             .groupBy("hotel_id", F.year(ci).alias("year"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users")))
    rows = got.join(exact, ["hotel_id", "year"], "full_outer").collect()
    errors = [abs(r["users_est"] - r["users"]) / r["users"] for r in rows]
    assert all(r["bookings"] == r["n"] for r in rows)
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_stay_quantiles_within_rank_error(spark, mid_dir):
    got = {r["hotel_id"]: r for r in B.approx_stay_length_quantiles(spark, mid_dir).collect()}
    stays = warm_stays(tables(spark, mid_dir), 2016).where(F.col("durationOfStay").between(1, 30))
    lengths = defaultdict(list)
    for r in stays.select("hotel_id", "durationOfStay").collect():
        lengths[r["hotel_id"]].append(r["durationOfStay"])
    assert set(got) == set(lengths)
    for hotel, values in lengths.items():
        n = len(values)
        assert got[hotel]["stays"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[hotel][col]
            at_or_below = sum(x <= v for x in values)
            below = sum(x < v for x in values)
            assert v in values
            assert below - 0.01 * n <= q * n <= at_or_below + 0.01 * n
            rank = -(-int(round(q * 1_000_000)) * n // 1_000_000)
            assert v == sorted(values)[rank - 1]


def test_top_hotels_bounds(spark, mid_dir):
    got = {r["hotel_id"]: r for r in B.approx_top_hotels(spark, mid_dir).collect()}
    recs = tables(spark, mid_dir).booking_records().where(F.col("hotel_id").isNotNull())
    exact = {r["hotel_id"]: r["n"] for r in recs.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    for hotel, n in exact.items():
        if n >= 0.01 * total:
            assert hotel in got
        if n < 0.005 * total:
            assert hotel not in got
    for hotel, r in got.items():
        assert abs(r["bookings_est"] - exact[hotel]) <= 0.001 * total
        assert math.isclose(r["share_est"], r["bookings_est"] / total)


def test_sample_is_repeatable_and_sized(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    recs = tables(spark, data_dir).booking_records()
    sample = B.sample_bookings(spark, data_dir)
    rows = Counter(map(tuple, sample.collect()))
    again = Counter(map(tuple, B.sample_bookings(spark, data_dir).collect()))
    assert rows == again
    n_all = recs.count()
    n = sum(rows.values())
    assert abs(n - 0.01 * n_all) <= 4 * math.sqrt(0.0099 * n_all)
    copies = Counter(map(tuple, recs.collect()))
    assert all(copies[r] == c for r, c in rows.items())
    per_hotel = Counter(r[-1] for r in rows.elements())
    for hotel, size in Counter(r[-1] for r in copies.elements()).items():
        if size >= 10_000:
            assert abs(per_hotel[hotel] - 0.01 * size) <= 4 * math.sqrt(0.0099 * size)
    other = Counter(map(tuple, B.sample_bookings(spark, data_dir, seed=7).collect()))
    assert other != rows


def test_forecast_equals_least_squares(spark, mid_dir):
    got = B.stay_type_demand_forecast(spark, mid_dir).collect()
    assert got
    assert {r["forecast_year"] for r in got} == {2018}
    for r in got:
        ys = [r["bookings_2016"], r["bookings_2017"]]
        slope, intercept = np.polyfit([2016, 2017], ys, 1)
        assert math.isclose(r["trend_per_year"], slope, abs_tol=1e-6)
        assert math.isclose(r["forecast_bookings"], max(0.0, intercept + slope * 2018), abs_tol=1e-6)


def test_clusters_are_stable_and_shares_sum_to_one(spark, mid_dir):
    a = {r["hotel_id"]: r for r in B.stay_mix_clusters(spark, mid_dir).collect()}
    b = {r["hotel_id"]: r["cluster"] for r in B.stay_mix_clusters(spark, mid_dir).collect()}
    assert {h: r["cluster"] for h, r in a.items()} == b
    assert len(set(b.values())) <= 4
    for r in a.values():
        shares = [r[c] for c in r.asDict() if c.startswith("share_")]
        assert math.isclose(sum(shares), 1.0)
        assert r["distance"] >= 0
