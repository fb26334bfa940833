"""A hot key holding most of the rows, with broadcasting off: results stay
exact, and the profile reduces bookings per join key before the join."""

from __future__ import annotations

from collections import Counter

import pytest

from builders import H1, H2, booking, bookings_df, weather_df
import re

from staycast.operators.bookings import classify_stays, prepare_bookings
from staycast.operators.profile import label_profiles, warm_stay_counts
from staycast.operators.weather import warm_weather_keys

HOT, COLD = 40_000, 4_000

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def skew_session(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_key_profile_is_exact_and_reduced_before_the_join(skew_session):
    spark = skew_session
    hot = [booking(H1, "2016-06-01", 1 + i % 20, i % 3) for i in range(HOT)]
    cold = [booking(H2 + i % 40, f"2016-06-{1 + i % 28:02d}", 3, 0) for i in range(COLD)]
    readings = [(H1, "2016-06-01", 20.0)] + [(H2 + h, f"2016-06-{d:02d}", 15.0) for h in range(40) for d in range(1, 29)]
    classified = classify_stays(prepare_bookings(bookings_df(spark, hot + cold).repartition(8), 2016))
    prof = label_profiles(warm_stay_counts(classified, warm_weather_keys(weather_df(spark, readings))))
    rows = prof.collect()
    plan = prof._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    assert re.search(r"HashAggregate\(keys=\[key#\d+, hotel_id#\d+L, withChildren#\d+, stay_type#\d+\], "
                     r"functions=\[partial_count", plan)

    def bucket(n):
        return 1 if n == 1 else 2 if n <= 7 else 3 if n <= 14 else 4
    want = Counter()
    for i in range(HOT):
        want[(H1, i % 3 > 0, bucket(1 + i % 20))] += 1
    got = Counter()
    for r in rows:
        if r["hotel_id"] == H1:
            counts = [r["erroneous_data_cnt"], r["short_stay_cnt"], r["standard_stay_cnt"],
                      r["standard_extended_stay_cnt"], r["long_stay_cnt"]]
            for b, c in enumerate(counts):
                if c:
                    got[(H1, r["withChildren"], b)] = c
    assert got == want
    assert sum(r["standard_stay_cnt"] for r in rows if r["hotel_id"] != H1) == COLD


def test_hot_key_is_joined_by_several_tasks(skew_session):
    from pyspark.sql import functions as F

    from staycast.operators.enrich import enrich_bookings

    spark = skew_session
    hot = [booking(H1, "2016-06-01", 1 + i % 20, i % 3) for i in range(5000)]
    cold = [booking(H2 + i % 40, f"2016-06-{1 + i % 28:02d}", 3, 0) for i in range(600)]
    cold += [booking(H2, "2016-07-01", 2, 0)]
    readings = [(H1, "2016-06-01", 20.0)] + [(H2 + h, f"2016-06-{d:02d}", 15.0) for h in range(40) for d in range(1, 29)]
    prepared = prepare_bookings(bookings_df(spark, hot + cold), 2016)
    warm = warm_weather_keys(weather_df(spark, readings))
    plain = prepared.join(warm.select("key", "avg_tmpr_c"), "key").select(*prepared.columns, "avg_tmpr_c")
    joined = enrich_bookings(prepared, warm)
    assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, plain.collect()))
    tasks = joined.where(F.col("hotel_id") == H1).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > 2
