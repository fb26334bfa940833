"""Decided behaviours of the job: ties, seeds, JSON leniency, keys, overflow, topic safety."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import (
    H1,
    H2,
    booking,
    bookings_df,
    counts_of,
    log_df,
    message,
    profile,
    profiles_df,
    weather_df,
    weather_value,
)
from staycast.operators.audit import late_bookings
from staycast.operators.bookings import classify_stays, prepare_bookings
from staycast.operators.enrich import enrich_bookings
from staycast.operators.profile import stay_profiles
from staycast.operators.update import fold_stays
from staycast.operators.weather import latest_weather, validate_weather, decode_messages, warm_weather_keys
from staycast.plans.jobs import compact_topic


def _stays(spark, weather_log, stays, year, zero_nights="erroneous"):
    rows = [booking(h, ci, n, c) for h, ci, n, c in stays]
    prepared = prepare_bookings(bookings_df(spark, rows), year)
    return classify_stays(enrich_bookings(prepared, warm_weather_keys(weather_log)), zero_nights)


def test_missing_baseline_starts_from_zero(spark):
    stays = _stays(spark, weather_df(spark, [(H1, "2017-03-01", 5.0)]), [(H1, "2017-03-01", 1, 0)], 2017)
    got = counts_of(fold_stays(stays, profiles_df(spark, [])).collect())
    assert got == {(H1, False): ((0, 1, 0, 0, 0), "Short Stay")}


def test_zero_night_stay_rules(spark):
    w = weather_df(spark, [(H1, "2017-03-01", 5.0)])
    base = profiles_df(spark, [])
    erroneous = counts_of(fold_stays(_stays(spark, w, [(H1, "2017-03-01", 0, 0)], 2017), base).collect())
    long_ = counts_of(fold_stays(_stays(spark, w, [(H1, "2017-03-01", 0, 0)], 2017, "long"), base).collect())
    assert erroneous == {(H1, False): ((1, 0, 0, 0, 0), "Erroneous")}
    assert long_ == {(H1, False): ((0, 0, 0, 0, 1), "Long Stay")}


def test_seed_label_keeps_ties(spark):
    w = weather_df(spark, [(H1, "2017-03-01", 5.0)])
    seeds = profiles_df(spark, [profile(H1, False, (0, 0, 0, 0, 1), "Long Stay")])
    got = counts_of(fold_stays(_stays(spark, w, [(H1, "2017-03-01", 1, 0)], 2017), seeds).collect())
    assert got == {(H1, False): ((0, 1, 0, 0, 1), "Long Stay")}


def test_seed_label_trusted_when_not_largest(spark):
    w = weather_df(spark, [(H1, "2017-03-01", 5.0)])
    seeds = profiles_df(spark, [profile(H1, False, (2, 3, 13, 12, 4), "Standard Extended Stay")])
    got = counts_of(fold_stays(_stays(spark, w, [(H1, "2017-03-01", 1, 0)], 2017), seeds).collect())
    assert got == {(H1, False): ((2, 4, 13, 12, 4), "Standard Extended Stay")}


def test_baseline_only_keys_are_not_emitted(spark):
    w = weather_df(spark, [(H1, "2017-03-01", 5.0)])
    seeds = profiles_df(spark, [profile(H2, False, (1, 1, 1, 1, 1), "Short Stay")])
    got = counts_of(fold_stays(_stays(spark, w, [(H1, "2017-03-01", 2, 0)], 2017), seeds).collect())
    assert set(got) == {(H1, False)}


def test_counter_overflow_fails(spark):
    w = weather_df(spark, [(H1, "2017-03-01", 5.0)])
    seeds = profiles_df(spark, [profile(H1, False, (0, 2147483647, 0, 0, 0), "Short Stay")])
    with pytest.raises(Exception, match="32 bits"):
        fold_stays(_stays(spark, w, [(H1, "2017-03-01", 1, 0)], 2017), seeds).collect()


def test_latest_ties_and_null_keys(spark):
    ts = "2016-05-05 00:00:00"
    rows = [message("k", "low", ts, 1), message("k", "high", ts, 7), message("k", "mid", ts, 3),
            message(None, "n1", ts, 4), message(None, "n2", "2016-05-06 00:00:00", 5)]
    got = {r["key"]: r["value"] for r in latest_weather(log_df(spark, rows)).collect()}
    assert got == {"k": "high", None: "n2"}


def test_later_cold_reading_overrides_warm(spark):
    key = f"{H1}/2016-06-01"
    rows = [message(key, weather_value(H1, "2016-06-01", 20.0), "2016-06-02 00:00:00", 0),
            message(key, weather_value(H1, "2016-06-01", -1.0), "2016-06-03 00:00:00", 1)]
    stays = _stays(spark, log_df(spark, rows), [(H1, "2016-06-01", 2, 0)], 2016)
    assert stays.count() == 0


def test_join_is_plain_inner_join(spark):
    """Two warm rows for one key, joined directly, count the booking twice."""
    key = f"{H1}/2016-06-01"
    warm = spark.createDataFrame([(key, 1.0), (key, 2.0)], "key string, avg_tmpr_c double")
    prepared = prepare_bookings(bookings_df(spark, [booking(H1, "2016-06-01", 2)]), 2016)
    assert enrich_bookings(prepared, warm).count() == 2


def test_unpadded_checkin_and_null_hotel_do_not_join(spark):
    w = weather_df(spark, [(H1, "2016-08-04", 5.0)])
    rows = [booking(H1, "2016-8-4", None, check_out="2016-08-06"), booking(None, "2016-08-04", 2)]
    prepared = prepare_bookings(bookings_df(spark, rows), 2016)
    assert prepared.count() == 2
    assert enrich_bookings(prepared, warm_weather_keys(w)).count() == 0


def test_bad_dates(spark):
    w = weather_df(spark, [(H1, "2016-02-01", 5.0)])
    rows = [booking(H1, "x", None, check_out="2016-02-03"),
            booking(H1, "2016-02-01", None, check_out="2016-02-30")]
    prepared = prepare_bookings(bookings_df(spark, rows), 2016)
    stays = classify_stays(enrich_bookings(prepared, warm_weather_keys(w))).collect()
    assert [(r["durationOfStay"], r["stay_type"]) for r in stays] == [(None, "Erroneous")]


def test_temperature_parsing(spark):
    # Made-up messages covering each way a temperature can arrive.
    values = {
        "zero": '{"Id":1,"wthr_date":"2016-01-01","avg_tmpr_c":0.0}',
        "null": '{"Id":1,"wthr_date":"2016-01-01","avg_tmpr_c":null}',
        "quoted": '{"Id":1,"wthr_date":"2016-01-01","avg_tmpr_c":"2.5"}',
        "broken": '{"Id":1,"wthr_date":"2016-01-01","avg_tm',
        "warm": '{"Id":1,"wthr_date":"2016-01-01","avg_tmpr_c":0.5}',
        "nan": '{"Id":1,"wthr_date":"2016-01-01","avg_tmpr_c":NaN}',
        "lower": '{"id":1,"wthr_date":"2016-01-01","avg_tmpr_c":3.5}',
    }
    rows = [message(k, v, "2016-01-02 00:00:00", i) for i, (k, v) in enumerate(values.items())]
    warm = {r["key"]: r["Id"] for r in warm_weather_keys(log_df(spark, rows)).collect()}
    assert warm == {"warm": 1, "nan": 1, "lower": None}


def test_weather_validation_reasons(spark):
    # Made-up messages, one per validation rule.
    ok = weather_value(5, "2016-01-01", 1.5)
    rows = [
        message(None, ok, "2016-01-02 00:00:00", 0),
        message("5/2016-01-01", None, "2016-01-02 00:00:00", 1),
        message("5/2016-01-01", '{"Id":5,', "2016-01-02 00:00:00", 2),
        message("5/2016-01-01", '{"id":5,"wthr_date":"2016-01-01","avg_tmpr_c":1.0}', "2016-01-02 00:00:00", 3),
        message("5/2016-01-01", '{"Id":5,"wthr_date":"2016-02-30","avg_tmpr_c":1.0}', "2016-01-02 00:00:00", 4),
        message("5/2016-1-1", ok, "2016-01-02 00:00:00", 5),
        message("5/2016-01-01", '{"Id":5,"wthr_date":"2016-01-01"}', "2016-01-02 00:00:00", 6),
        message("5/2016-01-01", '{"Id":5,"wthr_date":"2016-01-01","avg_tmpr_c":NaN}', "2016-01-02 00:00:00", 7),
        message("5/2016-01-01", ok, "2016-01-02 00:00:00", 8),
    ]
    got = {r["offset"]: (r["reason"], r["hotel_id"], r["avg_tmpr_c"])
           for r in validate_weather(decode_messages(log_df(spark, rows))).collect()}
    assert got == {0: ("null_key", 5, 1.5), 1: ("null_value", None, None), 2: ("bad_json", None, None),
                   3: ("no_id", None, 1.0), 4: ("bad_date", 5, 1.0), 5: ("key_mismatch", 5, 1.5),
                   6: ("no_temperature", 5, None), 7: ("bad_temperature", 5, None), 8: (None, 5, 1.5)}


def test_compaction_rejects_its_own_input(spark, scratch):
    with pytest.raises(ValueError):
        compact_topic(spark, "t", "t", source_path=f"{scratch}/log", target_path=f"{scratch}/log")
    with pytest.raises(ValueError):
        compact_topic(spark, "t", "t", servers="broker:9092")


def test_counts_sum_to_rows(spark, small_dir):
    from staycast.plans.common import tables, warm_stays
    stays = warm_stays(tables(spark, small_dir), 2016)
    prof = stay_profiles(stays)
    total = prof.select(sum(F.col(c) for c in ["erroneous_data_cnt", "short_stay_cnt", "standard_stay_cnt",
                                               "standard_extended_stay_cnt", "long_stay_cnt"]).alias("t"))
    assert total.agg(F.sum("t")).first()[0] == stays.count()


def test_late_bookings_with_sparse_ids_in_many_blocks(spark):
    """Ids far apart give as many blocks as their number asks for, and the same late rows."""
    times = ["2016-03-10 10:00:00", "2016-03-08 09:00:00", "2016-03-12 10:00:00", "2016-03-11 11:00:00",
             "2016-03-01 10:00:00"]
    rows = [booking(H1, "2016-05-01", 1, booking_id=(i + 1) * 10**15, date_time=t) for i, t in enumerate(times)]
    for block_rows in (1, 2, 100):
        late = late_bookings(bookings_df(spark, rows), block_rows=block_rows).collect()
        assert sorted((r["id"] // 10**15, r["lateness_hours"]) for r in late) == [(2, 49.0), (5, 264.0)]
