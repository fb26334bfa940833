"""Profiles that end when idle: timers, late bookings, any file order, restarts."""

from __future__ import annotations

import itertools
import time

import pytest
from pyspark.sql import functions as F

from builders import H1, H2, booking, bookings_df, log_df, message, profile, profiles_df, weather_df, weather_value
from compare import diff, rows_of_spark, same_rows
from staycast.plans import streams as S
from staycast.plans.common import tables, warm_stays
from staycast.streaming.expiry import KEY_GROUPS, merged_sessions
from staycast.streaming.profiles import expiring_session_stays


@pytest.fixture()
def folder(spark, scratch):
    """Two hotels with one warm day; the first has a baseline of five short stays."""
    days = [message(f"{h}/2017-07-01", weather_value(h, "2017-07-01", 9.0), "2017-07-02T00:00:00", i) for i, h in enumerate((H1, H2))]
    log_df(spark, days).write.parquet(f"{scratch}/data/weather_messages.parquet")
    profiles_df(spark, [profile(H1, False, (0, 5, 0, 0, 0), "Short Stay")]).write.parquet(f"{scratch}/data/stay_baselines.parquet")
    return f"{scratch}/data"


def arrive(spark, folder, *made: tuple[int, str]) -> None:
    """One file of one-night bookings: hotel and day of booking."""
    rows = [booking(h, "2017-07-01", 1, booking_id=i, date_time=f"{day} 10:00:00") for i, (h, day) in enumerate(made)]
    bookings_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/hotel_bookings.parquet")
    time.sleep(0.02)  # files are read in order of their times


def sessions(frame, hotel=H1):
    return sorted((str(r["session_start"])[:10], r["short_stay_cnt"], r["expired"]) for r in frame.where(F.col("hotel_id") == hotel).collect())


def test_an_idle_key_expires_once_and_restarts_from_the_baseline(spark, folder):
    for made in ((H1, "2017-01-05"), (H1, "2017-03-01"), (H2, "2017-06-01")):
        arrive(spark, folder, made)
    got = S.stream_profile_expiry(spark, folder, files_at_once=1)
    assert sessions(got) == [("2017-01-05", 6, True), ("2017-03-01", 6, True)]
    assert sessions(got, H2) == [("2017-06-01", 1, False)]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[1::2])
def test_files_in_any_order_count_every_booking_once(spark, folder, order):
    """A booking that joins two sessions, and one just before another, arrive first, between or last."""
    files = [((H1, "2017-01-05"), (H1, "2017-01-25")), ((H1, "2017-01-03"), (H1, "2017-01-15")), ((H2, "2017-03-01"), (H1, "2017-02-20"))]
    for i in order:
        arrive(spark, folder, *files[i])
    got = S.stream_profile_expiry(spark, folder, files_at_once=1)
    assert sessions(got) == [("2017-01-03", 9, False), ("2017-02-20", 6, False)]


def test_a_booking_later_than_the_watermark_is_counted_once(spark, folder):
    """The first session has expired when another booking of its time arrives; a restart lies between."""
    arrive(spark, folder, (H1, "2017-01-05"))
    arrive(spark, folder, (H2, "2017-09-01"))
    root = f"{folder}/job"
    assert sessions(S.stream_profile_expiry(spark, folder, root=root, files_at_once=1)) == [("2017-01-05", 6, True)]
    arrive(spark, folder, (H1, "2017-01-03"))
    got = S.stream_profile_expiry(spark, folder, root=root, files_at_once=1)
    assert sessions(got) == [("2017-01-03", 6, True), ("2017-01-05", 6, True)]
    again = S.stream_profile_expiry(spark, folder, root=root, files_at_once=1)
    assert sessions(again) == sessions(got)


def test_sessions_equal_the_batch_sessions(spark, small_dir):
    t = tables(spark, small_dir)
    stays = expiring_session_stays(t.booking_records(), warm_stays(t, 2017).select("key", "avg_tmpr_c").distinct(), 2017)
    want = (stays.groupBy("hotel_id", "withChildren", F.session_window("booking_time", "14 days").alias("s"))
            .count().select("hotel_id", "withChildren", "s.start", "s.end"))
    got = S.stream_profile_expiry(spark, small_dir).select("hotel_id", "withChildren", F.col("session_start").alias("start"),
                                                           F.col("session_end").alias("end"))
    assert got.count() > 20 and same_rows(rows_of_spark(got), rows_of_spark(want)), diff(rows_of_spark(got), rows_of_spark(want))


def test_keys_that_no_micro_batch_touches_expire(spark, folder):
    """Booking times play no part, and the state outlives a stop."""
    root = f"{folder}/job"
    arrive(spark, folder, (H1, "2017-05-01"), (H2, "2017-05-01"))
    first = S.stream_idle_profiles(spark, folder, timeout="1 second", root=root)
    assert [r["expired"] for r in first.collect()] == [False, False]
    time.sleep(1.1)
    arrive(spark, folder, (H1, "2016-01-01"))
    second = S.stream_idle_profiles(spark, folder, timeout="1 second", root=root)
    assert {(n, e) for _, n, e in sessions(second)} == {(6, True), (6, False)}
    assert [(n, e) for _, n, e in sessions(second, H2)] == [(1, True)]


def test_many_keys_share_few_states_and_expire_apart(spark, scratch):
    """Every hotel has a booking in January, every second one in March; a single one in September ends them all."""
    hotels, folder, root = range(H1, H1 + 400), f"{scratch}/data", f"{scratch}/job"
    weather_df(spark, [(h, "2017-07-01", 9.0) for h in hotels]).write.parquet(f"{folder}/weather_messages.parquet")
    profiles_df(spark, []).write.parquet(f"{folder}/stay_baselines.parquet")
    arrive(spark, folder, *[(h, "2017-01-05") for h in hotels])
    S.stream_profile_expiry(spark, folder, root=root)
    states = spark.read.format("statestore").option("stateVarName", "sessions").load(f"{root}/checkpoint")
    assert 0 < states.count() <= KEY_GROUPS < len(hotels)
    arrive(spark, folder, *[(h, "2017-03-01") for h in hotels[::2]])
    arrive(spark, folder, (H1, "2017-09-01"))
    got = S.stream_profile_expiry(spark, folder, root=root, files_at_once=1)
    want = [(h, "2017-01-05", 1, True) for h in hotels] + [(h, "2017-03-01", 1, True) for h in hotels[::2]] + [(H1, "2017-09-01", 1, False)]
    assert sorted((r["hotel_id"], str(r["session_start"])[:10], r["short_stay_cnt"], r["expired"]) for r in got.collect()) == sorted(want)


def test_parts_less_than_the_timeout_apart_are_one_session():
    assert merged_sessions([(30, 31, 1), (0, 5, 2), (14, 20, 4), (3, 4, 8)], 10) == [(0, 20, 14), (30, 31, 1)]
