"""Worked examples of the job's steps: preparation, yearly profile, update, latest per key."""

from __future__ import annotations

from builders import H1, H2, booking, bookings_df, counts_of, log_df, message, profile, profiles_df, weather_df
from staycast.operators.bookings import classify_stays, prepare_bookings
from staycast.operators.enrich import enrich_bookings
from staycast.operators.profile import stay_profiles
from staycast.operators.update import fold_stays
from staycast.operators.weather import latest_per_key, latest_weather, warm_weather_keys


def test_preparation_keeps_the_year_and_derives_its_columns(spark):
    rows = [booking(H1, "2016-01-01", 3, 2), booking(H1, "2016-12-31", 2), booking(H2, "2015-12-31", 2),
            booking(H2, "2016-05-20", None, 0, check_out="2016-05-18")]
    out = prepare_bookings(bookings_df(spark, rows), 2016).collect()
    assert {(r["key"], r["withChildren"], r["durationOfStay"]) for r in out} == {
        (f"{H1}/2016-01-01", True, 3), (f"{H1}/2016-12-31", False, 2), (f"{H2}/2016-05-20", False, -2)}


def _stays(spark, weather, rows, year):
    prepared = prepare_bookings(bookings_df(spark, rows), year)
    return classify_stays(enrich_bookings(prepared, warm_weather_keys(weather_df(spark, weather))))


def test_profile_counts_warm_days_only(spark):
    weather = [(H1, "2016-06-10", 21.0), (H1, "2016-02-01", -3.5), (H2, "2016-06-10", 0.0)]
    rows = [*[booking(H1, "2016-06-10", n) for n in (1, 2, 7, 8, 31)], booking(H1, "2016-02-01", 4),
            booking(H1, "2016-06-11", 4), booking(H2, "2016-06-10", 4), booking(H1, "2016-06-10", 15, 1)]
    assert counts_of(stay_profiles(_stays(spark, weather, rows, 2016)).collect()) == {
        (H1, False): ((1, 1, 2, 1, 0), "Standard Stay"), (H1, True): ((0, 0, 0, 0, 1), "Long Stay")}


def test_update_adds_to_the_saved_counts(spark):
    weather = [(H1, "2017-03-03", 8.0), (H2, "2017-03-03", 8.0)]
    rows = [booking(H1, "2017-03-03", 1), booking(H1, "2017-03-03", 1), booking(H2, "2017-03-03", 9, 3)]
    saved = profiles_df(spark, [profile(H1, False, (0, 4, 5, 0, 0), "Standard Stay"),
                                profile(H1, True, (0, 1, 0, 0, 0), "Short Stay")])
    assert counts_of(fold_stays(_stays(spark, weather, rows, 2017), saved).collect()) == {
        (H1, False): ((0, 6, 5, 0, 0), "Short Stay"), (H2, True): ((0, 0, 0, 1, 0), "Standard Extended Stay")}


def test_latest_record_goes_by_time_then_offset(spark):
    rows = [message("a", "older", "2017-05-01 08:00:00", 9), message("a", "newer", "2017-05-02 08:00:00", 3),
            message("b", "first", "2017-05-01 08:00:00", 4), message("b", "second", "2017-05-01 08:00:00", 5)]
    assert {(r["key"], r["value"]) for r in latest_weather(log_df(spark, rows)).collect()} == {
        ("a", "newer"), ("b", "second")}


def test_latest_is_idempotent(spark):
    rows = [message("a", "1", "2016-01-01 00:00:00", 0), message("a", "2", "2016-01-01 00:00:00", 1),
            message(None, "3", "2016-01-02 00:00:00", 2), message(None, "4", "2016-01-01 00:00:00", 3)]
    once = latest_weather(log_df(spark, rows))
    again = latest_per_key(once.withColumn("offset", once["timestamp"].cast("long"))
                           .withColumn("partition", once["timestamp"].cast("int") * 0))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
