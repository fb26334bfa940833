"""Every streaming job over many files, stopped half way and resumed, equals the run over one file."""

from __future__ import annotations

import pytest

from builders import H1, booking, bookings_df, log_df, message, weather_value
from compare import diff, rows_of_spark, same_rows
from staycast.plans import streams as S

BOOKING_JOBS = [S.stream_bookings_scan, S.stream_enrich_bookings, S.stream_stay_profiles, S.current_profile_table,
                S.stream_dedupe_bookings, S.stream_daily_bookings, S.stream_hotel_booking_counts, S.stream_profile_expiry,
                S.live_stay_profiles, S.stream_late_booking_alerts]
WEATHER_JOBS = [S.weather_topic_ingest, S.weather_latest_upsert, S.stream_latest_weather, S.stream_weather_quarantine,
                S.live_stay_profiles]


def settled(df):
    """Rows without the processing time, which no rerun repeats."""
    return rows_of_spark(df.drop("batch_timestamp"))


@pytest.mark.parametrize(("job", "streamed", "order"), [
    *[pytest.param(job, "hotel_bookings", "id", id=f"{job.__name__}-bookings") for job in BOOKING_JOBS],
    *[pytest.param(job, "weather_messages", "offset", id=f"{job.__name__}-weather") for job in WEATHER_JOBS]])
def test_split_and_resumed_stream_equals_one_file(spark, small_dir, scratch, job, streamed, order):
    data = f"{scratch}/data"
    for name in {"hotel_bookings", "weather_messages", "stay_baselines"} - {streamed}:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    rows = spark.read.parquet(f"{small_dir}/{streamed}.parquet")
    middle = rows.approxQuantile(order, [0.5], 0.01)[0]
    for part, files in ((f"{order} <= {middle}", 3), (f"{order} > {middle} or {order} is null", 2)):
        rows.where(part).repartitionByRange(files, order).write.mode("append").parquet(f"{data}/{streamed}.parquet")
        result = job(spark, data, root=f"{scratch}/job", files_at_once=1)
    got, want = settled(result), settled(job(spark, small_dir))
    assert same_rows(got, want), diff(got, want)


def test_a_smaller_id_that_arrives_last_raises_and_revises_alerts(spark, scratch):
    arrivals = [[(5, "2016-03-03"), (6, "2016-03-01"), (7, "2016-03-03"), (8, "2016-03-20")], [(1, "2016-03-09")]]
    for part in arrivals:
        rows = [booking(H1, "2016-05-01", 1, booking_id=i, date_time=f"{day} 10:00:00") for i, day in part]
        bookings_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/data/hotel_bookings.parquet")
        late = S.stream_late_booking_alerts(spark, f"{scratch}/data", root=f"{scratch}/job").collect()
        if part is arrivals[0]:
            assert [(r["id"], r["lateness_hours"]) for r in late] == [(6, 48.0)]
    assert sorted((r["id"], r["lateness_hours"]) for r in late) == [(5, 144.0), (6, 192.0), (7, 144.0)]
    assert spark.read.parquet(f"{scratch}/job/alerts/*").count() == 4


def test_live_profiles_wait_for_weather_and_follow_corrections(spark, scratch):
    """The day is unknown, then warm, then corrected to cold, then warm again."""
    bookings_df(spark, [booking(H1, "2016-05-01", 1)] * 2).write.parquet(f"{scratch}/data/hotel_bookings.parquet")
    log_df(spark, []).write.parquet(f"{scratch}/data/weather_messages.parquet")
    counts = []
    for hour, degrees in enumerate((None, 12.0, -3.0, 4.0)):
        if degrees is not None:
            row = message(f"{H1}/2016-05-01", weather_value(H1, "2016-05-01", degrees), f"2016-05-02T0{hour}:00:00", hour)
            log_df(spark, [row]).coalesce(1).write.mode("append").parquet(f"{scratch}/data/weather_messages.parquet")
        counts.append([r["short_stay_cnt"] for r in S.live_stay_profiles(spark, f"{scratch}/data", root=f"{scratch}/job").collect()])
    assert counts == [[], [2], [], [2]]
