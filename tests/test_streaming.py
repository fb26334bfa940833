"""Streaming behaviour: micro-batch splits, restarts, empty batches, expiry, idempotent merges."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from builders import H1, H2, booking, counts_of, profile, profiles_df, weather_df
from staycast.operators.weather import warm_weather_keys
from staycast.schemas import BOOKING_RECORD_COLUMNS, BOOKING_RECORD_SCHEMA, PROFILE_SCHEMA
from staycast.sources.bookings import stream_bookings
from staycast.streaming import profiles as P
from staycast.streaming.sinks import run_to_end

_ARROW_TYPES = {"LongType()": pa.int64(), "StringType()": pa.string(), "IntegerType()": pa.int32(),
                "DoubleType()": pa.float64()}
ARROW_SCHEMA = pa.schema([(f.name, _ARROW_TYPES[repr(f.dataType)]) for f in BOOKING_RECORD_SCHEMA.fields])


def write_booking_file(folder: str, name: str, rows: list[dict], mtime: int) -> None:
    """One booking file; its modification time fixes the order the stream reads files in."""
    os.makedirs(folder, exist_ok=True)
    cols = {c: [r[c] for r in rows] for c in BOOKING_RECORD_COLUMNS}
    path = os.path.join(folder, name)
    pq.write_table(pa.table(cols, schema=ARROW_SCHEMA), path)
    os.utime(path, (mtime, mtime))


def _seeds(spark, scratch, rows):
    path = f"{scratch}/seeds"
    profiles_df(spark, rows).write.parquet(path)
    return path


def _warm(spark, readings):
    return warm_weather_keys(weather_df(spark, readings))


def _run(spark, folder, warm, seeds, root, cumulative=True, files=1):
    stays = P.warm_stay_stream(stream_bookings(spark, folder, max_files_per_trigger=files), warm, 2017)
    run_to_end(P.start_profile_stream(stays, seeds, f"{root}/out", f"{root}/ck", cumulative=cumulative))
    return P.read_profile_batches(spark, f"{root}/out")


def _short_counts(batches):
    return sorted((r["batch_id"], r["short_stay_cnt"]) for r in batches.collect())


def test_accumulates_across_batches_and_per_batch_does_not(spark, scratch):
    folder = f"{scratch}/in"
    write_booking_file(folder, "a.parquet", [booking(H1, "2017-05-01", 1, booking_id=1)], 1_000_000)
    write_booking_file(folder, "b.parquet", [booking(H1, "2017-05-01", 1, booking_id=2)], 2_000_000)
    warm = _warm(spark, [(H1, "2017-05-01", 9.0)])
    seeds = _seeds(spark, scratch, [profile(H1, False, (0, 5, 0, 0, 0), "Short Stay")])
    assert _short_counts(_run(spark, folder, warm, seeds, f"{scratch}/cum")) == [(0, 6), (1, 7)]
    assert _short_counts(_run(spark, folder, warm, seeds, f"{scratch}/per", cumulative=False)) == [(0, 6), (1, 6)]


def test_result_does_not_depend_on_split(spark, scratch):
    folder = f"{scratch}/in"
    rows = [booking(H1, "2017-05-01", n, c, booking_id=i) for i, (n, c) in
            enumerate([(1, 0), (3, 0), (9, 1), (20, 0), (0, 0), (3, 1), (3, 0), (40, 0)], start=1)]
    rows += [booking(H2, "2017-06-02", 2, 0, booking_id=20), booking(H2, "2017-06-03", 2, 0, booking_id=21)]
    for i, r in enumerate(rows):
        write_booking_file(folder, f"f{i:02d}.parquet", [r], 1_000_000 + i)
    warm = _warm(spark, [(H1, "2017-05-01", 9.0), (H2, "2017-06-02", 3.0)])
    seeds = _seeds(spark, scratch, [profile(H1, False, (0, 1, 1, 0, 0), "Standard Stay")])
    finals = []
    for files in (1, 3, 100):
        _run(spark, folder, warm, seeds, f"{scratch}/r{files}", files=files)
        cur = P.current_profiles(spark, f"{scratch}/r{files}/out").drop("batch_timestamp")
        finals.append(counts_of(cur.collect()))
    assert finals[0] == finals[1] == finals[2]
    assert finals[0][(H1, False)] == ((2, 2, 3, 0, 1), "Standard Stay")
    assert finals[0][(H1, True)] == ((0, 0, 1, 1, 0), "Standard Stay")


def test_restart_continues_totals_without_duplicates(spark, scratch):
    folder = f"{scratch}/in"
    write_booking_file(folder, "a.parquet", [booking(H1, "2017-05-01", 1, booking_id=1)], 1_000_000)
    warm = _warm(spark, [(H1, "2017-05-01", 9.0)])
    seeds = _seeds(spark, scratch, [profile(H1, False, (0, 5, 0, 0, 0), "Short Stay")])
    root = f"{scratch}/job"
    first = _short_counts(_run(spark, folder, warm, seeds, root))
    write_booking_file(folder, "b.parquet", [booking(H1, "2017-05-01", 1, booking_id=2)], 2_000_000)
    second = _short_counts(_run(spark, folder, warm, seeds, root))
    assert first == [(0, 6)]
    assert second == [(0, 6), (1, 7)]


def test_empty_batch_writes_nothing(spark, scratch):
    folder = f"{scratch}/in"
    write_booking_file(folder, "empty.parquet", [], 1_000_000)
    warm = _warm(spark, [(H1, "2017-05-01", 9.0)])
    seeds = _seeds(spark, scratch, [])
    stays = P.warm_stay_stream(stream_bookings(spark, folder), warm, 2017)
    run_to_end(P.start_profile_stream(stays, seeds, f"{scratch}/out", f"{scratch}/ck"))
    assert not os.path.exists(f"{scratch}/out")


def test_profile_table_keeps_the_newest_change_of_every_key(spark, scratch):
    seeds = _seeds(spark, scratch, [profile(H1, False, (0, 1, 0, 0, 0), "Short Stay"), profile(H2, True, (1, 0, 0, 0, 0), None)])
    for batch, count in ((0, 2), (1, 3), (1, 3)):  # the second micro-batch is repeated
        profiles_df(spark, [profile(H1, False, (0, count, 0, 0, 0), "Short Stay"), profile(H2, False, (0, 0, 1, 0, 0), "Standard Stay")]
                    ).write.mode("overwrite").parquet(f"{scratch}/table/{batch}")
    rows = [r.asDict() for r in P.profile_table(spark, seeds, f"{scratch}/table").collect()]
    assert len(rows) == 3 and counts_of(rows) == {
        (H1, False): ((0, 3, 0, 0, 0), "Short Stay"),
        (H2, True): ((1, 0, 0, 0, 0), None),
        (H2, False): ((0, 0, 1, 0, 0), "Standard Stay"),
    }


def test_real_bookings_in_many_files_equal_batch_fold(spark, small_dir, scratch):
    """The real booking table, split into files by id range and streamed one
    file per micro-batch, ends at the batch fold of its 2017 warm stays."""
    from compare import diff, rows_of_spark, same_rows
    from staycast.operators.update import fold_stays
    from staycast.plans.common import tables, warm_stays

    t = tables(spark, small_dir)
    t.booking_records().repartitionByRange(5, "id").write.parquet(f"{scratch}/bookings")
    warm = warm_weather_keys(t.weather_log(), fields=("avg_tmpr_c",))
    stays = P.warm_stay_stream(stream_bookings(spark, f"{scratch}/bookings", max_files_per_trigger=1), warm, 2017)
    run_to_end(P.start_profile_stream(stays, t.path("stay_baselines"), f"{scratch}/out", f"{scratch}/ck"))
    batches = P.read_profile_batches(spark, f"{scratch}/out")
    assert batches.select("batch_id").distinct().count() > 1
    got = rows_of_spark(P.current_profiles(spark, f"{scratch}/out").drop("batch_timestamp"))
    want = rows_of_spark(fold_stays(warm_stays(t, 2017), t.baselines()))
    assert same_rows(got, want), diff(got, want)


def test_whole_job_resumes_with_frozen_baseline(spark, small_dir, scratch):
    """Rerunning the whole job on the same work folder keeps the first baseline
    and the weather table, and continues the totals with the new file only."""
    from compare import diff, rows_of_spark, same_rows
    from staycast.operators.update import fold_stays
    from staycast.plans.common import tables, warm_stays
    from staycast.plans.jobs import run_hotel_stay_job
    from staycast.sources.tables import HotelTables

    src = tables(spark, small_dir)
    data = f"{scratch}/data"
    src.weather_log().write.parquet(f"{data}/weather_messages.parquet")
    records = src.booking_records()
    first = records.where(F.col("id") % 2 == 0)
    first.write.parquet(f"{data}/hotel_bookings.parquet")
    t = HotelTables(spark, data)
    work = f"{scratch}/work"
    run_hotel_stay_job(spark, t, work)
    baseline_before = sorted(map(tuple, spark.read.parquet(f"{work}/baseline/*").collect()), key=repr)

    records.where(F.col("id") % 2 == 1).write.mode("append").parquet(f"{data}/hotel_bookings.parquet")
    got = rows_of_spark(run_hotel_stay_job(spark, t, work).drop("batch_timestamp"))
    baseline_after = sorted(map(tuple, spark.read.parquet(f"{work}/baseline/*").collect()), key=repr)
    assert baseline_before == baseline_after

    frozen = spark.read.parquet(f"{work}/baseline/*")
    want = rows_of_spark(fold_stays(warm_stays(tables(spark, small_dir), 2017), frozen))
    assert same_rows(got, want), diff(got, want)


def test_old_booking_arriving_later_is_counted(spark, scratch):
    """The update stream keeps no event-time cut-off: a January booking read after a December one counts."""
    folder = f"{scratch}/in"
    write_booking_file(folder, "a.parquet", [booking(H1, "2017-12-20", 2, booking_id=1,
                                                     date_time="2017-12-01 10:00:00")], 1_000_000)
    write_booking_file(folder, "b.parquet", [booking(H1, "2017-01-10", 2, booking_id=2,
                                                     date_time="2017-01-02 10:00:00")], 2_000_000)
    warm = _warm(spark, [(H1, "2017-12-20", 3.0), (H1, "2017-01-10", 4.0)])
    seeds = _seeds(spark, scratch, [])
    batches = _run(spark, folder, warm, seeds, f"{scratch}/job")
    assert sorted((r["batch_id"], r["standard_stay_cnt"]) for r in batches.collect()) == [(0, 1), (1, 2)]


def test_arrival_tie_rule_on_a_stream(spark, small_dir, scratch):
    """The arrival-order update, streamed file by file, equals its batch fold."""
    from compare import diff, rows_of_spark, same_rows
    from staycast.operators.update import fold_stays
    from staycast.plans.common import tables, warm_stays

    t = tables(spark, small_dir)
    t.booking_records().repartitionByRange(4, "id").write.parquet(f"{scratch}/bookings")
    warm = warm_weather_keys(t.weather_log(), fields=("avg_tmpr_c",))
    records = stream_bookings(spark, f"{scratch}/bookings", schema=BOOKING_RECORD_SCHEMA, max_files_per_trigger=1)
    stays = P.warm_stay_stream(records, warm, 2017, keep=("id",))
    run_to_end(P.start_profile_stream(stays, t.path("stay_baselines"), f"{scratch}/out", f"{scratch}/ck",
                                      tie="arrival", order_col="id"))
    got = rows_of_spark(P.current_profiles(spark, f"{scratch}/out").drop("batch_timestamp"))
    want = rows_of_spark(fold_stays(warm_stays(t, 2017, keep=("id",)), t.baselines(), tie="arrival", order_col="id"))
    assert same_rows(got, want), diff(got, want)
