"""Streaming jobs over a data folder, run to the end of the available input.

Each job streams the folder's tables (files read once; a Parquet log read
from its earliest offset), writes to a fresh folder under
``spark.checkpoint.dir`` with its own checkpoint, waits for the
``availableNow`` trigger to finish and returns the sink read back. Give
``root`` to keep the job's folder: a later run resumes from it.
``files_at_once`` bounds the input files per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.operators.bookings import classify_stays, prepare_bookings
from staycast.operators.enrich import enrich_bookings
from staycast.operators.weather import decode_messages
from staycast.plans import sql_fragments as Q
from staycast.plans.common import saved_warm_keys
from staycast.schemas import BOOKING_RECORD_SCHEMA, BOOKING_SCHEMA
from staycast.session import scratch_dir
from staycast.sources.tables import HotelTables, finished_copy, write_once
from staycast.streaming import expiry, feeds, live
from staycast.streaming import profiles as P
from staycast.streaming.sinks import folder_writer, latest_rows, read_batches, run_to_end


def _warm(spark: SparkSession, t: HotelTables, root: str) -> DataFrame:
    return saved_warm_keys(t, f"{root}/warm_keys")


def stream_bookings_scan(spark: SparkSession, data_dir: str, root: str | None = None,
                         files_at_once: int | None = None) -> DataFrame:
    """Booking files read as a file stream with the declared schema, landed exactly once."""
    t, root = HotelTables(spark, data_dir, files_at_once), root or scratch_dir(spark, "bookings-scan")
    run_to_end(feeds.start_file_sink(t.booking_stream(), f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema(BOOKING_SCHEMA).parquet(f"{root}/out")


def stream_enrich_bookings(spark: SparkSession, data_dir: str, root: str | None = None,
                           files_at_once: int | None = None) -> DataFrame:
    """Streaming 2017 bookings enriched with warm temperatures from the static weather side."""
    t, root = HotelTables(spark, data_dir, files_at_once), root or scratch_dir(spark, "enrich-stream")
    enriched = enrich_bookings(prepare_bookings(t.booking_stream(), 2017), _warm(spark, t, root))
    run_to_end(feeds.start_file_sink(enriched, f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out").select(*enriched.columns)


def _profile_job(spark: SparkSession, data_dir: str, name: str, cumulative: bool, root: str | None,
                 files_at_once: int | None) -> str:
    t, root = HotelTables(spark, data_dir, files_at_once), root or scratch_dir(spark, name)
    stays = P.warm_stay_stream(t.booking_stream(), _warm(spark, t, root), 2017)
    q = P.start_profile_stream(stays, t.path("stay_baselines"), f"{root}/profiles", f"{root}/checkpoint",
                               cumulative=cumulative)
    run_to_end(q)
    return f"{root}/profiles"


def stream_stay_profiles(spark: SparkSession, data_dir: str, root: str | None = None,
                         files_at_once: int | None = None) -> DataFrame:
    """2017 booking files streamed into the saved baselines; each key's latest written profile."""
    return P.current_profiles(spark, _profile_job(spark, data_dir, "stay-profiles", True, root, files_at_once))


def profile_update_per_batch(spark: SparkSession, data_dir: str, root: str | None = None,
                             files_at_once: int | None = None) -> DataFrame:
    """Per micro-batch, each touched profile as baseline plus that batch's stays only; all batches."""
    out = _profile_job(spark, data_dir, "profiles-per-batch", False, root, files_at_once)
    return P.read_profile_batches(spark, out)


def stream_profile_expiry(spark: SparkSession, data_dir: str, timeout: str = "14 days", root: str | None = None,
                          files_at_once: int | None = None) -> DataFrame:
    """Profiles per booking session; a key idle for ``timeout`` is closed with one expired row.

    Its next booking starts again from the baseline. Sessions still open at
    the end of the input have ``expired`` false.
    """
    t, root = HotelTables(spark, data_dir, files_at_once), root or scratch_dir(spark, "profile-expiry")
    stays = P.with_booking_time(classify_stays(prepare_bookings(t.booking_stream(BOOKING_RECORD_SCHEMA), 2017, keep=("date_time",))))
    run_to_end(expiry.start_expiring_profiles(stays, _warm(spark, t, root), t.path("stay_baselines"), f"{root}/sessions",
                                              f"{root}/checkpoint", timeout))
    return expiry.expiring_profiles(spark, f"{root}/sessions")


def stream_idle_profiles(spark: SparkSession, data_dir: str, timeout: str = "1 hour", root: str | None = None,
                         files_at_once: int | None = None) -> DataFrame:
    """Profiles that end when no micro-batch has touched their key for ``timeout``, whatever the booking times.

    A key that comes back starts again from the baseline. ``session_start`` and
    ``session_end`` are processing times. An old booking is never late here.
    """
    t, root = HotelTables(spark, data_dir, files_at_once), root or scratch_dir(spark, "idle-profiles")
    stays = P.with_batch_stamp(classify_stays(prepare_bookings(t.booking_stream(), 2017)))
    run_to_end(expiry.start_expiring_profiles(stays, _warm(spark, t, root), t.path("stay_baselines"), f"{root}/sessions",
                                              f"{root}/checkpoint", timeout, lateness="0 seconds", time_col="batch_timestamp"))
    return expiry.expiring_profiles(spark, f"{root}/sessions")


def current_profile_table(spark: SparkSession, data_dir: str, root: str | None = None,
                          files_at_once: int | None = None) -> DataFrame:
    """One current profile per key: the baselines under the changes that every micro-batch appends."""
    t, root = HotelTables(spark, data_dir, files_at_once), root or scratch_dir(spark, "profile-table")
    seeds = finished_copy(spark, f"{root}/seeds") or write_once(t.baselines(), f"{root}/seeds")
    stays = P.warm_stay_stream(t.booking_stream(), _warm(spark, t, root), 2017)
    run_to_end(P.start_profile_table_stream(stays, seeds, f"{root}/table", f"{root}/checkpoint"))
    return P.profile_table(spark, seeds, f"{root}/table")


def weather_topic_ingest(spark: SparkSession, data_dir: str, root: str | None = None,
                         files_at_once: int | None = None) -> DataFrame:
    """The weather topic landed into a table as it streams, each message exactly once."""
    t, root = HotelTables(spark, data_dir, files_at_once), root or scratch_dir(spark, "weather-ingest")
    decoded = decode_messages(t.weather_stream()).select("key", "value", "partition", "offset", "timestamp")
    run_to_end(feeds.start_file_sink(decoded, f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out").select("key", "value", "partition", "offset", "timestamp")


def weather_latest_upsert(spark: SparkSession, data_dir: str, root: str | None = None,
                          files_at_once: int | None = None) -> DataFrame:
    """The latest message per key, kept current as the topic streams in."""
    t, root = HotelTables(spark, data_dir, files_at_once), root or scratch_dir(spark, "weather-latest-table")
    run_to_end(feeds.start_latest_upsert(t.weather_stream(), f"{root}/table", f"{root}/checkpoint"))
    return feeds.latest_messages(spark, f"{root}/table")


def stream_latest_weather(spark: SparkSession, data_dir: str, root: str | None = None,
                          files_at_once: int | None = None) -> DataFrame:
    """Latest message per key maintained as a streaming aggregate; each key's last emitted row."""
    t, root = HotelTables(spark, data_dir, files_at_once), root or scratch_dir(spark, "latest-weather")
    latest = feeds.latest_weather_stream(t.weather_stream())
    q = (latest.writeStream.outputMode("update").foreachBatch(folder_writer(f"{root}/out"))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_to_end(q)
    batches = read_batches(spark, f"{root}/out", feeds.LATEST_SCHEMA)
    return latest_rows(batches, ["key"], ["value", "timestamp"])


def stream_weather_quarantine(spark: SparkSession, data_dir: str, root: str | None = None,
                              files_at_once: int | None = None) -> DataFrame:
    """Messages validated as the topic streams: valid and quarantined tables, read back together."""
    t, root = HotelTables(spark, data_dir, files_at_once), root or scratch_dir(spark, "weather-validation")
    run_to_end(feeds.start_weather_validation(t.weather_stream(), f"{root}/valid", f"{root}/quarantine",
                                              f"{root}/checkpoint"))
    cols = ["partition", "offset", "key", "reason", "hotel_id", "wthr_date", "avg_tmpr_c"]
    valid = spark.read.parquet(f"{root}/valid/*").withColumn("reason", F.lit(None).cast("string"))
    bad = spark.read.parquet(f"{root}/quarantine/*")
    return valid.select(*cols).unionByName(bad.select(*cols))


def stream_dedupe_bookings(spark: SparkSession, data_dir: str, root: str | None = None,
                           files_at_once: int | None = None) -> DataFrame:
    """Booking stream with re-delivered copies dropped (first arrival of each id kept)."""
    t, root = HotelTables(spark, data_dir, files_at_once), root or scratch_dir(spark, "dedupe-stream")
    run_to_end(feeds.start_file_sink(feeds.dedupe_stream(t.booking_stream(BOOKING_RECORD_SCHEMA)),
                                     f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema(BOOKING_RECORD_SCHEMA).parquet(f"{root}/out")


def stream_daily_bookings(spark: SparkSession, data_dir: str, root: str | None = None,
                          files_at_once: int | None = None) -> DataFrame:
    """Bookings per hotel per booking day: each day appended once it is final, open days and late rows added."""
    t, root = HotelTables(spark, data_dir, files_at_once), root or scratch_dir(spark, "daily-bookings")
    run_to_end(feeds.start_daily_counts(t.booking_stream(BOOKING_RECORD_SCHEMA), f"{root}/days", f"{root}/checkpoint"))
    return feeds.daily_counts(spark, f"{root}/days")


def stream_hotel_booking_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                                files_at_once: int | None = None) -> DataFrame:
    """Running bookings per hotel from the stream; each hotel's last emitted totals."""
    t, root = HotelTables(spark, data_dir, files_at_once), root or scratch_dir(spark, "hotel-counts")
    counts = feeds.hotel_counts_stream(t.booking_stream(BOOKING_RECORD_SCHEMA))
    q = (counts.writeStream.outputMode("update").foreachBatch(folder_writer(f"{root}/out"))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_to_end(q)
    batches = read_batches(spark, f"{root}/out", counts.schema)
    return latest_rows(batches, ["hotel_id"], ["bookings", "with_children"])


def live_stay_profiles(spark: SparkSession, data_dir: str, root: str | None = None,
                       files_at_once: int | None = None) -> DataFrame:
    """Yearly warm-day profiles kept right while bookings and weather both stream in."""
    t, root = HotelTables(spark, data_dir, files_at_once), root or scratch_dir(spark, "live-profiles")
    run_to_end(live.start_live_profiles(t.booking_stream(), t.weather_stream(), root, f"{root}/checkpoint"))
    return live.live_profiles(spark, root)


def stream_late_booking_alerts(spark: SparkSession, data_dir: str, root: str | None = None,
                               files_at_once: int | None = None) -> DataFrame:
    """Alerts for bookings made over a day before one with a smaller id; the last alert of each id."""
    t, root = HotelTables(spark, data_dir, files_at_once), root or scratch_dir(spark, "late-alerts")
    run_to_end(live.start_late_alerts(t.booking_stream(BOOKING_RECORD_SCHEMA), root, f"{root}/checkpoint"))
    return live.late_alerts(spark, root)


# Reference SQL (DuckDB) of the final results of the streams above.
STREAM_DAILY_BOOKINGS_SQL = (
    f"WITH t AS (SELECT hotel_id, {Q.booking_time_sql('date_time')} AS bt FROM hotel_bookings) "
    "SELECT hotel_id, CAST(bt AS DATE) AS day, count(*) AS bookings FROM t "
    "WHERE hotel_id IS NOT NULL AND bt IS NOT NULL GROUP BY ALL")

STREAM_HOTEL_BOOKING_COUNTS_SQL = (
    "SELECT hotel_id, count(*) AS bookings, count(*) FILTER (WHERE srch_children_cnt > 0) AS with_children "
    "FROM hotel_bookings WHERE hotel_id IS NOT NULL GROUP BY hotel_id")

STREAM_ENRICH_BOOKINGS_SQL = (
    Q.with_ctes(*Q.BASE)
    + "SELECT srch_ci, srch_co, srch_children_cnt, hotel_id, withChildren, durationOfStay, key, avg_tmpr_c "
      "FROM stays WHERE ci_year = 2017")

CURRENT_PROFILE_TABLE_SQL = (
    "WITH u AS (" + Q.fold_sql() + ") "
    "SELECT * FROM u UNION ALL SELECT b.* FROM stay_baselines b "
    "WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.hotel_id = b.hotel_id AND u.withChildren = b.withChildren)")
