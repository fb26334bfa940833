"""End-to-end jobs: topic compaction, baseline build, the hotel-stay job, booking landing.

Every job writes its intermediate and final tables under a fresh folder in
the shared ``spark.checkpoint.dir`` (or paths it is given), so a lost
executor recomputes from a written table instead of a long lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.operators.bookings import split_valid
from staycast.operators.profile import label_profiles, warm_stay_counts
from staycast.operators.weather import latest_readings, latest_weather
from staycast.plans import sql_fragments as Q
from staycast.plans.common import classified_bookings, saved_warm_keys, tables
from staycast.schemas import BOOKING_RECORD_COLUMNS, PROFILE_SCHEMA
from staycast.session import scratch_dir
from staycast.sources.message_log import read_log, write_log
from staycast.sources.tables import HotelSources, HotelTables, finished_copy, write_once
from staycast.streaming.profiles import current_profiles, start_profile_stream, warm_stay_stream
from staycast.streaming.sinks import run_to_end


def _qualified(spark: SparkSession, path: str) -> str:
    """One spelling of a path: with its file system, without doubled or closing slashes."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getUri().toString() + files.makeQualified(p).toUri().normalize().getPath()


def compact_topic(spark: SparkSession, source_topic: str, target_topic: str, *,
                  servers: str | None = None, source_path: str | None = None,
                  target_path: str | None = None) -> None:
    """Write the latest message per key of ``source_topic`` into ``target_topic``.

    The source is read whole from its earliest offset; only key and value
    are written. A target equal to the source is rejected before anything
    is written, so a run never appends to its own input.
    """
    if servers is not None and source_topic == target_topic:
        raise ValueError("the target topic must differ from the source topic")
    if servers is None and (source_path is None or _qualified(spark, source_path) == _qualified(spark, target_path)):
        raise ValueError("the target log must differ from the source log")
    if servers is not None:
        log = read_log(spark, topic=source_topic, servers=servers)
        write_log(latest_weather(log), topic=target_topic, servers=servers)
    else:
        log = read_log(spark, topic=source_topic, path=source_path)
        write_log(latest_weather(log), topic=target_topic, path=target_path)


def compact_weather_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the weather topic into a fresh log; return the target's key and value text."""
    target = scratch_dir(spark, "compacted-topic")
    compact_topic(spark, "hotel_daily_weather", "hotel_daily_weather_latest",
                  source_path=tables(spark, data_dir).path("weather_messages"), target_path=target)
    out = read_log(spark, path=target, topic="hotel_daily_weather_latest")
    return out.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def message_log_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every weather message's key and value to a fresh log and read them back as text."""
    target = scratch_dir(spark, "roundtrip-log")
    write_log(tables(spark, data_dir).weather_log(), topic="hotel_daily_weather_copy", path=target)
    back = read_log(spark, path=target, topic="hotel_daily_weather_copy")
    return back.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def build_baseline(spark: SparkSession, t: HotelTables | HotelSources, snapshot: str, year: int = 2016,
                   threshold: float = 0.0, warm: DataFrame | None = None) -> DataFrame:
    """Build the warm-day stay profile of ``year`` and save it once as the frozen baseline.

    When ``snapshot`` already holds a baseline it is read, not recomputed,
    so a restarted update keeps using exactly the same seeds.
    """
    copy = finished_copy(spark, snapshot)
    if copy is None:
        if warm is None:
            latest = latest_readings(t.weather_log(), ("avg_tmpr_c",))
            warm = latest.where(F.col("avg_tmpr_c") > F.lit(threshold)).select("key", "avg_tmpr_c")
        profile = label_profiles(warm_stay_counts(classified_bookings(t, year), warm))
        copy = write_once(profile.select(*PROFILE_SCHEMA.fieldNames()), snapshot)
    return spark.read.schema(PROFILE_SCHEMA).parquet(copy)


def build_stay_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2016 warm-day baseline, built from bookings and the weather topic and saved once."""
    return build_baseline(spark, tables(spark, data_dir), scratch_dir(spark, "baseline") + "/profiles")


def run_hotel_stay_job(spark: SparkSession, t: HotelTables | HotelSources, work_dir: str, baseline_year: int = 2016,
                       update_year: int = 2017, trigger: dict | None = None) -> DataFrame:
    """The whole job: weather once, the frozen baseline, then the update stream.

    Under ``work_dir``: ``warm_keys`` (the weather side, written once and
    shared by both years), ``baseline`` (written once), ``checkpoint`` and
    ``profiles/<batchId>``. Rerunning with the same ``work_dir`` resumes
    from the checkpoint and reuses both written tables.
    """
    warm = saved_warm_keys(t, f"{work_dir}/warm_keys")
    build_baseline(spark, t, f"{work_dir}/baseline", baseline_year, warm=warm)
    stays = warm_stay_stream(t.booking_stream(), warm, update_year)
    q = start_profile_stream(stays, finished_copy(spark, f"{work_dir}/baseline"), f"{work_dir}/profiles",
                             f"{work_dir}/checkpoint", trigger=trigger)
    run_to_end(q)
    return current_profiles(spark, f"{work_dir}/profiles")


def hotel_stay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2016 baseline, stream 2017 bookings into it; each key's latest written profile."""
    return run_hotel_stay_job(spark, tables(spark, data_dir), scratch_dir(spark, "hotel-stay-job"))


def land_bookings(records: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write valid, replay-free booking rows to ``clean_path``; invalid rows with reason to ``quarantine_path``.

    Clean rows keep all 20 columns and add the parsed ``booking_time``,
    ``ci_date``, ``co_date``, ``nights`` and ``withChildren``.
    """
    valid, invalid = split_valid(records)
    clean = (valid.dropDuplicates(["id"])
             .select(*BOOKING_RECORD_COLUMNS, "booking_time", "ci_date", "co_date", "nights",
                     (F.col("srch_children_cnt") > 0).alias("withChildren")))
    clean.write.mode("errorifexists").parquet(clean_path)
    invalid.select(*BOOKING_RECORD_COLUMNS, "reason").write.mode("errorifexists").parquet(quarantine_path)


def bookings_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the booking files into a clean table and a quarantine table; return the clean table."""
    root = scratch_dir(spark, "bookings-landing")
    land_bookings(tables(spark, data_dir).booking_records(), f"{root}/clean", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/clean")


# Reference SQL (DuckDB) of the jobs above, over the input tables.
COMPACT_WEATHER_TOPIC_SQL = (
    "SELECT decode(key) AS key, decode(value) AS value FROM weather_messages "
    'QUALIFY row_number() OVER (PARTITION BY decode(key) ORDER BY "timestamp" DESC, "offset" DESC, "partition" DESC) = 1')

MESSAGE_LOG_ROUNDTRIP_SQL = "SELECT decode(key) AS key, decode(value) AS value FROM weather_messages"

BOOKINGS_LANDING_SQL = (
    Q.with_ctes(Q.BOOKINGS,
                f"t AS (SELECT *, CAST(co_date - ci_date AS INTEGER) AS nights, "
                f"{Q.booking_time_sql('date_time')} AS booking_time FROM bk)")
    + "SELECT DISTINCT ON (id) * EXCLUDE (ci_date, co_date, nights, booking_time), booking_time, ci_date, co_date, "
      "nights, srch_children_cnt > 0 AS withChildren FROM t "
      "WHERE hotel_id IS NOT NULL AND ci_date IS NOT NULL AND co_date IS NOT NULL AND nights > 0 AND nights <= 30 "
      "AND srch_children_cnt IS NOT NULL AND srch_children_cnt >= 0 AND booking_time IS NOT NULL")
