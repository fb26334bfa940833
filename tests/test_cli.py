"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from compare import diff, rows_of_spark, same_rows
from staycast.__main__ import jobs_by_name, main
from staycast.plans.jobs import hotel_stay_job
from staycast.sources.formats import resolve_format
from staycast.sources.tables import HotelTables
from staycast.streaming.profiles import current_profiles


def test_lists_jobs(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert "stay_profile_2016" in out and "hotel_stay_job" in out
    assert len(jobs_by_name()) >= 60


def test_runs_a_job(spark: SparkSession, small_dir, scratch):
    main(["stay_profile_2016", small_dir, f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_whole_service_from_avro_files_and_a_log(spark: SparkSession, small_dir, scratch):
    """Compaction and the main job, started like a user would, equal the job over the tables; a rerun changes nothing."""
    tables = HotelTables(spark, small_dir)
    tables.booking_records().repartition(3).write.format(resolve_format(spark, "avro")).save(f"{scratch}/bookings")
    main(["compact-topic", "--source-topic", "hotel_daily_weather", "--target-topic", "latest",
          "--source-log", tables.path("weather_messages"), "--target-log", f"{scratch}/log"])
    want = rows_of_spark(hotel_stay_job(spark, small_dir).drop("batch_timestamp"))
    for _ in range(2):
        main(["hotel-stays", "--bookings", f"{scratch}/bookings", "--topic", "latest", "--log", f"{scratch}/log",
              "--work-dir", f"{scratch}/work"])
        got = rows_of_spark(current_profiles(spark, f"{scratch}/work/profiles").drop("batch_timestamp"))
        assert same_rows(got, want), diff(got, want)
    with pytest.raises(SystemExit):
        main(["hotel-stays", "--bookings", "b", "--topic", "t", "--work-dir", "w"])
