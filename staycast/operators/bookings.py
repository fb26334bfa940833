"""Booking operators: prepare, classify, validate, deduplicate, audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.dates import booking_time, lenient_date
from staycast.functions.stays import children_flag, join_key, stay_length, stay_type
from staycast.schemas import BOOKING_RECORD_COLUMNS

BOOKING_INPUT = ["srch_ci", "srch_co", "srch_children_cnt", "hotel_id"]


def prepare_bookings(bookings: DataFrame, year: int | None = 2016,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``withChildren``, ``durationOfStay`` and the weather join ``key``.

    Keeps rows whose check-in is a date in ``year`` (any year when None);
    repeated rows stay. ``keep`` names extra input columns to carry along.
    Works on batch and streaming input.
    """
    ci = lenient_date("srch_ci")
    cond = ci.isNotNull() if year is None else (F.year(ci) == F.lit(int(year)))
    return bookings.where(cond).select(
        *BOOKING_INPUT, *keep,
        children_flag("srch_children_cnt").alias("withChildren"),
        stay_length("srch_ci", "srch_co").alias("durationOfStay"),
        join_key("hotel_id", "srch_ci").alias("key"),
    )


def classify_stays(prepared: DataFrame, zero_nights: str = "erroneous") -> DataFrame:
    """Add ``stay_type`` from ``durationOfStay``; see ``functions.stay_type``."""
    return prepared.withColumn("stay_type", stay_type("durationOfStay", zero_nights))


def with_parsed_dates(records: DataFrame) -> DataFrame:
    """Add ``ci_date``, ``co_date``, ``nights`` and ``booking_time`` to raw records."""
    return (records
            .withColumn("ci_date", lenient_date("srch_ci"))
            .withColumn("co_date", lenient_date("srch_co"))
            .withColumn("nights", F.datediff("co_date", "ci_date"))
            .withColumn("booking_time", booking_time("date_time")))


def quarantine_reason() -> Column:
    """The first validation rule a parsed booking record breaks, else null.

    Rules in order: no_hotel, bad_checkin, bad_checkout,
    checkout_not_after_checkin, stay_over_30, bad_children, bad_booking_time.
    Needs the columns added by ``with_parsed_dates``.
    """
    children = F.col("srch_children_cnt")
    return (F.when(F.col("hotel_id").isNull(), "no_hotel")
            .when(F.col("ci_date").isNull(), "bad_checkin")
            .when(F.col("co_date").isNull(), "bad_checkout")
            .when(F.col("nights") <= 0, "checkout_not_after_checkin")
            .when(F.col("nights") > 30, "stay_over_30")
            .when(children.isNull() | (children < 0), "bad_children")
            .when(F.col("booking_time").isNull(), "bad_booking_time"))


def booking_quarantine(records: DataFrame) -> DataFrame:
    """Tag every raw booking row with its quarantine reason (null when valid)."""
    parsed = with_parsed_dates(records)
    return parsed.select("id", quarantine_reason().alias("reason"), "ci_date", "co_date", "nights")


def booking_status(records: DataFrame) -> DataFrame:
    """Raw records with parsed dates, ``reason`` and ``status`` 'valid' or 'quarantined'.

    One write partitioned by ``status`` lands the clean and the quarantine
    tables in a single pass over the feed.
    """
    tagged = with_parsed_dates(records).withColumn("reason", quarantine_reason())
    return tagged.withColumn("status", F.when(F.col("reason").isNull(), F.lit("valid"))
                             .otherwise(F.lit("quarantined")))


def split_valid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw records into (valid rows with parsed columns, invalid rows with reason)."""
    tagged = with_parsed_dates(records).withColumn("reason", quarantine_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    invalid = tagged.where(F.col("reason").isNotNull())
    return valid, invalid


def dedupe_bookings(records: DataFrame) -> DataFrame:
    """One row per booking id.

    Re-delivered rows are equal in every column, so any copy serves; the
    distinct is combined map-side, so a replay storm costs no hot task.
    """
    return records.dropDuplicates(["id"]).select(*BOOKING_RECORD_COLUMNS)


def booking_replays(records: DataFrame) -> DataFrame:
    """Booking ids delivered more than once, with the number of copies."""
    return (records.groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"), F.first("hotel_id", ignorenulls=True).alias("hotel_id"))
            .where(F.col("copies") > 1))


def children_share(records: DataFrame) -> DataFrame:
    """Per hotel and check-in year: bookings, bookings with children, and their share."""
    ci = lenient_date("srch_ci")
    rows = records.where(F.col("hotel_id").isNotNull() & ci.isNotNull()).select(
        "hotel_id", F.year(ci).alias("year"), children_flag().alias("_kids"))
    return (rows.groupBy("hotel_id", "year")
            .agg(F.count(F.lit(1)).alias("bookings"), F.count_if("_kids").alias("with_children"))
            .withColumn("share", F.col("with_children") / F.col("bookings")))


def booking_lead_time(records: DataFrame) -> DataFrame:
    """Per hotel and check-in year: mean and longest days booked ahead of check-in.

    Counts each booking id once; needs a real booking time and check-in date.
    """
    ci = lenient_date("srch_ci")
    t = booking_time("date_time")
    rows = (records.where(F.col("hotel_id").isNotNull())
            .select("id", "hotel_id", ci.alias("ci_date"), t.alias("bt"),
                    F.substring("date_time", 1, 10).cast("date").alias("date_day"))
            .where(F.col("ci_date").isNotNull() & F.col("bt").isNotNull())
            .dropDuplicates(["id"])
            .select("id", "hotel_id", F.year("ci_date").alias("year"),
                    F.datediff("ci_date", F.col("date_day")).alias("lead")))
    return (rows.groupBy("hotel_id", "year")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.avg("lead").cast("double").alias("avg_lead_days"),
                 F.max("lead").cast("int").alias("max_lead_days"),
                 F.count_if(F.col("lead") < 0).alias("negative_leads")))
