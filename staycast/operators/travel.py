"""What users do over time: the weather they could know, their trips, and their paths from hotel to hotel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.dates import booking_time, strict_date
from staycast.operators.bookings import split_valid
from staycast.operators.scan import Running, blocked_running
from staycast.operators.weather import decode_messages, parse_weather

BLOCK_ROWS = 1_000_000


def timed_searches(records: DataFrame, *columns: str) -> DataFrame:
    """One row per booking id with a hotel and a real booking time: ``id``, ``hotel_id``, ``booking_time``, ``columns``."""
    return (records.select("id", "hotel_id", booking_time("date_time").alias("booking_time"), *columns)
            .where("hotel_id is not null and booking_time is not null").dropDuplicates(["id"]))


def _time_blocks(rows: DataFrame, micros: str, block_rows: int) -> DataFrame:
    """Add ``block``: stretches of time that hold about ``block_rows`` rows each."""
    span = rows.agg(F.min(micros).alias("low"), F.max(micros).alias("high"), F.count("*").alias("rows")).first()
    width = max((span["high"] - span["low"] + 1) * block_rows // span["rows"], 1) if span["rows"] else 1
    return rows.withColumn("block", F.floor(F.col(micros) / F.lit(width)))


def weather_when_booked(records: DataFrame, log: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each booking with the newest weather of its hotel that was known when it was made.

    Bookings and readings are put in one order of time per hotel. The best
    reading so far is a running maximum: the latest weather date, and for that
    date the latest message. A message created at the very time of the booking
    is known. Hotels with many bookings are cut into stretches of time.
    """
    finite = F.col("avg_tmpr_c").isNotNull() & ~F.isnan("avg_tmpr_c") & (F.abs("avg_tmpr_c") != F.lit(float("inf")))
    parsed = parse_weather(decode_messages(log), ("Id", "wthr_date", "avg_tmpr_c")).where(finite)
    reading = F.struct(strict_date("wthr_date").alias("date"), "timestamp", "offset", "partition", "avg_tmpr_c")
    known = (parsed.select(F.col("Id").alias("hotel_id"), F.unix_micros("timestamp").alias("micros"), reading.alias("reading"))
             .where("hotel_id is not null and reading.date is not null").withColumn("booked", F.lit(0)))
    booked = timed_searches(records).select("id", "hotel_id", "booking_time", F.unix_micros("booking_time").alias("micros"),
                                            F.lit(1).alias("booked"))
    events = _time_blocks(booked.unionByName(known, allowMissingColumns=True), "micros", block_rows)
    return (blocked_running(events, ["hotel_id"], "block", ["micros", "booked", "id"], [Running("newest", "max", F.col("reading"))])
            .where("booked = 1").select("id", "hotel_id", "booking_time", F.col("newest.date").alias("weather_date"), "newest.avg_tmpr_c"))


def user_trips(records: DataFrame) -> DataFrame:
    """Overlapping and adjoining stays of each user, joined into trips.

    Only valid bookings count, each id once. Stays with the same dates are
    added up and spread over their nights, so a user has at most one row per
    night of the calendar, however many stays. Unbroken runs of nights are the
    trips; a stay belongs to the trip of its first night.
    """
    stays = (split_valid(records)[0].where("user_id is not null").dropDuplicates(["id"])
             .groupBy("user_id", "ci_date", "co_date", "hotel_id").agg(F.count("*").alias("stays")))
    nights = (stays.groupBy("user_id", "ci_date", "co_date").agg(F.sum("stays").alias("stays"))
              .withColumn("night", F.explode(F.sequence("ci_date", F.date_sub("co_date", 1))))
              .groupBy("user_id", "night").agg(F.sum("stays").alias("stays")))
    by_night = Window.partitionBy("user_id").orderBy("night")
    # Neighbouring nights have the same distance to their place in the order.
    run = F.date_sub("night", F.row_number().over(by_night))
    runs = nights.withColumn("run", run)
    trips = runs.groupBy("user_id", "run").agg(F.min("night").alias("first_night"), F.date_add(F.max("night"), 1).alias("end_date"),
                                              F.count("*").cast("int").alias("nights"), F.max("stays").alias("most_per_night"))
    hotels = (stays.groupBy("user_id", "ci_date", "hotel_id").agg(F.sum("stays").alias("stays"))
              .join(runs.select("user_id", F.col("night").alias("ci_date"), "run"), ["user_id", "ci_date"])
              .groupBy("user_id", "run", "hotel_id").agg(F.sum("stays").alias("stays"))
              .groupBy("user_id", "run").agg(F.sum("stays").alias("searches"), F.count("*").alias("hotels")))
    return trips.join(hotels, ["user_id", "run"]).select(
        "user_id", "first_night", "end_date", "nights", "searches", "hotels", "most_per_night")


def usual_paths(records: DataFrame, min_users: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Paths of two or three hotels that at least ``min_users`` users follow, with their number.

    A user's searches are put in order of time, then id; a hotel searched
    several times in a row is one step. The step before is a running maximum
    over earlier searches, so a user with many searches is cut into stretches
    of time. Every user counts once per path.
    """
    def with_last(steps: DataFrame, name: str, *columns: str) -> DataFrame:
        before = Running(name, "max", F.struct("micros", "id", *columns))
        return blocked_running(steps, ["user_id"], "block", ["micros", "id"], [before], inclusive=False)

    searches = (timed_searches(records, "user_id").where("user_id is not null")
                .select("user_id", "id", "hotel_id", F.unix_micros("booking_time").alias("micros")))
    steps = (with_last(_time_blocks(searches, "micros", block_rows), "last", "hotel_id")
             .withColumn("second", F.col("last.hotel_id")).where("second is null or second != hotel_id").drop("last"))
    linked = with_last(steps, "last", "second").where("second is not null")
    pair, triple = F.array("second", "hotel_id"), F.array("last.second", "second", "hotel_id")
    paths = F.when(F.col("last.second").isNotNull(), F.array(pair, triple)).otherwise(F.array(pair))
    return (linked.select("user_id", F.explode(paths).alias("path")).distinct()
            .groupBy("path").agg(F.count("*").alias("users")).where(F.col("users") >= min_users))
