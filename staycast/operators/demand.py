"""How many users a hotel reaches over time, and how its stays follow the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.dates import booking_time

# Sketches of 2 ** 13 registers: about 1.2% standard error, at most 8 KB each.
SKETCH_BITS = 13
REACH_SCHEMA = "hotel_id bigint, booking_day date, users binary, month date"


def save_daily_reach(records: DataFrame, path: str) -> None:
    """Append one summary of the users of each hotel and booking day to the table at ``path``.

    Call it with new bookings only, late ones included: a day may have several
    summaries, which are merged on reading. Bookings that are added again
    change no estimate, so an interrupted call can simply be repeated.
    """
    day = F.when(booking_time("date_time").isNotNull(), F.substring("date_time", 1, 10).try_cast("date"))
    rows = records.select("hotel_id", day.alias("booking_day"), "user_id").dropna()
    daily = rows.groupBy("hotel_id", "booking_day").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    (daily.withColumn("month", F.trunc("booking_day", "month")).hint("rebalance", "month")
     .write.mode("append").partitionBy("month").parquet(path))


def reach_between(saved: DataFrame, from_day: str, to_day: str) -> DataFrame:
    """Active days and estimated distinct users per hotel from ``from_day`` to ``to_day``, both inclusive.

    ``saved`` holds daily summaries; only the months of the range are read.
    """
    first, last = F.lit(from_day).cast("date"), F.lit(to_day).cast("date")
    days = (saved.where(F.col("month").between(F.trunc(first, "month"), last) & F.col("booking_day").between(first, last))
            .groupBy("hotel_id", "booking_day").agg(F.hll_union_agg("users").alias("users")))
    return days.groupBy("hotel_id").agg(F.count("*").alias("active_days"),
                                        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_est"))


def weather_effect(readings: DataFrame, nights: DataFrame) -> DataFrame:
    """Stays a night that each degree brings, per hotel, with the season taken out.

    ``readings`` has ``hotel_id``, ``night`` and ``avg_tmpr_c``, ``nights`` has
    ``hotel_id``, ``night`` and ``stays``; a night without stays counts 0.
    Both values are compared with their mean over the hotel's days of the same
    month, so neither the season nor growth over the years plays a part. Where
    the temperature never varies within a month, there is no effect to measure.
    """
    month = Window.partitionBy("hotel_id", F.trunc("night", "month"))

    def deviation(name: str):
        # Equal values deviate by exactly 0, whatever their mean is rounded to.
        varies = F.min(name).over(month) != F.max(name).over(month)
        return F.when(varies, F.col(name) - F.avg(name).over(month)).otherwise(F.lit(0.0))

    days = (readings.join(nights.select("hotel_id", "night", "stays"), ["hotel_id", "night"], "left").fillna(0, ["stays"])
            .select("hotel_id", deviation("avg_tmpr_c").alias("warmer"), deviation("stays").alias("more")))
    sums = days.groupBy("hotel_id").agg(
        F.count("*").alias("days"), F.sum(F.col("warmer") * F.col("more")).alias("both"),
        F.sum(F.col("warmer") * F.col("warmer")).alias("heat"), F.sum(F.col("more") * F.col("more")).alias("demand"))
    correlation = F.try_divide("both", F.sqrt("heat") * F.sqrt("demand"))
    return sums.select("hotel_id", "days", F.try_divide("both", "heat").alias("stays_per_degree"),
                       F.when(correlation.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"))
