"""Hotel reports: what is searched for, who stays when, and how saved profiles changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.stays import stay_length, stay_type
from staycast.operators.bookings import split_valid
from staycast.schemas import COUNTERS, PROFILE_KEY, STAY_TYPES


def booking_funnel(records: DataFrame, near: float = 100.0, far: float = 1000.0) -> DataFrame:
    """Searches per hotel, distance band and package flag, with the stay types they ask for.

    Distances below ``near`` are near, from ``far`` on far; null, NaN and
    negative ones are unknown. Repeats of an id count once.
    """
    km = F.col("orig_destination_distance")
    band = (F.when(km.isNull() | F.isnan(km) | (km < 0), "unknown").when(km < near, "near")
            .when(km < far, "middle").otherwise("far"))
    searches = (records.where(F.col("hotel_id").isNotNull())
                .select("id", "hotel_id", band.alias("distance_band"), "is_package",
                        stay_type(stay_length("srch_ci", "srch_co")).alias("stay_type")).dropDuplicates(["id"]))
    return searches.groupBy("hotel_id", "distance_band", "is_package").agg(
        F.count("*").alias("searches"), *[F.count_if(F.col("stay_type") == t.label).alias(t.counter) for t in STAY_TYPES])


def night_counts(records: DataFrame) -> DataFrame:
    """Stays, arrivals, rooms and guests per hotel and night.

    Only valid bookings count, each id once. Stays with the same dates are
    added up before they are spread over their nights.
    """
    def number(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    stays = split_valid(records)[0].dropDuplicates(["id"])
    alike = stays.groupBy("hotel_id", "ci_date", "co_date").agg(
        F.count("*").alias("stays"), F.sum(number("srch_rm_cnt")).alias("rooms"),
        F.sum(number("srch_adults_cnt") + number("srch_children_cnt")).alias("guests"))
    nights = alike.withColumn("night", F.explode(F.sequence("ci_date", F.date_sub("co_date", 1))))
    arrivals = F.when(F.col("night") == F.col("ci_date"), F.col("stays")).otherwise(0)
    return nights.groupBy("hotel_id", "night").agg(
        F.sum("stays").alias("stays"), F.sum(arrivals).alias("arrivals"), F.sum("rooms").alias("rooms"),
        F.sum("guests").alias("guests"))


def occupancy_calendar(records: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """The nights of ``night_counts`` beside the day's temperature.

    ``daily_weather`` has ``hotel_id``, ``wthr_date`` and ``avg_tmpr_c``.
    """
    weather = daily_weather.select("hotel_id", F.col("wthr_date").alias("night"), "avg_tmpr_c")
    return night_counts(records).join(weather, ["hotel_id", "night"], "left")


def snapshot_diff(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Keys whose saved profile was added, removed or changed, with count differences and both labels.

    Both snapshots are grouped together by key, which needs one shuffle and no join.
    """
    both = earlier.withColumn("side", F.lit(-1)).unionByName(later.withColumn("side", F.lit(1)))
    old, new = F.col("side") == -1, F.col("side") == 1
    diffs = {c: c.replace("_cnt", "_diff") for c in COUNTERS}
    keys = both.groupBy(*PROFILE_KEY).agg(
        F.when(F.count_if(old) == 0, "added").when(F.count_if(new) == 0, "removed").otherwise("changed").alias("change"),
        *[F.sum(F.col(c).cast("bigint") * F.col("side")).alias(d) for c, d in diffs.items()],
        F.max(F.when(old, F.col("most_popular_stay_type"))).alias("old_label"),
        F.max(F.when(new, F.col("most_popular_stay_type"))).alias("new_label"))
    moved = F.greatest(*[F.abs(d) for d in diffs.values()]) != 0
    return keys.where((F.col("change") != "changed") | moved | ~F.col("old_label").eqNullSafe(F.col("new_label")))
