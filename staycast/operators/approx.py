"""Sketches and samples over bookings.

All of these are single aggregates or filters: sketches merge map-side,
so a hotel holding a large share of the rows costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.dates import lenient_date
from staycast.schemas import BOOKING_RECORD_COLUMNS


def approx_distinct_users(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per hotel and check-in year: exact bookings and a HyperLogLog++ estimate of distinct users.

    ``rsd`` is the sketch's relative standard deviation (0.01 keeps nearly
    every group within a few percent of the exact count).
    """
    ci = lenient_date("srch_ci")
    rows = records.where(F.col("hotel_id").isNotNull() & F.col("user_id").isNotNull() & ci.isNotNull())
    return rows.groupBy("hotel_id", F.year(ci).alias("year")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("users_est"))


def approx_stay_quantiles(stays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per hotel: stays of 1-30 nights, and approximate median and 90th percentile of their length.

    ``percentile_approx`` keeps a mergeable summary per hotel; its rank
    error is at most 1/``accuracy`` of the group.
    """
    s = stays.where(F.col("durationOfStay").between(1, 30))
    q = F.percentile_approx("durationOfStay", [0.5, 0.9], accuracy)
    return s.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("stays"), q.alias("_q")).select(
        "hotel_id", "stays", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def stay_length_quantiles(classified: DataFrame, warm: DataFrame,
                          quantiles: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Per hotel: warm stays of 1-30 nights and exact quantiles of their length.

    A stay length takes at most 30 values, so each hotel's histogram has at
    most 30 bins: bookings are counted per (join key, hotel, nights) before
    the semi-join with the warm keys, the bins are summed per hotel, and the
    q-quantile is the smallest length whose cumulative count reaches q of
    the hotel's stays. Exact, and cheaper than a sketch; the window runs over
    at most 30 rows per hotel.
    """
    rows = classified.where(F.col("durationOfStay").between(1, 30))
    pre = rows.groupBy("key", "hotel_id", "durationOfStay").agg(F.count(F.lit(1)).alias("_n"))
    bins = (pre.join(warm.select("key"), "key", "left_semi")
            .groupBy("hotel_id", "durationOfStay").agg(F.sum("_n").alias("_n")))
    upto = Window.partitionBy("hotel_id").orderBy("durationOfStay").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("hotel_id")
    cum = bins.select("hotel_id", "durationOfStay", F.sum("_n").over(upto).alias("_cum"),
                      F.sum("_n").over(whole).alias("_total"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    # Compare in integers (parts per million) so 0.9 x 10 is exactly 9.
    aggs = [F.min(F.when(F.col("_cum") * F.lit(1_000_000) >= F.lit(int(round(q * 1_000_000))) * F.col("_total"),
                         F.col("durationOfStay"))).cast("int").alias(n)
            for q, n in zip(quantiles, names)]
    return cum.groupBy("hotel_id").agg(F.max("_total").cast("long").alias("stays"), *aggs)


def heavy_hotels(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Hotels holding at least ``min_share`` of all bookings with a hotel.

    Counts per hotel are exact (a map-side-combined count, cheaper than a
    sketch at this cardinality); the total is the sum of these counts.
    """
    counts = (records.where(F.col("hotel_id").isNotNull()).groupBy("hotel_id")
              .agg(F.count(F.lit(1)).alias("bookings_est")))
    total = counts.agg(F.sum("bookings_est")).scalar()
    return counts.where(F.col("bookings_est") >= F.lit(min_share) * total).select(
        "hotel_id", "bookings_est", (F.col("bookings_est") / total).alias("share_est"))


def sample_rows(records: DataFrame, fraction: float = 0.01, seed: int = 42,
                columns: list[str] | None = None) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of its content and ``seed``.

    Copies of a row are kept or dropped together and a rerun with the same
    seed returns the same rows.
    """
    cols = columns or BOOKING_RECORD_COLUMNS
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    unit = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return records.where(unit < F.lit(float(fraction)))
