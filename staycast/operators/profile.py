"""Stay profiles: bucket counts per key and the most popular stay type.

All counts are conditional counts in one aggregate, so Spark combines them
map-side: a hotel holding a large share of the bookings costs one partial
row per task, not a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.stays import checked_int, most_popular_label
from staycast.schemas import COUNTERS, PROFILE_KEY, STAY_TYPES


def stay_counts(stays: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Count classified stays per key in the five buckets (32-bit, overflow fails).

    ``stays`` needs ``stay_type`` and the key columns (default hotel_id,
    withChildren). An empty bucket is 0; repeated rows count each time.
    """
    keys = keys or PROFILE_KEY
    aggs = [F.count_if(F.col("stay_type") == t.label).alias(t.counter) for t in STAY_TYPES]
    counted = stays.groupBy(*keys).agg(*aggs)
    return counted.select(*keys, *[checked_int(c, c).alias(c) for c in COUNTERS])


def warm_stay_counts(classified: DataFrame, warm: DataFrame, keys: list[str] | None = None,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """Counts of classified prepared bookings whose join key is in ``warm``, per ``keys``.

    Equal to ``stay_counts(enrich_bookings(...))`` but cheaper and immune to
    hot keys: bookings are first reduced per (join key, keys, stay type) -
    combined map-side, so a hotel-day holding a third of the feed leaves
    each task as at most a few rows - and only those reductions meet the
    weather side. ``by`` names columns of ``warm`` (one row per key) that
    join the grouping, such as a temperature band.
    """
    keys = keys or PROFILE_KEY
    pre = classified.groupBy("key", *keys, "stay_type").agg(F.count(F.lit(1)).alias("_n"))
    if by:
        joined = pre.join(warm.select("key", *by), "key", "inner")
    else:
        joined = pre.join(warm.select("key"), "key", "left_semi")
    aggs = [F.coalesce(F.sum(F.when(F.col("stay_type") == t.label, F.col("_n"))), F.lit(0)).alias(t.counter)
            for t in STAY_TYPES]
    counted = joined.groupBy(*by, *keys).agg(*aggs)
    return counted.select(*by, *keys, *[checked_int(c, c).alias(c) for c in COUNTERS])


def label_profiles(counts: DataFrame) -> DataFrame:
    """Add ``most_popular_stay_type`` by the batch label rule."""
    return counts.withColumn("most_popular_stay_type", most_popular_label())


def stay_profiles(stays: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Counts and label per key: the yearly profile of classified, enriched stays."""
    return label_profiles(stay_counts(stays, keys))


def relabel(baselines: DataFrame) -> DataFrame:
    """Recompute each saved profile's label and flag stored labels that differ."""
    return baselines.select(
        "hotel_id", "withChildren",
        most_popular_label().alias("most_popular_stay_type"),
        F.col("most_popular_stay_type").alias("stored_label"),
    ).withColumn("label_differs", F.coalesce(
        F.col("stored_label") != F.col("most_popular_stay_type"), F.lit(True)))


def profile_total() -> Column:
    """Sum of the five counters of a profile row, as a long."""
    total = None
    for c in COUNTERS:
        term = F.col(c).cast("long")
        total = term if total is None else total + term
    return total
