"""Weather enrichment of prepared bookings.

The join is an inner equi-join on the exact key text. The warm side holds
one row per key, so no booking is repeated. One hotel-day may hold a large
share of the bookings, so every key is split: a booking's part comes from a
hash of its row, and each weather row is copied once per part. Batch and
streaming plans are the same, and no broadcast is forced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.dates import lenient_date
from staycast.operators.bookings import prepare_bookings


KEY_PARTS = 8


def enrich_bookings(prepared: DataFrame, warm: DataFrame, parts: int = KEY_PARTS) -> DataFrame:
    """Attach the warm check-in temperature; bookings without a warm key drop out.

    Every key is joined in ``parts`` parts. A recomputed task finds the same
    part for the same row.
    """
    part = F.pmod(F.xxhash64(*prepared.columns), F.lit(parts)).cast("int")
    copies = warm.select("key", "avg_tmpr_c", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))
    return prepared.withColumn("_part", part).join(copies, ["key", "_part"]).select(*prepared.columns, "avg_tmpr_c")


def weather_join_coverage(bookings: DataFrame, latest: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Per hotel and check-in year: bookings that found any latest reading, a warm one, or none.

    ``latest`` has one row per key with ``avg_tmpr_c``. Bookings are counted
    per (join key, hotel, year) first, so a hot hotel-day reaches the join as
    a few rows; one left join then flags each count as matched and warm.
    """
    prepared = prepare_bookings(bookings.where(F.col("hotel_id").isNotNull()), year=None)
    rows = prepared.select("hotel_id", F.year(lenient_date("srch_ci")).alias("year"), "key")
    per_key = rows.groupBy("key", "hotel_id", "year").agg(F.count(F.lit(1)).alias("_n"))
    flags = latest.where(F.col("key").isNotNull()).select(
        "key", F.lit(True).alias("_matched"), (F.col("avg_tmpr_c") > F.lit(threshold)).alias("_warm"))
    flagged = per_key.join(flags, "key", "left")
    n = F.col("_n")
    return (flagged.groupBy("hotel_id", "year")
            .agg(F.sum(n).alias("bookings"),
                 F.coalesce(F.sum(F.when(F.col("_matched"), n)), F.lit(0)).alias("matched"),
                 F.coalesce(F.sum(F.when(F.col("_warm"), n)), F.lit(0)).alias("warm"))
            .withColumn("unmatched", F.col("bookings") - F.col("matched")))
