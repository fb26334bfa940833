"""Arrival-order checks on the booking feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.dates import booking_time
from staycast.operators.scan import Running, blocked_running


def booking_times(records: DataFrame) -> DataFrame:
    """Id and booking time of the records that have both, one row per id."""
    return (records.select("id", booking_time("date_time").alias("date_time"))
            .where(F.col("date_time").isNotNull() & F.col("id").isNotNull())
            .dropDuplicates(["id"]))


def running_by_id(rows: DataFrame, specs: list[Running], block_rows: int = 1_000_000,
                  ids: DataFrame | None = None) -> DataFrame:
    """Running values over smaller ids, per block of ids plus a small prefix over the blocks.

    No task sees the whole feed. Blocks are as wide as ``block_rows`` ids take
    on average, so the number of blocks follows the number of rows, however
    sparse the ids are. ``ids`` is a cheaper table to take their range from.
    """
    span = (rows if ids is None else ids).agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("id").alias("rows")).first()
    width = max((span["high"] - span["low"] + 1) * block_rows // span["rows"], 1) if span["rows"] else 1
    blocks = rows.withColumn("_block", F.expr(f"floor(id / {float(width)}D)"))
    return blocked_running(blocks, [], "_block", ["id"], specs, inclusive=False)


def late_bookings(records: DataFrame, max_hours: float = 24.0, block_rows: int = 1_000_000) -> DataFrame:
    """Bookings whose booking time is over ``max_hours`` before an earlier id's.

    Arrival order is ascending id. ``high_water`` is the greatest valid
    booking time among smaller ids. Repeats of an id count once.
    """
    hw = running_by_id(booking_times(records), [Running("high_water", "max", F.col("date_time"))], block_rows, records)
    lateness = (F.unix_micros("high_water") - F.unix_micros("date_time")) / F.lit(3_600_000_000.0)
    return (hw.withColumn("lateness_hours", lateness)
            .where(F.col("lateness_hours") > F.lit(float(max_hours)))
            .select("id", "date_time", "high_water", "lateness_hours"))
