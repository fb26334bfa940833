"""The stay-profile update as a Structured Streaming query.

Booking files stream in; each micro-batch's warm-day stays update running
per-key deltas (a native streaming aggregate: partial aggregation before
the shuffle, one state row per key); each touched key is then folded with
its frozen baseline (``operators.update.fold_deltas``) and written to
``<root>/<batchId>``. Because the deltas are counts and maxima, the final
profiles do not depend on how the input is split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType)

from staycast.functions.dates import booking_time
from staycast.operators.bookings import classify_stays, prepare_bookings
from staycast.operators.enrich import enrich_bookings
from staycast.operators.update import fold_deltas, fold_stays, stay_deltas
from staycast.schemas import COUNTERS, PROFILE_COLUMNS, PROFILE_KEY, PROFILE_SCHEMA, STAY_TYPES
from staycast.streaming.sinks import folder_writer, latest_rows, read_batches

UPDATED_PROFILE_COLUMNS = ["hotel_id", "withChildren", "batch_timestamp", *COUNTERS, "most_popular_stay_type"]
UPDATED_PROFILE_SCHEMA = StructType(
    [StructField("hotel_id", LongType()), StructField("withChildren", BooleanType()),
     StructField("batch_timestamp", TimestampType())]
    + [StructField(c, IntegerType()) for c in COUNTERS]
    + [StructField("most_popular_stay_type", StringType())])


def warm_stay_stream(bookings: DataFrame, warm: DataFrame, year: int = 2017,
                     zero_nights: str = "erroneous", keep: tuple[str, ...] = ()) -> DataFrame:
    """Streaming (or batch) bookings of ``year`` enriched with warm keys and classified."""
    return classify_stays(enrich_bookings(prepare_bookings(bookings, year, keep=keep), warm), zero_nights)


def with_batch_stamp(df: DataFrame, name: str = "batch_timestamp") -> DataFrame:
    """Stamp every row with its micro-batch's processing time."""
    return df.withColumn(name, F.current_timestamp())


def _stamp(df: DataFrame) -> DataFrame:
    return df.select("hotel_id", "withChildren", F.current_timestamp().alias("batch_timestamp"),
                     *COUNTERS, "most_popular_stay_type")


def start_profile_stream(stays: DataFrame, seeds_path: str, output_root: str, checkpoint: str,
                         cumulative: bool = True, tie: str = "rank", order_col: str | None = None,
                         trigger: dict | None = None, files_per_batch: int | None = None):
    """Start the profile-update query; returns the ``StreamingQuery``.

    ``stays`` is a streaming DataFrame of classified warm stays.
    ``cumulative=True`` accumulates over every micro-batch seen so far (state
    kept in ``checkpoint``); ``cumulative=False`` folds each micro-batch
    alone into the baseline and keeps no state. The baseline is read from
    ``seeds_path`` in every micro-batch, so it must be a frozen snapshot.
    """
    spark = stays.sparkSession
    trigger = trigger or {"availableNow": True}

    def seeds() -> DataFrame:
        return spark.read.schema(PROFILE_SCHEMA).parquet(seeds_path)

    if cumulative:
        deltas = stay_deltas(stays, order_col if tie == "arrival" else None)
        writer = folder_writer(output_root, lambda df, _: _stamp(fold_deltas(df, seeds(), tie)), files_per_batch)
        source = deltas.writeStream.outputMode("update")
    else:
        writer = folder_writer(output_root, lambda df, _: _stamp(fold_stays(df, seeds(), tie, order_col)),
                               files_per_batch)
        source = stays.writeStream.outputMode("append")
    return (source.foreachBatch(writer)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start())


def read_profile_batches(spark: SparkSession, output_root: str) -> DataFrame:
    """Every written micro-batch of updated profiles, with ``batch_id``."""
    return read_batches(spark, output_root, UPDATED_PROFILE_SCHEMA)


def current_profiles(spark: SparkSession, output_root: str) -> DataFrame:
    """Each key's row from the highest micro-batch: the profiles as of the last batch."""
    cols = [c for c in UPDATED_PROFILE_COLUMNS if c not in PROFILE_KEY]
    return latest_rows(read_profile_batches(spark, output_root), PROFILE_KEY, cols).select(*UPDATED_PROFILE_COLUMNS)


def with_booking_time(stays: DataFrame) -> DataFrame:
    """Stays that have a real booking time, with it; needs ``date_time``."""
    return stays.withColumn("booking_time", booking_time("date_time")).where(F.col("booking_time").isNotNull())


def expiring_session_stays(bookings: DataFrame, warm: DataFrame, year: int = 2017) -> DataFrame:
    """The warm stays of ``year`` that the expiring profile stream counts, with their booking time."""
    return with_booking_time(warm_stay_stream(bookings, warm, year, keep=("date_time",)))


def start_profile_table_stream(stays: DataFrame, seeds_path: str, root: str, checkpoint: str, trigger: dict | None = None):
    """Append every micro-batch's changed profiles; ``profile_table`` reads them over the baseline."""
    spark = stays.sparkSession

    def changed(df: DataFrame, _: int) -> DataFrame:
        return fold_deltas(df, spark.read.schema(PROFILE_SCHEMA).parquet(seeds_path), "rank")

    return (stay_deltas(stays).writeStream.outputMode("update").foreachBatch(folder_writer(root, changed))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def profile_table(spark: SparkSession, seeds_path: str, root: str) -> DataFrame:
    """One current profile per key: its newest change, or its baseline row if nothing changed."""
    seeds = spark.read.schema(PROFILE_SCHEMA).parquet(seeds_path).withColumn("batch_id", F.lit(-1).cast("bigint"))
    rows = seeds.unionByName(read_batches(spark, root, PROFILE_SCHEMA))
    return latest_rows(rows, PROFILE_KEY, [c for c in PROFILE_COLUMNS if c not in PROFILE_KEY]).select(*PROFILE_COLUMNS)
