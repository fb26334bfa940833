"""Stay profiles and late-booking alerts that later input can still revise.

Both jobs keep compact tables of what they have read, write what a micro-batch
adds or changes to a folder of its own, and overwrite it when the micro-batch
is repeated, so a stop loses nothing and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staycast.functions.dates import lenient_date
from staycast.functions.stays import checked_int
from staycast.operators.audit import booking_times, running_by_id
from staycast.operators.bookings import classify_stays, prepare_bookings
from staycast.operators.profile import label_profiles, profile_total
from staycast.operators.scan import Running
from staycast.operators.weather import decode_messages, latest_per_key, parse_weather
from staycast.schemas import COUNTERS, STAY_TYPES
from staycast.streaming.sinks import batch_folder, latest_rows, read_batches

YEAR_PROFILE_KEY = ["year", "hotel_id", "withChildren"]
_GROUP = [T.StructField("year", T.IntegerType()), T.StructField("hotel_id", T.LongType()),
          T.StructField("withChildren", T.BooleanType())]
_STAYS = T.StructType([T.StructField("key", T.StringType()), *_GROUP, *[T.StructField(c, T.LongType()) for c in COUNTERS]])
_READINGS = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("avg_tmpr_c", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType())])
_PROFILES = T.StructType([*_GROUP, *[T.StructField(c, T.IntegerType()) for c in COUNTERS],
                          T.StructField("most_popular_stay_type", T.StringType())])
_TIMES = T.StructType([T.StructField("id", T.LongType()), T.StructField("date_time", T.TimestampType())])
_HIGHS = T.StructType([T.StructField("first_id", T.LongType()), T.StructField("high", T.LongType())])
_ALERTS = T.StructType([*_TIMES, T.StructField("high_water", T.TimestampType()),
                        T.StructField("lateness_hours", T.DoubleType())])


def start_live_profiles(bookings: DataFrame, log: DataFrame, root: str, checkpoint: str, threshold: float = 0.0,
                        trigger: dict | None = None):
    """Yearly warm-day profiles while bookings and weather both stream in.

    Every micro-batch appends its stays, counted per hotel-day, to
    ``<root>/stays``, where they wait whatever the weather, and each day's
    latest temperature to ``<root>/readings``. It then recounts the profiles
    whose days got stays or weather, so a correction moves stays in or out. A
    profile left without stays is written with zeros; ``live_profiles`` leaves
    it out.
    """
    spark = bookings.sparkSession

    def revise(df: DataFrame, batch_id: int) -> None:
        parsed = parse_weather(decode_messages(df.where("is_message")), ("avg_tmpr_c",))
        (latest_per_key(parsed, carry=tuple(_READINGS.fieldNames()[1:])).write.mode("overwrite")
         .parquet(batch_folder(f"{root}/readings", batch_id)))
        (df.where("not is_message").groupBy(F.col("day").alias("key"), *YEAR_PROFILE_KEY)
         .agg(*[F.count_if(F.col("stay_type") == t.label).alias(t.counter) for t in STAY_TYPES])
         .write.mode("overwrite").parquet(batch_folder(f"{root}/stays", batch_id)))

        stays, readings = (read_batches(spark, f"{root}/{name}", schema).where(F.col("batch_id") <= batch_id)
                           for name, schema in (("stays", _STAYS), ("readings", _READINGS)))
        own = F.col("batch_id") == batch_id
        changed = stays.where(own).select("key").union(readings.where(own).select("key")).distinct()
        touched = stays.join(changed, "key", "left_semi").select(*YEAR_PROFILE_KEY).distinct()
        latest = latest_per_key(readings, carry=("avg_tmpr_c",))
        warm = latest.where(F.col("avg_tmpr_c") > threshold).select("key", F.lit(1).alias("warm"))
        days = stays.join(touched, YEAR_PROFILE_KEY, "left_semi").groupBy("key", *YEAR_PROFILE_KEY).agg(
            *[F.sum(c).alias(c) for c in COUNTERS])
        counts = (days.join(warm, "key", "left")
                  .groupBy(*YEAR_PROFILE_KEY).agg(*[F.sum(F.col(c) * F.coalesce("warm", F.lit(0))).alias(c) for c in COUNTERS])
                  .select(*YEAR_PROFILE_KEY, *[checked_int(c, c).alias(c) for c in COUNTERS]))
        label_profiles(counts).write.mode("overwrite").parquet(batch_folder(f"{root}/profiles", batch_id))

    booked = classify_stays(prepare_bookings(bookings, None)).where("key is not null").select(
        F.lit(False).alias("is_message"), F.col("key").alias("day"), F.year(lenient_date("srch_ci")).alias("year"),
        "hotel_id", "withChildren", "stay_type")
    messages = log.select(F.lit(True).alias("is_message"), "key", "value", "partition", "offset", "timestamp")
    return (booked.unionByName(messages, allowMissingColumns=True).writeStream.foreachBatch(revise)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def live_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The newest profile of every year, hotel and children flag that has a counted stay."""
    written = read_batches(spark, f"{root}/profiles", _PROFILES)
    return latest_rows(written, YEAR_PROFILE_KEY, [*COUNTERS, "most_popular_stay_type"]).where(profile_total() > 0)


def start_late_alerts(records: DataFrame, root: str, checkpoint: str, max_hours: float = 24.0,
                      id_span: int = 1_000_000, trigger: dict | None = None):
    """An alert for each booking made over ``max_hours`` before one with a smaller id.

    ``<root>/times`` keeps the ids and times read, ``<root>/highs`` the newest
    time per ``id_span`` ids. A micro-batch reads back only the spans from its
    own smallest id on: earlier ones count through their newest time. Alerts
    already written are written again only if their ``high_water`` rose.
    """
    spark = records.sparkSession

    def alert(df: DataFrame, batch_id: int) -> None:
        booking_times(df).write.mode("overwrite").parquet(batch_folder(f"{root}/times", batch_id))
        own = spark.read.schema(_TIMES).parquet(batch_folder(f"{root}/times", batch_id))
        first_id = F.col("id") - F.pmod("id", F.lit(id_span))
        (own.groupBy(first_id.alias("first_id")).agg(F.max(F.unix_micros("date_time")).alias("high"))
         .write.mode("overwrite").parquet(batch_folder(f"{root}/highs", batch_id)))
        start = own.agg(F.min(first_id)).first()[0]
        if start is None:
            return
        so_far = F.col("batch_id") <= batch_id
        before = (read_batches(spark, f"{root}/highs", _HIGHS).where(so_far & (F.col("first_id") < start))
                  .agg(F.max("high")).first()[0])
        rows = (read_batches(spark, f"{root}/times", _TIMES).where(so_far & (F.col("id") >= start))
                .groupBy("id").agg(F.min(F.struct("batch_id", "date_time")).alias("first")).select("id", "first.*"))
        earlier = F.when(F.col("batch_id") < batch_id, F.col("date_time"))
        floor = F.timestamp_micros(F.lit(before).cast("bigint"))
        high, known = F.greatest("high_water", floor), F.greatest("known", floor)
        late = (F.unix_micros(high) - F.unix_micros("date_time")) / F.lit(3_600_000_000.0)
        (running_by_id(rows, [Running("high_water", "max", F.col("date_time")), Running("known", "max", earlier)])
         .where((late > max_hours) & ((F.col("batch_id") == batch_id) | known.isNull() | (high > known)))
         .select("id", "date_time", high.alias("high_water"), late.alias("lateness_hours"))
         .write.mode("overwrite").parquet(batch_folder(f"{root}/alerts", batch_id)))

    return (records.writeStream.foreachBatch(alert).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def late_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The last alert of each booking id."""
    return latest_rows(read_batches(spark, f"{root}/alerts", _ALERTS), ["id"], ["date_time", "high_water", "lateness_hours"])
