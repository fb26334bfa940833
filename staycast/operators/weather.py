"""Weather-topic operators: decode, parse, reduce to the latest reading, filter.

The latest message per key is computed as a grouped ``max`` over a struct
ordered by (timestamp, offset, partition). That is an ordinary aggregate:
Spark combines it map-side before the shuffle, so a key holding a large
share of the topic costs one row per task instead of a hot sort, and the
same expression runs unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyspark.sql.types import MapType, StringType, StructType

from staycast.functions.dates import strict_date
from staycast.functions.weather import decode_text, json_kinds, json_object, strict_field
from staycast.schemas import HOTEL_PLACE_SCHEMA, WEATHER_VALUE_SCHEMA


def decode_messages(log: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, with create time and log position."""
    return log.select(
        "partition", "offset",
        decode_text("key").alias("key"),
        decode_text("value").alias("value"),
        "timestamp",
    )


WEATHER_FIELDS = tuple(WEATHER_VALUE_SCHEMA.fieldNames())


def parse_weather(messages: DataFrame, fields: tuple[str, ...] = WEATHER_FIELDS) -> DataFrame:
    """Parse decoded messages' JSON values into typed ``fields``; only those are converted.

    ``messages`` needs ``key`` and ``value`` text; the other columns are kept
    and ``value`` is replaced by the parsed fields. A value that is not one
    JSON object gives null in every field.
    """
    keep = [c for c in messages.columns if c != "value"]
    kinds = [f for f in (*WEATHER_VALUE_SCHEMA, *HOTEL_PLACE_SCHEMA) if f.name in fields]
    parsed = messages.select(*keep, json_object("value", StructType(kinds)).alias("_w"), json_kinds("value").alias("_kinds"))
    return parsed.select(*keep, *[strict_field(f).alias(f.name) for f in kinds])


def hotel_directory(messages: DataFrame) -> DataFrame:
    """Name, address and place of every hotel, from its latest readable message.

    ``messages`` are decoded. A field that this message lacks is null; older
    messages do not fill it.
    """
    places = HOTEL_PLACE_SCHEMA.fieldNames()
    parsed = parse_weather(messages, ("Id", *places)).where(F.col("Id").isNotNull())
    return (latest_per_key(parsed, key="Id", carry=(*places, "timestamp"))
            .withColumnsRenamed({"Id": "hotel_id", "timestamp": "updated_at"}))


def latest_per_key(messages: DataFrame, key: str = "key",
                   order: tuple[str, ...] = ("timestamp", "offset", "partition"),
                   carry: tuple[str, ...] = ("value", "timestamp")) -> DataFrame:
    """Keep, per key, the message greatest by ``order`` (later columns break ties).

    All null keys form one group. Works on batch and streaming input.
    """
    fields = list(dict.fromkeys(list(order) + list(carry)))
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_m")
    return messages.groupBy(key).agg(best).select(key, *[F.col(f"_m.{c}").alias(c) for c in carry])


def latest_weather(log: DataFrame) -> DataFrame:
    """The latest weather message per key text: key, value and timestamp."""
    return latest_per_key(decode_messages(log))


def warm_keys(latest: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Keys whose latest reading is above ``threshold`` degrees Celsius.

    ``latest`` has key and value text. A null, missing, quoted or broken
    temperature is not warm; NaN compares above every number, so it is.
    """
    parsed = parse_weather(latest.select("key", "value"))
    return parsed.where(F.col("avg_tmpr_c") > F.lit(threshold)).select(
        "key", "Id", "wthr_date", "avg_tmpr_c")


def latest_readings(log: DataFrame, fields: tuple[str, ...] = WEATHER_FIELDS) -> DataFrame:
    """The latest message per key, parsed: key plus the weather ``fields``.

    Values are parsed before the reduction, so the shuffle carries the few
    typed fields instead of whole JSON documents (addresses can run to
    kilobytes); asking for fewer fields lets Spark parse only those. Equal
    to parsing ``latest_weather(log)``.
    """
    parsed = parse_weather(decode_messages(log), tuple(fields))
    return latest_per_key(parsed, carry=tuple(fields))


def warm_weather_keys(log: DataFrame, threshold: float = 0.0,
                      fields: tuple[str, ...] = ("Id", "wthr_date", "avg_tmpr_c")) -> DataFrame:
    """Warm keys of a weather log: reduce to the latest message first, then filter.

    Returns ``key`` and ``fields`` (which must include ``avg_tmpr_c``).
    """
    latest = latest_readings(log, fields)
    return latest.where(F.col("avg_tmpr_c") > F.lit(threshold)).select("key", *fields)


# Reasons a weather message is quarantined, in the order they are checked.
WEATHER_QUARANTINE_REASONS = (
    "null_key", "null_value", "bad_json", "no_id", "bad_date", "key_mismatch",
    "no_temperature", "bad_temperature",
)


def validate_weather(messages: DataFrame) -> DataFrame:
    """Tag decoded messages with the first rule they break, plus typed fields.

    Adds ``reason`` (null when valid), ``hotel_id``, ``wthr_date`` (a date)
    and ``avg_tmpr_c``; each typed field is set only when it passes its own
    rule. The value is read twice: once as a map of raw field texts, which
    tells a JSON object apart from broken text and a missing field apart
    from one of the wrong kind, and once with the typed schema.
    """
    typed = {f.name: strict_field(f) for f in WEATHER_VALUE_SCHEMA}
    m = (messages.withColumn("_raw", json_object("value", MapType(StringType(), StringType())))
         .withColumn("_w", json_object("value", WEATHER_VALUE_SCHEMA)).withColumn("_kinds", json_kinds("value"))
         .withColumn("_w", F.struct(*[typed[n].alias(n) for n in ("Id", "wthr_date", "avg_tmpr_c")])))
    is_object = F.col("_raw").isNotNull()
    hid = F.col("_w.Id")
    date_text = F.col("_w.wthr_date")
    date = strict_date(date_text)
    tmp = F.col("_w.avg_tmpr_c")
    has_tmp_field = F.col("_raw").getItem("avg_tmpr_c").isNotNull()
    finite = tmp.isNotNull() & ~F.isnan(tmp) & (F.abs(tmp) != F.lit(float("inf")))
    expected_key = F.concat(hid.cast("string"), F.lit("/"), date_text)
    reason = (F.when(F.col("key").isNull(), "null_key")
              .when(F.col("value").isNull(), "null_value")
              .when(~is_object, "bad_json")
              .when(hid.isNull(), "no_id")
              .when(date.isNull(), "bad_date")
              .when(F.col("key") != expected_key, "key_mismatch")
              .when(~has_tmp_field, "no_temperature")
              .when(~finite, "bad_temperature"))
    ok = is_object
    return m.select(
        *[c for c in messages.columns],
        reason.alias("reason"),
        F.when(ok, hid).alias("hotel_id"),
        F.when(ok, date).alias("wthr_date"),
        F.when(ok & finite, tmp).alias("avg_tmpr_c"),
    )


def weather_status(log: DataFrame) -> DataFrame:
    """Every message of a log, validated, with ``status`` 'valid' or 'quarantined'.

    Quarantined rows keep the message's raw key and value bytes
    (``raw_key``, ``raw_value``); valid rows leave them null, so one write
    partitioned by ``status`` lands both tables in a single pass.
    """
    decoded = log.select("partition", "offset", "timestamp",
                         F.col("key").alias("raw_key"), F.col("value").alias("raw_value"),
                         decode_text("key").alias("key"), decode_text("value").alias("value"))
    v = validate_weather(decoded)
    bad = F.col("reason").isNotNull()
    return v.select(
        "partition", "offset", "key", "reason", "hotel_id", "wthr_date", "avg_tmpr_c", "timestamp",
        F.when(bad, F.col("raw_key")).alias("raw_key"), F.when(bad, F.col("raw_value")).alias("raw_value"),
        F.when(bad, F.lit("quarantined")).otherwise(F.lit("valid")).alias("status"))


def key_mismatches(messages: DataFrame) -> DataFrame:
    """Messages whose key differs from ``<Id>/<wthr_date>`` inside their value (exact text)."""
    parsed = parse_weather(messages)
    expected = F.concat(F.col("Id").cast("string"), F.lit("/"), F.col("wthr_date"))
    return parsed.where(F.col("key").isNotNull() & F.col("Id").isNotNull()
                        & F.col("wthr_date").isNotNull() & (F.col("key") != expected)).select(
        "partition", "offset", "key", "Id", "wthr_date")


def key_history(messages: DataFrame) -> DataFrame:
    """Per non-null key: messages, distinct values, retries, first and last time,
    and whether latest-by-offset disagrees with latest-by-time.

    Retries are counted as messages minus distinct (value, timestamp) pairs,
    from a map-side-combined pre-aggregation on (key, value, timestamp), so
    no key's messages are gathered in one place.
    """
    m = messages.where(F.col("key").isNotNull())
    pairs = (m.groupBy("key", "value", "timestamp")
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.max(F.struct("partition", "offset")).alias("_pos"),
                  F.max(F.struct("offset", "partition")).alias("_ord")))
    by_time = F.max(F.struct(F.col("timestamp"), F.col("_ord.offset"), F.col("_ord.partition"),
                             F.col("value"))).getField("value")
    by_offset = F.max(F.struct(F.col("_pos.partition"), F.col("_pos.offset"),
                               F.col("value"))).getField("value")
    agg = pairs.groupBy("key").agg(
        F.sum("_n").alias("messages"),
        F.count_distinct("value").alias("distinct_values"),
        F.count(F.lit(1)).alias("_pairs"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        by_time.alias("_v_time"),
        by_offset.alias("_v_offset"),
    )
    return agg.select(
        "key", F.col("messages").cast("long"), F.col("distinct_values").cast("long"),
        (F.col("messages") - F.col("_pairs")).cast("long").alias("retries"),
        "first_ts", "last_ts",
        (~F.col("_v_time").eqNullSafe(F.col("_v_offset"))).alias("offset_disagrees"))


def usable_readings(latest: DataFrame) -> DataFrame:
    """Latest readings with a hotel id and a real ``yyyy-MM-dd`` date.

    ``latest`` is the output of ``latest_readings``. Adds ``hotel_id``,
    ``date`` and ``finite_c`` (the temperature when it is a finite number).
    """
    date = strict_date("wthr_date")
    tmp = F.col("avg_tmpr_c")
    finite = F.when(tmp.isNotNull() & ~F.isnan(tmp) & (F.abs(tmp) != F.lit(float("inf"))), tmp)
    return (latest.select("key", F.col("Id").alias("hotel_id"), "wthr_date", date.alias("date"),
                          finite.alias("finite_c"))
            .where(F.col("hotel_id").isNotNull() & F.col("date").isNotNull()))


def hotel_weather_coverage(latest: DataFrame) -> DataFrame:
    """Per hotel and year: weather days, usable days, warm days and reading range."""
    r = usable_readings(latest)
    return r.groupBy("hotel_id", F.year("date").alias("year")).agg(
        F.count_distinct("date").alias("days"),
        F.count_distinct(F.when(F.col("finite_c").isNotNull(), F.col("date"))).alias("reading_days"),
        F.count_distinct(F.when(F.col("finite_c") > 0, F.col("date"))).alias("warm_days"),
        F.min("finite_c").alias("min_c"), F.max("finite_c").alias("max_c"), F.avg("finite_c").alias("avg_c"))


def hotel_monthly_temperature(latest: DataFrame) -> DataFrame:
    """Monthly mean, lowest, highest temperature and warm share per hotel."""
    r = usable_readings(latest).where(F.col("finite_c").isNotNull())
    return r.groupBy("hotel_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("finite_c").alias("avg_c"), F.min("finite_c").alias("min_c"), F.max("finite_c").alias("max_c"),
        (F.count_if(F.col("finite_c") > 0) / F.count(F.lit(1))).alias("warm_share"))


def _hotel_days(hotels: DataFrame, start: str, end: str) -> DataFrame:
    """One row per hotel and calendar day from ``start`` to ``end`` inclusive.

    Each hotel row is expanded by a generator over the fixed date range, so
    the grid is built where the hotel rows are, without a join.
    """
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("interval 1 day"))
    return hotels.select("hotel_id", F.explode(days).alias("day"))


def _covered_days(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(hotels with a usable feed, covered hotel-days with their mean reading).

    Covered days take far more room in memory than in a file or shuffle, so
    the hint keeps Spark from sending them whole through the driver.
    """
    r = usable_readings(latest)
    hotels = r.select("hotel_id").distinct()
    covered = (r.where(F.col("finite_c").isNotNull())
               .groupBy("hotel_id", "date").agg(F.avg("finite_c").alias("reading")))
    return hotels, covered.hint("merge")


def missing_days(latest: DataFrame, start: str = "2016-01-01", end: str = "2017-12-31") -> DataFrame:
    """Hotel-days between ``start`` and ``end`` without a usable reading.

    Each hotel gets the days of the range (a bounded grid); the covered days
    are removed with an anti-join on (hotel, day).
    """
    hotels, covered = _covered_days(latest)
    grid = _hotel_days(hotels, start, end)
    return grid.join(covered.withColumnRenamed("date", "day"), ["hotel_id", "day"], "left_anti").select(
        "hotel_id", F.col("day").alias("missing_date"))


def gap_fill(latest: DataFrame, start: str = "2016-01-01", end: str = "2017-12-31") -> DataFrame:
    """Every hotel-day in range with its reading, carrying the last earlier one forward.

    The window runs per hotel over at most the days of the range, so its
    size is bounded by the calendar, not by the data.
    """
    hotels, covered = _covered_days(latest)
    grid = _hotel_days(hotels, start, end)
    # Readings before the range can be carried into it: seed with the last one.
    before = (covered.where(F.col("date") < F.lit(start).cast("date"))
              .groupBy("hotel_id").agg(F.max(F.struct("date", "reading")).alias("_b")))
    j = (grid.join(covered.withColumnRenamed("date", "day"), ["hotel_id", "day"], "left")
         .join(before, "hotel_id", "left"))
    w = Window.partitionBy("hotel_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    src = F.when(F.col("reading").isNotNull(), F.struct(F.col("day").alias("date"), F.col("reading")))
    carried = F.last(src, ignorenulls=True).over(w)
    j = j.withColumn("_c", F.coalesce(carried, F.col("_b")))
    return j.select(
        "hotel_id", F.col("day").alias("wthr_date"),
        F.col("_c.reading").alias("avg_tmpr_c"), F.col("_c.date").alias("source_date"),
        F.when(F.col("_c").isNotNull(), F.col("reading").isNull()).alias("filled"))


def outlier_readings(latest: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Readings more than ``threshold`` degrees from their hotel's median for that month.

    The exact median is aggregated per (hotel, calendar month); a group
    holds at most the month's days over the years in the feed.
    """
    r = usable_readings(latest).where(F.col("finite_c").isNotNull()).withColumn("month", F.month("date"))
    med = r.groupBy("hotel_id", "month").agg(F.median("finite_c").alias("median_c"))
    j = r.join(med, ["hotel_id", "month"])
    dev = F.col("finite_c") - F.col("median_c")
    return j.where(F.abs(dev) > threshold).select(
        "key", "hotel_id", F.col("date").alias("wthr_date"), F.col("finite_c").alias("avg_tmpr_c"),
        "median_c", dev.alias("deviation_c"))
