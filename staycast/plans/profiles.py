"""Booking preparation and stay-profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycast.functions.dates import lenient_date
from staycast.operators.bookings import classify_stays, prepare_bookings
from staycast.operators.enrich import enrich_bookings
from staycast.operators.profile import label_profiles, profile_total, relabel, warm_stay_counts
from staycast.operators.weather import latest_readings, warm_weather_keys
from staycast.plans import sql_fragments as Q
from staycast.plans.common import classified_bookings, tables, warm_keys_of
from staycast.schemas import COUNTERS, STAY_TYPES


def scan_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The booking files with the declared four-column schema."""
    return tables(spark, data_dir).bookings()


def prepare_bookings_2016(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Bookings checking in during ``year`` with children flag, stay length and join key."""
    return prepare_bookings(tables(spark, data_dir).bookings(), year)


def classify_stays_2016(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared 2016 bookings labelled with their stay type."""
    prepared = prepare_bookings(tables(spark, data_dir).bookings(), 2016)
    return classify_stays(prepared).select("hotel_id", "withChildren", "durationOfStay", "stay_type")


def classify_stays_zero_as_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``classify_stays_2016`` with the streaming rule: 0 nights is a Long Stay."""
    prepared = prepare_bookings(tables(spark, data_dir).bookings(), 2016)
    return classify_stays(prepared, zero_nights="long").select(
        "hotel_id", "withChildren", "durationOfStay", "stay_type")


def enrich_bookings_2016(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Prepared bookings of ``year`` with the warm check-in day's temperature."""
    t = tables(spark, data_dir)
    return enrich_bookings(prepare_bookings(t.bookings(), year), warm_weather_keys(t.weather_log(), fields=("avg_tmpr_c",)))


def stay_counts_2016(spark: SparkSession, data_dir: str) -> DataFrame:
    """2016 warm-day stays counted per hotel and children flag in five buckets."""
    t = tables(spark, data_dir)
    return warm_stay_counts(classified_bookings(t, 2016), warm_keys_of(t))


def stay_profile(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Warm-day stay profile of ``year``: counts and most popular stay type per key."""
    t = tables(spark, data_dir)
    return label_profiles(warm_stay_counts(classified_bookings(t, year), warm_keys_of(t)))


def stay_profile_2016(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline profile: 2016 warm-day stays per hotel and children flag."""
    return stay_profile(spark, data_dir, 2016)


def stay_profile_2017(spark: SparkSession, data_dir: str) -> DataFrame:
    """2017 warm-day stay profiles by the same rules as the baseline."""
    return stay_profile(spark, data_dir, 2017)


def most_popular_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved baselines relabelled from their counts, flagging stored labels that differ."""
    return relabel(tables(spark, data_dir).baselines())


def stay_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-day profiles for every check-in year, per year, hotel and children flag."""
    t = tables(spark, data_dir)
    stays = classified_bookings(t, None).withColumn("year", F.year(lenient_date("srch_ci")))
    return label_profiles(warm_stay_counts(stays, warm_keys_of(t), ["year", "hotel_id", "withChildren"]))


def stay_profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """2016 warm-day profiles per check-in month, hotel and children flag."""
    t = tables(spark, data_dir)
    stays = classified_bookings(t, 2016).withColumn("month", F.month(lenient_date("srch_ci")))
    return label_profiles(warm_stay_counts(stays, warm_keys_of(t), ["month", "hotel_id", "withChildren"]))


def profile_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """2016 against 2017 warm-day profiles: stay totals and labels per key.

    Both years come from one pass over the bookings (grouped by check-in
    year), then one conditional aggregate per key puts the years side by side.
    """
    by_year = stay_profile_by_year(spark, data_dir).where(F.col("year").isin(2016, 2017))
    rows = by_year.select("year", "hotel_id", "withChildren",
                          profile_total().alias("total"), "most_popular_stay_type")

    def of(year: int, c: str):
        return F.when(F.col("year") == year, F.col(c))

    side = rows.groupBy("hotel_id", "withChildren").agg(
        F.coalesce(F.sum(of(2016, "total")), F.lit(0)).cast("long").alias("total_2016"),
        F.coalesce(F.sum(of(2017, "total")), F.lit(0)).cast("long").alias("total_2017"),
        F.max(of(2016, "most_popular_stay_type")).alias("label_2016"),
        F.max(of(2017, "most_popular_stay_type")).alias("label_2017"))
    return side.withColumn("label_changed", F.col("label_2016") != F.col("label_2017"))


def warm_cold_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """2016 profiles on warm check-in days beside those on cold (finite, at most 0 °C) days."""
    t = tables(spark, data_dir)
    tmp = F.col("avg_tmpr_c")
    banded = latest_readings(t.weather_log(), ("avg_tmpr_c",)).select("key", F.when(tmp > 0, "warm")
                           .when((tmp <= 0) & (tmp != F.lit(float("-inf"))), "cold").alias("band"))
    banded = banded.where(F.col("band").isNotNull() & F.col("key").isNotNull())
    counts = warm_stay_counts(classified_bookings(t, 2016), banded, by=("band",))
    return label_profiles(counts)


def stay_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stay type: total 2016 warm stays, profiles it leads, hotels with any.

    The five types are unpivoted with a stack expression and aggregated once;
    a five-row list of types supplies rows for types with no profile at all.
    """
    prof = stay_profile_2016(spark, data_dir)
    stack = "stack(5, " + ", ".join(f"'{t.label}', {t.counter}" for t in STAY_TYPES) + ") as (stay_type, n)"
    long_form = prof.selectExpr("hotel_id", "most_popular_stay_type", stack)
    agg = long_form.groupBy("stay_type").agg(
        F.sum("n").cast("long").alias("stays"),
        F.count_if(F.col("most_popular_stay_type") == F.col("stay_type")).alias("leading_profiles"),
        F.count_distinct(F.when(F.col("n") > 0, F.col("hotel_id"))).alias("hotels"))
    types = spark.createDataFrame([(t.label,) for t in STAY_TYPES], "stay_type string")
    return types.join(agg, "stay_type", "left").select(
        "stay_type", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("stays", "leading_profiles", "hotels")])


def top_hotels_by_warm_stays(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` hotels with the most warm-day stays in 2016 and in 2017, ranked.

    The per-year ranking sees one row per hotel, and Spark keeps only the
    top ``n`` per year in each task before the final ranking.
    """
    by_year = stay_profile_by_year(spark, data_dir).where(F.col("year").isin(2016, 2017))
    per_hotel = by_year.groupBy("year", "hotel_id").agg(F.sum(profile_total()).alias("stays"))
    w = Window.partitionBy("year").orderBy(F.col("stays").desc(), F.col("hotel_id").asc())
    ranked = per_hotel.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("year", F.col("rank").cast("int"), "hotel_id", F.col("stays").cast("long"))


def checkin_temperature_by_stay_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, lowest and highest check-in temperature per hotel and stay type (2016 warm stays).

    Bookings are counted per (join key, hotel, stay type) first; each key has
    one temperature, so the mean is the count-weighted mean of those.
    """
    t = tables(spark, data_dir)
    pre = (classified_bookings(t, 2016).groupBy("key", "hotel_id", "stay_type")
           .agg(F.count(F.lit(1)).alias("_n")))
    joined = pre.join(warm_keys_of(t).select("key", "avg_tmpr_c"), "key", "inner")
    tmp = F.when(~F.isnan("avg_tmpr_c"), F.col("avg_tmpr_c"))
    weight = F.when(tmp.isNotNull(), F.col("_n"))
    return joined.groupBy("hotel_id", "stay_type").agg(
        F.sum("_n").alias("stays"),
        (F.sum(tmp * F.col("_n")) / F.sum(weight)).alias("avg_tmpr_c"),
        F.min(tmp).alias("min_tmpr_c"), F.max(tmp).alias("max_tmpr_c"))


# Reference SQL (DuckDB) of the jobs above, over the input tables.
SCAN_BOOKINGS_SQL = "SELECT srch_ci, srch_co, srch_children_cnt, hotel_id FROM hotel_bookings"

PREPARE_BOOKINGS_SQL = (
    Q.with_ctes(Q.BOOKINGS, Q.PREPARED)
    + "SELECT srch_ci, srch_co, srch_children_cnt, hotel_id, withChildren, durationOfStay, key "
      "FROM prep WHERE ci_year = 2016")

CLASSIFY_STAYS_SQL = (
    Q.with_ctes(Q.BOOKINGS, Q.PREPARED)
    + f"SELECT hotel_id, withChildren, durationOfStay, {Q.stay_type_sql()} AS stay_type "
      "FROM prep WHERE ci_year = 2016")

CLASSIFY_STAYS_ZERO_AS_LONG_SQL = (
    Q.with_ctes(Q.BOOKINGS, Q.PREPARED)
    + f"SELECT hotel_id, withChildren, durationOfStay, {Q.stay_type_sql(zero_as_long=True)} AS stay_type "
      "FROM prep WHERE ci_year = 2016")

ENRICH_BOOKINGS_SQL = (
    Q.with_ctes(*Q.BASE)
    + "SELECT srch_ci, srch_co, srch_children_cnt, hotel_id, withChildren, durationOfStay, key, avg_tmpr_c "
      "FROM stays WHERE ci_year = 2016")

STAY_COUNTS_SQL = (
    Q.with_ctes(*Q.BASE)
    + f"SELECT hotel_id, withChildren, {Q.COUNTS_SELECT} FROM stays WHERE ci_year = 2016 GROUP BY ALL")

STAY_PROFILE_2016_SQL = Q.profile_sql("ci_year = 2016")
STAY_PROFILE_2017_SQL = Q.profile_sql("ci_year = 2017")
STAY_PROFILE_BY_YEAR_SQL = (
    Q.profile_sql("true", "ci_year, hotel_id, withChildren", 'ci_year AS "year", * EXCLUDE (ci_year), '))
STAY_PROFILE_BY_MONTH_SQL = (
    Q.profile_sql("ci_year = 2016", "ci_month, hotel_id, withChildren", 'ci_month AS "month", * EXCLUDE (ci_month), '))

MOST_POPULAR_STAY_SQL = (
    "WITH b AS (SELECT * FROM stay_baselines), l AS (SELECT hotel_id, withChildren, "
    + Q.LABEL_SELECT + ", most_popular_stay_type AS stored_label FROM b) "
    "SELECT hotel_id, withChildren, most_popular_stay_type, stored_label, "
    "coalesce(stored_label <> most_popular_stay_type, true) AS label_differs FROM l")

CHECKIN_TEMPERATURE_BY_STAY_TYPE_SQL = (
    Q.with_ctes(*Q.BASE)
    + "SELECT hotel_id, stay_type, count(*) AS stays, "
      "avg(avg_tmpr_c) FILTER (WHERE NOT isnan(avg_tmpr_c)) AS avg_tmpr_c, "
      "min(avg_tmpr_c) FILTER (WHERE NOT isnan(avg_tmpr_c)) AS min_tmpr_c, "
      "max(avg_tmpr_c) FILTER (WHERE NOT isnan(avg_tmpr_c)) AS max_tmpr_c "
      "FROM stays WHERE ci_year = 2016 GROUP BY ALL")

TOP_HOTELS_BY_WARM_STAYS_SQL = (
    Q.with_ctes(*Q.BASE)
    + "SELECT \"year\", CAST(rnk AS INTEGER) AS \"rank\", hotel_id, stays FROM ("
      "SELECT ci_year AS \"year\", hotel_id, count(*) AS stays, "
      "row_number() OVER (PARTITION BY ci_year ORDER BY count(*) DESC, hotel_id) AS rnk "
      "FROM stays WHERE ci_year IN (2016, 2017) GROUP BY ci_year, hotel_id) WHERE rnk <= 10")

PROFILE_YEAR_OVER_YEAR_SQL = (
    Q.with_ctes(*Q.BASE, "p AS (SELECT ci_year, hotel_id, withChildren, count(*) AS total, "
                + Q.COUNTS_SELECT + " FROM stays WHERE ci_year IN (2016, 2017) GROUP BY ALL)",
                "l AS (SELECT *, " + Q.LABEL_SELECT + " FROM p)")
    + "SELECT coalesce(a.hotel_id, b.hotel_id) AS hotel_id, coalesce(a.withChildren, b.withChildren) AS withChildren, "
      "coalesce(a.total, 0) AS total_2016, coalesce(b.total, 0) AS total_2017, "
      "a.most_popular_stay_type AS label_2016, b.most_popular_stay_type AS label_2017, "
      "a.most_popular_stay_type <> b.most_popular_stay_type AS label_changed "
      "FROM (SELECT * FROM l WHERE ci_year = 2016) a FULL OUTER JOIN (SELECT * FROM l WHERE ci_year = 2017) b "
      "ON a.hotel_id = b.hotel_id AND a.withChildren = b.withChildren")

WARM_COLD_PROFILE_SQL = (
    Q.with_ctes(*Q.BASE[:-1],
                "banded AS (SELECT key, CASE WHEN avg_tmpr_c > 0 THEN 'warm' "
                "WHEN avg_tmpr_c <= 0 AND NOT isnan(avg_tmpr_c) THEN 'cold' END AS band FROM latest)",
                "bs AS (SELECT b.band, p.hotel_id, p.withChildren, " + Q.stay_type_sql() + " AS stay_type "
                "FROM prep p JOIN banded b ON p.key = b.key WHERE b.band IS NOT NULL AND p.ci_year = 2016)",
                "c AS (SELECT band, hotel_id, withChildren, " + Q.COUNTS_SELECT + " FROM bs GROUP BY ALL)")
    + "SELECT *, " + Q.LABEL_SELECT + " FROM c")

STAY_TYPE_SUMMARY_SQL = (
    Q.with_ctes(*Q.BASE,
                "p AS (SELECT hotel_id, withChildren, " + Q.COUNTS_SELECT + " FROM stays WHERE ci_year = 2016 GROUP BY ALL)",
                "l AS (SELECT *, " + Q.LABEL_SELECT + " FROM p)",
                "u AS (UNPIVOT l ON erroneous_data_cnt AS 'Erroneous', short_stay_cnt AS 'Short Stay', "
                "standard_stay_cnt AS 'Standard Stay', standard_extended_stay_cnt AS 'Standard Extended Stay', "
                "long_stay_cnt AS 'Long Stay' INTO NAME stay_type VALUE n)",
                "types(stay_type) AS (VALUES ('Erroneous'), ('Short Stay'), ('Standard Stay'), "
                "('Standard Extended Stay'), ('Long Stay'))")
    + "SELECT t.stay_type, coalesce(sum(u.n), 0)::BIGINT AS stays, "
      "count(u.hotel_id) FILTER (WHERE u.most_popular_stay_type = t.stay_type) AS leading_profiles, "
      "count(DISTINCT u.hotel_id) FILTER (WHERE u.n > 0) AS hotels "
      "FROM types t LEFT JOIN u ON u.stay_type = t.stay_type GROUP BY t.stay_type")


def stay_profile_by_channel(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Warm-day stay profiles of ``year`` per marketing channel and mobile flag.

    Shows which channels and devices bring long or short stays; the same
    counts and label rule as the hotel profiles, grouped by channel instead.
    """
    t = tables(spark, data_dir)
    stays = classified_bookings(t, year, keep=("channel", "is_mobile"))
    return label_profiles(warm_stay_counts(stays, warm_keys_of(t), ["channel", "is_mobile", "withChildren"]))


STAY_PROFILE_BY_CHANNEL_SQL = (
    Q.with_ctes(*Q.BASE[:-2],
                Q.PREPARED.replace("SELECT id, srch_ci", "SELECT id, channel, is_mobile, srch_ci"),
                Q.BASE[-1],
                "c AS (SELECT channel, is_mobile, withChildren, " + Q.COUNTS_SELECT
                + " FROM stays WHERE ci_year = 2016 GROUP BY ALL)")
    + "SELECT *, " + Q.LABEL_SELECT + " FROM c")


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved baselines against the 2016 profile recomputed from bookings and weather.

    One row per (hotel_id, withChildren) in either: both totals (0 when the
    side has no row), both labels, and flags for differing counts (any of
    the five) and labels. Shows whether a saved baseline still agrees with
    the feed it was built from.
    """
    t = tables(spark, data_dir)
    saved = t.baselines().select(
        "hotel_id", "withChildren", profile_total().alias("saved_total"),
        F.array(*[F.col(c) for c in COUNTERS]).alias("_saved"), F.col("most_popular_stay_type").alias("saved_label"))
    fresh = stay_profile(spark, data_dir, 2016).select(
        "hotel_id", "withChildren", profile_total().alias("recomputed_total"),
        F.array(*[F.col(c) for c in COUNTERS]).alias("_fresh"),
        F.col("most_popular_stay_type").alias("recomputed_label"))
    j = saved.join(fresh, ["hotel_id", "withChildren"], "full_outer")
    return j.select(
        "hotel_id", "withChildren",
        F.coalesce("saved_total", F.lit(0)).cast("long").alias("saved_total"),
        F.coalesce("recomputed_total", F.lit(0)).cast("long").alias("recomputed_total"),
        "saved_label", "recomputed_label",
        (~F.col("_saved").eqNullSafe(F.col("_fresh"))).alias("counts_differ"),
        (~F.col("saved_label").eqNullSafe(F.col("recomputed_label"))).alias("label_differs"))


BASELINE_DRIFT_SQL = (
    "WITH fresh AS (" + STAY_PROFILE_2016_SQL + ") "
    "SELECT coalesce(s.hotel_id, f.hotel_id) AS hotel_id, coalesce(s.withChildren, f.withChildren) AS withChildren, "
    "coalesce(CAST(s.erroneous_data_cnt AS BIGINT) + s.short_stay_cnt + s.standard_stay_cnt "
    "+ s.standard_extended_stay_cnt + s.long_stay_cnt, 0) AS saved_total, "
    "coalesce(CAST(f.erroneous_data_cnt AS BIGINT) + f.short_stay_cnt + f.standard_stay_cnt "
    "+ f.standard_extended_stay_cnt + f.long_stay_cnt, 0) AS recomputed_total, "
    "s.most_popular_stay_type AS saved_label, f.most_popular_stay_type AS recomputed_label, "
    "[s.erroneous_data_cnt, s.short_stay_cnt, s.standard_stay_cnt, s.standard_extended_stay_cnt, s.long_stay_cnt] "
    "IS DISTINCT FROM [f.erroneous_data_cnt, f.short_stay_cnt, f.standard_stay_cnt, f.standard_extended_stay_cnt, "
    "f.long_stay_cnt] AS counts_differ, "
    "s.most_popular_stay_type IS DISTINCT FROM f.most_popular_stay_type AS label_differs "
    "FROM stay_baselines s FULL OUTER JOIN fresh f ON s.hotel_id = f.hotel_id AND s.withChildren = f.withChildren")
