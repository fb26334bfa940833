"""Stay-type mix per hotel: clustering and a yearly demand forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.dates import lenient_date
from staycast.functions.stays import stay_length, stay_type
from staycast.schemas import STAY_TYPES


def hotel_stay_mix(records: DataFrame) -> DataFrame:
    """Per hotel: bookings with a check-in date and the share of each stay type.

    Re-delivered copies count once. Share columns are ``share_<counter>``.
    """
    rows = (records.where(F.col("hotel_id").isNotNull() & lenient_date("srch_ci").isNotNull())
            .dropDuplicates(["id"])
            .withColumn("stay_type", stay_type(stay_length())))
    aggs = [F.count_if(F.col("stay_type") == t.label).alias(t.counter) for t in STAY_TYPES]
    counts = rows.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("bookings"), *aggs)
    return counts.select("hotel_id", "bookings", *[
        (F.col(t.counter) / F.col("bookings")).alias(f"share_{t.counter}") for t in STAY_TYPES])


def stay_mix_clusters(records: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Cluster hotels by their stay-type shares with k-means (Spark ML).

    Adds ``cluster`` (0-based) and ``distance`` to the cluster centre. The
    fit runs distributed over the hotel rows, cached only while fitting;
    with fewer hotels than ``k`` there are fewer clusters.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    mix = hotel_stay_mix(records).cache()
    share_cols = [f"share_{t.counter}" for t in STAY_TYPES]
    features = VectorAssembler(inputCols=share_cols, outputCol="features").transform(mix)
    if mix.isEmpty():
        mix.unpersist()
        return mix.withColumn("cluster", F.lit(None).cast("int")).withColumn("distance", F.lit(None).cast("double"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(features)
    mix.unpersist()
    centers = model.clusterCenters()
    out = model.transform(features)
    centre = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    sq = [F.pow(F.col(c) - centre[F.col("cluster")][i], 2) for i, c in enumerate(share_cols)]
    diff = sum(sq[1:], sq[0])
    return out.select("hotel_id", "bookings", *share_cols, F.col("cluster").cast("int"),
                      F.sqrt(diff).alias("distance"))


def complete_years(records: DataFrame) -> list[int]:
    """Check-in years with bookings in all twelve months: a handful, whatever the table's size."""
    day = lenient_date("srch_ci")
    months = records.where(day.isNotNull()).select(F.year(day).alias("year"), F.month(day).alias("month")).distinct()
    return sorted(r["year"] for r in months.groupBy("year").count().where("count = 12").select("year").collect())


def demand_forecast(records: DataFrame, train_years: tuple[int, ...] | None = None) -> DataFrame:
    """Forecast each hotel's bookings per stay type for the year after ``train_years``.

    By default every complete year in ``records`` is used; without any, all
    years up to the last are unusable and a ValueError says so.
    Fits a least-squares line through the yearly counts (years without
    bookings count as 0) from five running sums per (hotel, stay type), so
    it is one aggregate; one year of history forecasts that year's count.
    Forecasts are never negative.
    """
    years = sorted(int(y) for y in (train_years or complete_years(records)))
    if not years:
        raise ValueError("no year has bookings in all twelve months; name the years to learn from")
    target = years[-1] + 1
    ci = lenient_date("srch_ci")
    rows = (records.where(F.col("hotel_id").isNotNull() & ci.isNotNull())
            .dropDuplicates(["id"])
            .select("hotel_id", F.year(ci).alias("year"), stay_type(stay_length()).alias("stay_type"))
            .where(F.col("year").isin(*years)))
    yearly = rows.groupBy("hotel_id", "stay_type").agg(*[
        F.count_if(F.col("year") == y).cast("double").alias(f"y{y}") for y in years])
    n = float(len(years))
    sx = float(sum(years))
    sxx = float(sum(y * y for y in years))
    sy = sum((F.col(f"y{y}") for y in years[1:]), F.col(f"y{years[0]}"))
    sxy = sum((F.col(f"y{y}") * F.lit(float(y)) for y in years[1:]), F.col(f"y{years[0]}") * F.lit(float(years[0])))
    denom = n * sxx - sx * sx
    if denom == 0:
        fit = sy / F.lit(n)
        slope = F.lit(0.0)
    else:
        slope = (F.lit(n) * sxy - F.lit(sx) * sy) / F.lit(denom)
        intercept = (sy - slope * F.lit(sx)) / F.lit(n)
        fit = intercept + slope * F.lit(float(target))
    return yearly.select(
        "hotel_id", "stay_type", F.lit(target).alias("forecast_year"),
        *[F.col(f"y{y}").cast("long").alias(f"bookings_{y}") for y in years],
        slope.alias("trend_per_year"),
        F.greatest(fit, F.lit(0.0)).alias("forecast_bookings"))
