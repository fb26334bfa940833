"""Hotels as points on the globe, and as parts of cities and countries."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.stays import most_popular_label
from staycast.schemas import COUNTERS
from staycast.session import scratch_dir

EARTH_KM = 6371.0
LEVELS = {"hotel": ["country", "city", "hotel_id"], "city": ["country", "city"], "country": ["country"], "all": []}


def located(directory: DataFrame) -> DataFrame:
    """Hotels with a latitude and longitude on the globe, and their point ``x``, ``y``, ``z`` on a sphere of radius 1."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return (directory.where("latitude between -90 and 90 and longitude between -180 and 180")
            .select("hotel_id", "latitude", "longitude", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
                    F.sin(lat).alias("z")))


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance of two structs with ``latitude`` and ``longitude``."""
    def half_sine(name: str) -> Column:
        return F.pow(F.sin((F.radians(f"{a}.{name}") - F.radians(f"{b}.{name}")) / 2), 2)

    across = F.cos(F.radians(f"{a}.latitude")) * F.cos(F.radians(f"{b}.latitude")) * half_sine("longitude")
    return F.lit(2 * EARTH_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(half_sine("latitude") + across)))


def nearest_readings(missing: DataFrame, readings: DataFrame, directory: DataFrame) -> DataFrame:
    """For each missing hotel-day the nearest other hotel with a reading of that day.

    ``missing`` has ``hotel_id`` and ``missing_date``, ``readings`` has
    ``hotel_id``, ``wthr_date`` and ``avg_tmpr_c``. The globe lies in a grid of
    cubes. A hotel-day is joined with the readings in its own and the
    neighbouring cubes; whatever lies elsewhere is farther away than a cube's
    side. A reading nearer than that is the nearest one. The rest is tried
    again with cubes four times as wide, up to one for the whole globe. Equal
    distances go to the smaller id.

    Hotel-days repeat their hotel's columns, so their files are a small part of
    the size of their rows. Spark would take them for small tables and send
    them whole through the driver; the merge hints keep them spread.
    """
    spark, root = missing.sparkSession, scratch_dir(missing.sparkSession, "nearest-readings")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    places = written(located(directory), "places")
    place = F.struct("latitude", "longitude")
    sources = written(readings.hint("merge").join(places, "hotel_id").select(
        F.col("hotel_id").alias("source_hotel_id"), F.col("wthr_date").alias("missing_date"), "avg_tmpr_c", place.alias("there"),
        "x", "y", "z"), "sources")
    open_days = written(missing.hint("merge").join(places, "hotel_id").select("hotel_id", "missing_date", place.alias("here"), "x", "y", "z"), "open-0")
    # About one hotel to a cube, if they were spread evenly.
    side, found = min(1.0, math.sqrt(4 * math.pi / max(places.count(), 1))), []
    while True:
        whole = side > 2
        cell = [F.floor((F.col(c) + 1) / F.lit(side)) for c in "xyz"]
        around = [F.explode(F.array(*[c + i for i in ((0,) if whole else (-1, 0, 1))])) for c in cell]
        asked = open_days
        for name, near in zip("abc", around, strict=True):
            asked = asked.withColumn(name, near)
        held = sources.select("source_hotel_id", "missing_date", "avg_tmpr_c", "there", *[c.alias(n) for n, c in zip("abc", cell, strict=True)])
        candidate = F.struct(distance_km("here", "there").alias("distance_km"), "source_hotel_id", "avg_tmpr_c")
        best = (asked.drop("x", "y", "z").join(held.hint("merge"), ["missing_date", "a", "b", "c"]).where("source_hotel_id != hotel_id")
                .groupBy("hotel_id", "missing_date").agg(F.min(candidate).alias("best")))
        # The arc over a chord as long as a cube's side, a little less for rounding.
        reach = math.inf if whole else 2 * EARTH_KM * math.asin(side / 2) * 0.999_999
        found.append(written(best.where(F.col("best.distance_km") <= reach), f"found-{len(found)}"))
        if whole:
            break
        open_days = written(open_days.join(found[-1].select("hotel_id", "missing_date").hint("merge"), ["hotel_id", "missing_date"], "left_anti")
                            .select(open_days.columns), f"open-{len(found)}")
        side *= 4
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return missing.join(every.hint("merge"), ["hotel_id", "missing_date"], "left").select(
        "hotel_id", "missing_date", "best.source_hotel_id", "best.distance_km", "best.avg_tmpr_c")


def profiles_by_place(profiles: DataFrame, directory: DataFrame) -> DataFrame:
    """Stay profiles added up per hotel, city, country and over all, in one pass.

    Hotels without a city or country form a group of their own on each level.
    """
    rows = profiles.join(directory.select("hotel_id", "country", "city"), "hotel_id", "left")
    keys = ["country", "city", "hotel_id", "withChildren"]
    sets = [[*own, "withChildren"] for own in LEVELS.values()]
    # One bit per column that a level leaves out, the first column's highest.
    level = F.create_map(*[F.lit(x) for name, own in LEVELS.items()
                           for x in (sum(1 << (3 - i) for i, c in enumerate(keys[:3]) if c not in own), name)])
    summed = rows.groupingSets([[F.col(c) for c in own] for own in sets], *keys).agg(
        F.grouping_id().cast("int").alias("left_out"), *[F.sum(c).alias(c) for c in COUNTERS])
    return summed.select(level[F.col("left_out")].alias("level"), *keys, *COUNTERS, most_popular_label().alias("most_popular_stay_type"))
