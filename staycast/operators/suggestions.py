"""Hotels to suggest to each user, learned from what all users search.

Searches are factorised with implicit feedback: users and hotels get short
vectors whose product is high where a search is likely. Every user is then
compared with every hotel, in blocks of both; each pair of blocks is a task's
work of fixed size, and only the best few of each block go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.session import scratch_dir

BLOCK = 2048
PAIRS_PER_PART = 5_000_000
COLUMNS = "user_id bigint, rank int, hotel_id bigint, score double"


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _numbered(pairs: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``column``, numbered from 0 without gaps."""
    place = F.monotonically_increasing_id()
    # The written table fixes the places; its parts are few, so their running sum is a small job.
    rows = _written(pairs.select(column).distinct().withColumn("part", F.shiftright(place, 33))
                    .withColumn("at", place.bitwiseAND((1 << 33) - 1)), f"numbered-{column}")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("part").agg(F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    return _written(rows.join(starts, "part").select(column, (F.col("start") + F.col("at")).cast("int").alias(f"{column}_no")), column)


def _vector_blocks(vectors: DataFrame, numbers: DataFrame, column: str) -> DataFrame:
    """One row per ``BLOCK`` neighbouring numbers: ``<column>_block`` and ``<column>_rows`` (number, id, vector)."""
    row = F.struct("no", F.col(column).alias("id"), "features")
    return (vectors.select(F.col("id").alias("no"), "features").join(numbers.withColumnRenamed(f"{column}_no", "no"), "no")
            .groupBy(F.floor(F.col("no") / BLOCK).cast("int").alias(f"{column}_block"))
            .agg(F.array_sort(F.collect_list(row)).alias(f"{column}_rows")))


def _best_of_blocks(wanted: int):
    """The ``wanted`` best hotels of a block for each user of a block, without those already searched."""
    def unpacked(rows: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        number, own, vectors = (pc.struct_field(rows, name) for name in ("no", "id", "features"))
        return number.to_numpy(), own.to_numpy(), vectors.flatten().to_numpy().reshape(len(rows), -1).astype(np.float64)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                users, hotels, searched = (batch.column(k).slice(i, 1).flatten() for k in range(3))
                (user_no, user_id, tastes), (hotel_no, hotel_id, offers) = unpacked(users), unpacked(hotels)
                scores = tastes @ offers.T
                known = [pc.struct_field(searched, name).to_numpy() for name in ("user_id_no", "hotel_id_no")]
                scores[np.searchsorted(user_no, known[0]), np.searchsorted(hotel_no, known[1])] = -np.inf
                few = min(wanted, len(hotel_id))
                top = np.argpartition(-scores, few - 1, axis=1)[:, :few]
                values = np.take_along_axis(scores, top, axis=1)
                open_ = np.isfinite(values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(user_id, few)[open_.ravel()]), pa.array(hotel_id[top][open_]), pa.array(values[open_])],
                    ["user_id", "hotel_id", "score"])
    return best


def suggest_hotels(records: DataFrame, wanted: int = 10, rank: int = 8, rounds: int = 10, regularisation: float = 0.05,
                   confidence: float = 10.0, seed: int = 11) -> DataFrame:
    """The ``wanted`` best hotels for every user among those that others searched: ``user_id``, ``rank``, ``hotel_id``, ``score``.

    A user gets fewer only if fewer hotels are left. Rows without a user or
    hotel are left out; repeated searches count once, so a user with very many
    searches weighs no more than the hotels they differ in. Equal scores go
    by hotel id. Users and hotels are numbered as 32-bit integers.
    """
    from pyspark.ml.recommendation import ALS

    spark = records.sparkSession
    searches = _written(records.select("user_id", "hotel_id").dropna().distinct(), "searches")
    count = searches.count()
    if not count:
        return spark.createDataFrame([], COLUMNS)
    users, hotels = _numbered(searches, "user_id"), _numbered(searches, "hotel_id")
    pairs = _written(searches.join(users, "user_id").join(hotels, "hotel_id").select("user_id_no", "hotel_id_no"), "search-pairs")
    parts = 4 + count // PAIRS_PER_PART
    model = ALS(rank=rank, maxIter=rounds, regParam=regularisation, alpha=confidence, implicitPrefs=True, seed=seed,
                numUserBlocks=parts, numItemBlocks=parts, userCol="user_id_no", itemCol="hotel_id_no", ratingCol="searched",
                ).fit(pairs.withColumn("searched", F.lit(1.0)))

    hotel_blocks = _written(_vector_blocks(model.itemFactors, hotels, "hotel_id"), "hotel-vectors")
    user_blocks = _written(_vector_blocks(model.userFactors, users, "user_id"), "user-vectors")
    blocks = ["user_id_block", "hotel_id_block"]
    searched = pairs.groupBy(*[F.floor(F.col(f"{c}_no") / BLOCK).cast("int").alias(f"{c}_block") for c in ("user_id", "hotel_id")]).agg(
        F.collect_list(F.struct("user_id_no", "hotel_id_no")).alias("searched"))
    last = hotel_blocks.agg(F.max("hotel_id_block")).first()[0]
    best = (user_blocks.withColumn("hotel_id_block", F.explode(F.sequence(F.lit(0), F.lit(last))))
            .join(hotel_blocks, "hotel_id_block").join(searched, blocks, "left")
            .select("user_id_rows", "hotel_id_rows", "searched")
            .mapInArrow(_best_of_blocks(wanted), "user_id bigint, hotel_id bigint, score double"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "hotel_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)
            .select("user_id", "rank", "hotel_id", "score"))
