"""Per-micro-batch Parquet output that a replay overwrites, and its read-back.

``foreachBatch`` may run a micro-batch twice after a failure; writing batch
``n`` to its own folder ``<root>/<n>`` with overwrite makes the replay
idempotent. Empty micro-batches write nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{int(batch_id)}"


def folder_writer(root: str, transform: Callable[[DataFrame, int], DataFrame] | None = None,
                  files_per_batch: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each non-empty micro-batch to ``<root>/<batchId>``.

    ``transform(batch_df, batch_id)`` shapes the rows first. The batch is
    persisted and counted, so it is computed exactly once whether or not it
    is written. ``files_per_batch`` coalesces the output when given.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if df.count() == 0:
                return
            out = transform(df, batch_id) if transform else df
            if files_per_batch:
                out = out.coalesce(int(files_per_batch))
            out.write.mode("overwrite").parquet(batch_folder(root, batch_id))
        finally:
            df.unpersist()
    return write


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All written micro-batches with their ``batch_id`` (taken from the folder name); no rows before the first."""
    try:
        df = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], StructType([*schema, StructField("batch_id", LongType())]))
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d+)/[^/]+$", 1).cast("long")
    return df.withColumn("batch_id", batch)


def latest_rows(batches: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key, the row of the highest micro-batch (an aggregate, combined map-side)."""
    best = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in columns])).alias("_b")
    return batches.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in columns])


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and re-raise its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
