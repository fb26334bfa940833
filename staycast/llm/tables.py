"""Written intermediate tables and small shared helpers of the text operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.session import scratch_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared scratch folder and read back.

    Later steps read the table instead of recomputing it, and a lost executor
    costs only its own tasks.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bit_table(hashes: DataFrame, bits: int) -> np.ndarray:
    """A table of ``2 ** bits`` bits that marks the 64-bit hashes of the only column.

    It has a fixed size, so it can go to every task: hashes without a mark are
    surely not in the column, marked ones must still be joined.
    """
    slot = F.col(hashes.columns[0]).bitwiseAND(F.lit((1 << bits) - 1))
    rows = (hashes.select(slot.alias("slot"))
            .select(F.shiftright("slot", 6).alias("word"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(1 << (bits - 6), dtype=np.int64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint64)


def known_bits(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which 64-bit hashes are marked in a bit table."""
    slot = hashes & np.uint64(len(table) * 64 - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
