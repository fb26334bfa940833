"""From raw documents to a training mixture, in five stages.

Each stage works on all that the one before kept. ``run`` writes every stage's
result to shared storage and reads it again, so that a lost executor never
repeats earlier stages. All stages but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm.contamination import contamination
from staycast.llm.mixing import amounts_taken, mix_sources
from staycast.llm.near_duplicates import near_duplicate_groups
from staycast.llm.quality import fit_quality, judged
from staycast.llm.queries import SOURCE_WEIGHTS, held_out, table
from staycast.llm.tables import written
from staycast.llm.toxicity import fit_toxicity, scored


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts go."""
    verdict = unused(docs, "verdict")
    model = fit_quality(docs, table(spark, data_dir, "labels").where("quality = 1"))
    return judged(docs, model, verdict).where(F.col(verdict)["kept"]).drop(verdict)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half; null and empty texts stay."""
    score = unused(docs, "toxicity")
    model = fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out()))
    return scored(docs, model, score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id.

    Rows with the same id are one document and stay or go together. Rows
    without an id or without text belong to no group and stay.
    """
    return docs.join(near_duplicate_groups(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages.

    Every row is judged by its own text, whatever its id; null and empty texts stay.
    """
    digest = unused(docs, "digest")
    keyed = docs.withColumn(digest, F.md5("text"))
    found = contamination(keyed, table(spark, data_dir, "benchmark"), id_col=digest).where("contaminated")
    return keyed.join(found.select(digest), digest, "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the mixture, with the words taken of each and their source's target.

    Adds ``size``, ``source_size``, ``target`` and ``taken``, in place of
    columns of these names. Rows that repeat id, source and text share evenly
    what is taken of them. Documents without words are never taken.
    """
    key = unused(docs, "key")
    keyed = docs.withColumn(key, F.struct("doc_id", "source", F.md5("text").alias("digest")))
    amounts = (amounts_taken(*mix_sources(keyed, SOURCE_WEIGHTS, id_col=key)).groupBy(key)
               .agg(*[F.first(c).alias(c) for c in ("size", "source_size", "target")],
                    F.ceil(F.sum("taken") / F.count("*")).alias("taken")).where("taken > 0"))
    return keyed.drop("size", "source_size", "target", "taken").join(amounts, key).drop(key)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("mixture", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
