"""The corpus pipeline's stages on small tables with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

# Extra columns have the names that the stages themselves use.
DOCS = ("doc_id bigint, text string, lang string, source string, size string, taken string, verdict string, "
        "toxicity string, digest string, key string")


def prose(n: int, start: int = 0) -> str:
    return " ".join(f"word{i}" for i in range(start, start + n))


def rows(*texts: tuple[int | None, str | None, str | None]) -> list[tuple]:
    return [(doc, text, "en", source, *["x"] * 6) for doc, text, source in texts]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = rows(*[(i, prose(60, 100 * i), f"s{i % 3}") for i in range(1, 41)],
                (41, prose(60, 100), "s1"), (42, prose(60, 200), None), (None, prose(60, 9_000), "s1"),
                (None, prose(60, 300), "s1"), (43, None, None), (44, "", "s0"), (45, prose(20_000, 20_000), "s2"),
                (46, prose(60, 9_500), "s2"), (46, prose(60, 9_500), "s2"))
    spark.createDataFrame(docs, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 0, 1) for i in range(1, 41)], "doc_id bigint, toxic int, quality int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([("a", prose(30, 310)), ("b", None)], "item_id string, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


def ids(frame):
    return sorted((r["doc_id"] for r in frame.select("doc_id").collect()), key=lambda x: (x is None, x))


def test_each_stage_keeps_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = ids(docs)
    gone = {"quality": [43, 44], "toxicity": [], "near_duplicates": [41, 42], "contamination": [3, None]}
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        left = list(everything)
        for doc in gone[name]:
            left.remove(doc)
        assert ids(kept) == left, name


def test_mixture_has_one_row_per_document_row(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = pipeline.mix_to_weights(spark, docs, folder)
    assert len(set(mixed.columns)) == len(mixed.columns)
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts[46] == 2 and 43 not in counts and 44 not in counts
    assert all(n == 1 for doc, n in counts.items() if doc not in (None, 46))
    assert mixed.where(F.col("taken") > 2 * F.col("size")).count() == 0


def test_whole_run_and_empty_tables(spark, folder):
    got = ids(pipeline.run(spark, folder))
    assert not {3, 41, 42, 43, 44} & set(got) and set(got) >= {1, 2, 46}
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0, name
