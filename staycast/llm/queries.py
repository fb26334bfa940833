"""The package's operators applied to the tables of a data folder.

Each function takes a session and a folder that holds the input tables as
Parquet, and returns one row per document, page or conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm.chat import ChatTemplate, format_conversations, parsed, unescaped
from staycast.llm.collocations import collocations
from staycast.llm.contamination import contamination
from staycast.llm.extraction import fit_extractor, main_text_column
from staycast.llm.language import fit_languages, language_column
from staycast.llm.licenses import NOTICES, find_notices
from staycast.llm.mixing import amounts_taken, mix_sources
from staycast.llm.near_duplicates import near_duplicate_groups
from staycast.llm.quality import MEASURES, fit_quality, judged
from staycast.llm.scoring import corpus_losses
from staycast.llm.search import search
from staycast.llm.toxicity import fit_toxicity, scored
from staycast.llm.urls import UrlRule, judge_urls

COPY_PERCENT = 85
LICENSE_NAMES = ("mit license", "apache license", "general public license")
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SITE_RULES = (UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"),
              UrlRule("allow", "www.example.com", "/en/"), UrlRule("block", "net", "/es/"),
              UrlRule("block", "net", "/fr/"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), percent=COPY_PERCENT)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document; documents labelled good are the trusted corpus."""
    docs = table(spark, data_dir, "documents")
    model = fit_quality(docs, table(spark, data_dir, "labels").where("quality = 1"))
    return judged(docs.select("doc_id", "text"), model, "verdict").select(
        "doc_id", *[f"verdict.{c}" for c in (*MEASURES, "log_ratio", "base_failed", "kept")])


def held_out() -> Column:
    """Documents that no model learns from: a fifth, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), language_column(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out()))
    return (scored(docs.select("doc_id", "text", held_out().alias("held_out")), model, "score")
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(table(spark, data_dir, "pages"), SITE_RULES)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mixture with weights 5, 2, 1 in turn takes."""
    return amounts_taken(*mix_sources(table(spark, data_dir, "documents"), SOURCE_WEIGHTS)).drop("row")


def document_target_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy difference of every document; documents labelled good are the target domain."""
    return corpus_losses(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where("quality = 1"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, read the result back and reduce it to counts and digests."""
    template = ChatTemplate()

    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for formatted, spans in batches:
            out = []
            for text, own in zip(formatted.to_pylist(), spans.to_pylist(), strict=True):
                turns = parsed(text, template)
                loss = "".join(unescaped(text[s["start"]:s["end"]], template) for s in own)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                out.append({"n_turns": len(turns), "turns_sha256": sha256(whole.encode()).hexdigest(),
                            "loss_chars": len(loss), "loss_sha256": sha256(loss.encode()).hexdigest()})
            yield pa.array(out, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                           ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]))

    read.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    reader = F.arrow_udf(read, "struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string>")
    return (format_conversations(rows, template)
            .select("conv_id", reader.asNondeterministic()("formatted", "loss_spans").alias("back"),
                    F.char_length("formatted").cast("bigint").alias("formatted_chars"), "order_fault")
            .select("conv_id", "back.*", "formatted_chars", "order_fault"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page, without the page's furniture."""
    pages = table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", main_text_column(F.col("html"), fit_extractor(spark)).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document; places that name one of three common licences are counted apart."""
    named = [number for number, notice in enumerate(NOTICES) if notice.text in LICENSE_NAMES]
    places = F.col("found.places")
    base = F.filter(places, lambda p: p["notice"].isin(named))

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda p: p["label"]))), ",")

    def starts(of: Column) -> Column:
        return F.transform(of, lambda p: p["start"].cast("bigint"))

    return find_notices(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "found.n_words", F.size(base).cast("bigint").alias("n_base"), F.array_min(starts(base)).alias("first_word"),
        F.array_max(starts(base)).alias("last_word"), labels(base).alias("base_labels"), labels(places).alias("labels"),
        F.coalesce(F.array_max(F.transform(places, lambda p: p["share"])), F.lit(0.0)).alias("score"))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most closely tied phrases of every language."""
    return collocations(table(spark, data_dir, "documents"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
