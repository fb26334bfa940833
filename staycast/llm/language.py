"""Language identification by nearest centroid.

Texts become normalised TF-IDF vectors over hashed character bigrams and
trigrams. Each language is described by several centroids, found by spherical
k-means, so that different kinds of text in one language need not share a
mean. A text gets the language of the most similar centroid by cosine, and is
marked as rejected when even that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.tokens import Slice, slices

FEATURE_BITS = 13
CENTROIDS = 3
TEXTS_PER_LANGUAGE = 1_000
MIN_SIMILARITY = 0.1
ROUNDS = 12
TEXTS_AT_ONCE = 128
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, unit centroids as columns, and their languages."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]


def letter_codes() -> np.ndarray:
    """Lower-case code of each letter of the basic plane; 0 for everything else."""
    codes = np.zeros(0x10000, dtype=np.uint32)
    for code in range(0x10000):
        if (char := chr(code)).isalpha():
            codes[code] = ord(char.lower()[0])
    return codes


def _folded(part: Slice, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of a slice with one 0 between words and after each text but the last, and where the texts start.

    The bounds end one past the codes, as if the last text had its 0 too.
    """
    points = np.frombuffer(part.data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    codes = letters[np.minimum(points, 0xFFFF)]
    for high in np.unique(points[points > 0xFFFF]).tolist():
        codes[points == high] = high if chr(high).isalpha() else 0
    chars = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])[part.offsets]
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0
    starts = chars[:-1][chars[:-1] < len(codes)]
    keep[starts] = codes[starts] > 0
    bounds = np.concatenate([[0], np.cumsum(keep)])[chars]
    return np.insert(codes[keep], bounds[1:-1], 0), bounds + np.arange(len(bounds))


def _features(codes: np.ndarray, bits: int) -> np.ndarray:
    """Buckets of the trigram and the bigram at every position but the last two."""
    if len(codes) < 3:
        return np.zeros((2, 0), dtype=np.int64)
    pair = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B)
    both = np.stack([pair + codes[2:] * np.uint32(0xC2B2AE35), pair])
    both ^= both >> np.uint32(15)
    return (both * np.uint32(0x2C1B3C6D) >> np.uint32(32 - bits)).astype(np.int64)


def counts_of(texts: pa.Array, letters: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Term counts (texts x buckets) of some texts at a time, and which texts have a letter."""
    for part in slices(texts):
        codes, bounds = _folded(part, letters)
        # Two zeros after the last text and one before the first complete the outer n-grams.
        codes = np.concatenate([[np.uint32(0)], codes, np.zeros(2, dtype=np.uint32)]).astype(np.uint32)
        features = _features(codes, bits)
        for first in range(0, len(bounds) - 1, TEXTS_AT_ONCE):
            own = bounds[first:first + TEXTS_AT_ONCE + 1]
            n = len(own) - 1
            lengths = np.diff(own)
            at = features[:, own[0]:own[-1]] + np.repeat(np.arange(n) << bits, lengths)
            at[:, own[1:] - own[0] - 1] = n << bits  # the 0 after each text counts for none
            table = np.bincount(at.reshape(-1), minlength=(n << bits) + 1)[:-1].reshape(n, -1).astype(np.float32)
            seen = np.concatenate([[0], np.cumsum(codes[own[0] + 1:own[-1] + 1] > 0)])
            yield table, np.diff(seen[own - own[0]]) > 0


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _frequency_counter(bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, holders, n = letter_codes(), np.zeros(1 << bits, dtype=np.int64), 0
        for batch in batches:
            for table, _ in counts_of(batch.column(0), letters, bits):
                holders += (table > 0).sum(axis=0)
                n += len(table)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, 1 << bits)), pa.array(np.concatenate([[n], holders]))],
                                         ["bucket", "texts"])
    return count


def spherical_means(vectors: np.ndarray, k: int) -> np.ndarray:
    """Up to ``k`` unit centroids of unit vectors; the same input gives the same result."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(ROUNDS):
        own = (vectors @ centres.T).argmax(axis=1)
        means = np.stack([vectors[own == i].sum(axis=0) for i in range(len(centres)) if (own == i).any()])
        centres = means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-9)
    return centres


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  per_language: int = TEXTS_PER_LANGUAGE, centroids: int = CENTROIDS,
                  bits: int = FEATURE_BITS) -> LanguageModel:
    """Learn centroids from texts with a known language.

    Document frequencies cover all of ``labelled``. Centroids are fitted on at
    most ``per_language`` texts of each language, chosen by a hash of the id.
    Rows without text or language are ignored.
    """
    known = labelled.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                            F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    rows = (known.select("text").mapInArrow(_frequency_counter(bits), "bucket bigint, texts bigint")
            .groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas().set_index("bucket")["texts"])
    rows = rows.reindex(range(-1, 1 << bits), fill_value=0).to_numpy(dtype=np.float64)
    idf = np.log((1 + rows[0]) / (1 + rows[1:])).astype(np.float32) + 1

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(group.sort_values("place")["text"], pa.string())
        found = [_vectors(table[lettered], idf) for table, lettered in counts_of(texts, letter_codes(), bits)]
        vectors = np.concatenate(found)
        centres = spherical_means(vectors, centroids) if len(vectors) else vectors
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": [c.astype("<f4").tobytes() for c in centres]})

    # Thin out large languages by the same hash first, so that few texts are ever gathered.
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 2 * per_language / n))])
    drawn = known.where(F.xxhash64("id") / F.lit(2.0**64) + 0.5 <= share[F.col("lang")]) if sizes else known
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id", "text"))
    fitted = (drawn.withColumn("place", place).where(F.col("place") <= per_language)
              .groupBy("lang").applyInPandas(fit, "lang string, centre binary").collect())
    fitted = sorted(fitted, key=lambda r: (r["lang"], bytes(r["centre"])))
    centres = np.array([np.frombuffer(r["centre"], dtype="<f4") for r in fitted]).reshape(len(fitted), 1 << bits)
    return LanguageModel(idf, centres.T.copy(), tuple(r["lang"] for r in fitted))


def language_column(text: Column, model: LanguageModel, min_similarity: float = MIN_SIMILARITY) -> Column:
    """A struct of ``lang``, ``score`` (cosine, 0 to 1) and ``rejected``.

    ``lang`` is the nearest language even if rejected, and ``und`` with score 0
    for texts that are null or have no letter.
    """
    bits = int(np.log2(len(model.idf)))

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = letter_codes()
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for texts in batches:
            best, score = [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
            for table, lettered in counts_of(texts, letters, bits):
                near = _vectors(table, model.idf) @ model.centroids if model.languages else np.zeros((len(table), 1))
                known = lettered & bool(model.languages)
                best.append(np.where(known, near.argmax(axis=1), len(model.languages)))
                score.append(np.where(known, np.clip(near.max(axis=1), 0, 1), 0))
            best, score = np.concatenate(best), np.concatenate(score).astype(np.float64)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score),
                                              pa.array(score < min_similarity)], ["lang", "score", "rejected"])

    identify.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(identify, "struct<lang:string,score:double,rejected:boolean>").asNondeterministic()(
        text.cast("string"))
