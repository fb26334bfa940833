"""Quality rules: does a text read like a trusted corpus or like the raw crawl?

Two multinomials over hashed byte n-grams are counted, one over trusted
documents and one over the whole raw corpus. A text's score is the mean
log-likelihood ratio of its n-grams, so its length does not matter, and every
document is kept or rejected by one fixed threshold. Two base rules reject
texts that are too short or mostly repeat themselves whatever their score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.tokens import SPACED, byte_grams, find_words, ngrams, slices, word_hashes

GRAM_BYTES = 4
BUCKET_BITS = 16
THRESHOLD = -0.6
SMOOTHING = 3.0
TRUSTED_ROWS = 20_000
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT = pa.struct([*((m, pa.int64()) for m in MEASURES), ("log_ratio", pa.float64())])


@dataclass(frozen=True)
class QualityModel:
    """Log-likelihood ratio, trusted over raw, of every n-gram bucket."""

    log_ratio: np.ndarray
    gram_bytes: int


def _counter(n: int, bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, trusted = (np.zeros(1 << bits, dtype=np.int64) for _ in range(2))
        for batch in batches:
            flags = np.asarray(batch.column(1).fill_null(False))
            for part in slices(batch.column(0)):
                _, buckets, counts = byte_grams(part, n, bits)
                raw += np.bincount(buckets, minlength=len(raw))
                chosen = np.repeat(flags[part.first:part.last], counts)
                if chosen.any():
                    trusted += np.bincount(buckets[chosen], minlength=len(raw))
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(trusted[used])],
                                         ["bucket", "raw", "trusted"])
    return count


def fit_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                trusted_rows: int = TRUSTED_ROWS, gram_bytes: int = GRAM_BYTES,
                bits: int = BUCKET_BITS, smoothing: float = SMOOTHING) -> QualityModel:
    """Count the raw multinomial over all of ``docs`` and the trusted one over listed documents.

    ``trusted`` holds ids in its column ``id_col``. At most ``trusted_rows`` of
    them are used, chosen by a hash of the id, which bounds what is broadcast.
    ``smoothing`` is added to both counts of an n-gram. With no trusted text at
    all every score is 0.
    """
    listed = (trusted.select(F.col(id_col).alias("id")).where("id is not null").distinct()
              .orderBy(F.xxhash64("id"), "id").limit(trusted_rows).withColumn("trusted", F.lit(True)))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .join(F.broadcast(listed), "id", "left").select("text", "trusted")
            .mapInArrow(_counter(gram_bytes, bits), "bucket bigint, raw bigint, trusted bigint")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toArrow())
    raw, chosen = (np.zeros(1 << bits) for _ in range(2))
    raw[rows["bucket"]], chosen[rows["bucket"]] = rows["raw"], rows["trusted"]
    if not chosen.any():
        return QualityModel(np.zeros(1 << bits), gram_bytes)
    # Compared with the count that raw text of the trusted corpus's length would have: a rare
    # n-gram then says little in a small corpus, whichever way it fell.
    expected = raw * (chosen.sum() / raw.sum())
    return QualityModel(np.log(chosen + smoothing) - np.log(expected + smoothing), gram_bytes)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each text's consecutive values."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def repeated_words(hashes: np.ndarray, width: int = REPEAT_WINDOW) -> int:
    """Words inside any ``width``-word window that occurs at least twice."""
    grams = ngrams(hashes, width)
    if len(grams) < 2:
        return 0
    order = np.argsort(grams)
    same = grams[order][1:] == grams[order][:-1]
    if not same.any():
        return 0
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    twice = np.zeros(len(grams), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change[np.flatnonzero(twice)] += 1
    change[np.flatnonzero(twice) + width] -= 1
    return int((np.cumsum(change) > 0).sum())


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure_column(text: Column, model: QualityModel) -> Column:
    """A struct of the text's measures and its mean log-likelihood ratio."""
    bits = int(np.log2(len(model.log_ratio)))

    def measure(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts):
            words = find_words(part, SPACED)
            hashes = word_hashes(part, words, lower=False)
            begins = (part.data & 0xC0) != 0x80
            letters = np.concatenate([[0], np.cumsum(begins)])
            _, buckets, grams = byte_grams(part, model.gram_bytes, bits)
            raw, at = part.data.tobytes(), part.offsets.tolist()
            bounds = words.bounds.tolist()
            parts.append(np.stack([
                words.counts,
                _sums(letters[words.ends] - letters[words.starts], words.counts),
                _sums(_SYMBOLS[part.data], np.diff(part.offsets)),
                [_duplicate_lines(raw[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)],
                [repeated_words(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
                _sums(model.log_ratio[buckets], grams) / np.maximum(grams, 1)]))
        table = np.concatenate(parts, axis=1) if parts else np.zeros((6, 0))
        return pa.StructArray.from_arrays(
            [*(pa.array(row.astype(np.int64)) for row in table[:-1]), pa.array(table[-1])], fields=list(_RESULT))

    kind = "struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ",log_ratio:double>"
    # Marked so that a filter on the result does not run the function a second time.
    return F.arrow_udf(measure, kind).asNondeterministic()(text.cast("string"))


def judged(docs: DataFrame, model: QualityModel, into: str, text_col: str = "text",
           threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with a struct column ``into``: the measures, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails the base rules.
    """
    q = F.col(into)
    failed = ((q["n_words"] < MIN_WORDS)
              | (F.lit(100) * q["n_repeat_words"] > F.lit(MAX_REPEAT_PERCENT) * q["n_words"]))
    return (docs.withColumn(into, measure_column(F.col(text_col), model))
            .withColumn(into, q.withField("base_failed", failed)
                        .withField("kept", ~failed & (q["log_ratio"] >= threshold))))
