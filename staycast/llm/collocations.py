"""Phrases whose words belong together, mined from all texts of each language.

Partitioned mining after SON. The corpus is dealt into a few shards. A phrase
that occurs ``min_count`` times in all occurs at least ``min_count / shards``
times in one of them, so each shard is mined completely with its support
lowered to that. It is mined level by level: a phrase can only be frequent if
the words and pairs in it are. The union of what the shards found is then
counted again in the whole corpus, exactly, by text.

What the shards found is kept as a bit table of fixed size, which every task
gets. A larger corpus fills the table and lets more phrases through to the
last count, which decides.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.tables import bit_table, known_bits, written
from staycast.llm.tokens import Slice, Words, find_words, mix, ngrams, slices, word_hashes

MIN_COUNT = 30
MOST_WORDS = 4
SHARDS = 4
HASH_BITS = 40
TABLE_BITS = 25
COVERED_PERCENT = 80
TOP = 2_000
SCALE = 2_000_000
RANK_ROWS = 50_000
SLICE_BYTES = 4 << 20
HELD_PHRASES = 1 << 23

# Words end at spaces and tabs, pieces at punctuation and line breaks.
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD_BYTES = ~_BREAKS
_WORD_BYTES[[0x20, 0x09]] = False


class _Texts:
    """The words of a slice with, for every phrase length, the hashes of its phrases."""

    def __init__(self, part: Slice, languages: np.ndarray) -> None:
        self.part = part
        self.words: Words = find_words(part, _WORD_BYTES)
        self.hashes = word_hashes(part, self.words)
        self.text = np.repeat(np.arange(len(self.words.counts)), self.words.counts)
        self.language = languages[part.first + self.text]
        self.piece = np.cumsum(_BREAKS[part.data], dtype=np.int64)[self.words.starts] if len(self.hashes) else self.text

    def phrases(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each word on, together with their language."""
        size = max(len(self.hashes) - n + 1, 0)
        return mix(ngrams(self.hashes, n) ^ self.language[:size])

    def whole(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each word on stand in one piece of one text."""
        size = max(len(self.hashes) - n + 1, 0)
        last = slice(n - 1, n - 1 + size)
        return (self.text[:size] == self.text[last]) & (self.piece[:size] == self.piece[last])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Texts]]:
    for batch in batches:
        languages = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for part in slices(batch.column(2), SLICE_BYTES):
            yield batch, _Texts(part, languages)


def _counted(found: list[np.ndarray], shard: int) -> pa.RecordBatch:
    """Uses per hash, cut short to shuffle less: equal ones of different phrases only let both through to the last count."""
    short = np.concatenate([np.zeros(0, np.uint64), *found]) & np.uint64((1 << HASH_BITS) - 1)
    grams, counts = np.unique(short, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(grams.view(np.int64)), pa.array(np.full(len(grams), shard, np.int32)), pa.array(counts.astype(np.int64))],
        ["gram", "shard", "uses"])


def _gram_counter(pick: Callable[[_Texts], list[np.ndarray]], shards: int):
    """Count the phrases that ``pick`` takes from a slice; all of a task's texts belong to one shard."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        held: list[np.ndarray] = []
        for _, texts in _read(batches):
            held += pick(texts)
            if sum(map(len, held)) > HELD_PHRASES:
                yield _counted(held, shard)
                held = []
        yield _counted(held, shard)
    return count


def _pairs(table: np.ndarray) -> Callable[[_Texts], list[np.ndarray]]:
    """Pairs of frequent words."""
    def pick(texts: _Texts) -> list[np.ndarray]:
        known = known_bits(table, texts.phrases(1))
        return [texts.phrases(2)[texts.whole(2) & known[:-1] & known[1:]]]
    return pick


def _longer(table: np.ndarray, most: int) -> Callable[[_Texts], list[np.ndarray]]:
    """Phrases of three words and more in which every pair is frequent."""
    def pick(texts: _Texts) -> list[np.ndarray]:
        known = known_bits(table, texts.phrases(2)) & texts.whole(2)
        out, chain = [], known
        for n in range(3, most + 1):
            chain = chain[:-1] & known[n - 2:]
            out.append(texts.phrases(n)[chain])
        return out
    return pick


def _phrase_counter(table: np.ndarray, most: int):
    """Count by text every phrase whose hash is marked in the table, and all words of a language as size 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _read(batches):
            data, words = texts.part.data.tobytes().lower(), texts.words
            _, row, place = np.unique(texts.language, return_index=True, return_inverse=True)
            names, phrases = [texts.part.first + texts.text[row]], [""] * len(row)
            sizes, uses = [np.zeros(len(row), np.int32)], [np.bincount(place, minlength=len(row))]
            for n in range(1, most + 1):
                grams = texts.phrases(n)
                at = np.flatnonzero(texts.whole(n) & known_bits(table, grams))
                _, first, counts = np.unique(grams[at], return_index=True, return_counts=True)
                at = at[first]
                spans = [(words.starts[at + k].tolist(), words.ends[at + k].tolist()) for k in range(n)]
                joined = [[data[a:b].decode() for a, b in zip(*span, strict=True)] for span in spans]
                phrases += map(" ".join, zip(*joined, strict=True))
                names.append(texts.part.first + texts.text[at])
                sizes.append(np.full(len(at), n, np.int32))
                uses.append(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(pa.array(np.concatenate(names))), pa.array(phrases, pa.string()),
                 pa.array(np.concatenate(sizes)), pa.array(np.concatenate(uses).astype(np.int64))],
                ["lang", "phrase", "size", "uses"])
    return count


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, most_words: int = MOST_WORDS, shards: int = SHARDS,
                     bits: int = TABLE_BITS, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``most_words`` words that a language has ``min_count`` times, and the words per language.

    Returns (lang, phrase, size, uses) and (lang, n). Words are lower-cased (A-Z
    only) and joined by one space; phrases do not cross punctuation or lines.
    A null language is ``und``; null texts have no words. Repeated rows count
    each time. Long texts are read whole.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(F.xxhash64(lang).alias("code"), lang.alias("lang"), F.col(text_col).cast("string").alias("text"))
    kind = "gram bigint, shard int, uses bigint"

    def counts(pick: Callable[[_Texts], list[np.ndarray]], *keys: str) -> DataFrame:
        return texts.mapInArrow(_gram_counter(pick, shards), kind).groupBy(*keys).agg(F.sum("uses").alias("uses"))

    def mined(pick: Callable[[_Texts], list[np.ndarray]]) -> np.ndarray:
        """The union of what is locally frequent, without what cannot reach ``min_count`` even so.

        In a shard that does not report a phrase, it occurs ``local - 1`` times at most.
        """
        union = (counts(pick, "gram", "shard").where(F.col("uses") >= local)
                 .groupBy("gram").agg(F.sum("uses").alias("uses"), F.count("*").alias("reports")))
        most = F.col("uses") + (F.lit(shards) - F.col("reports")) * F.lit(local - 1)
        return bit_table(union.where(most >= min_count).select("gram"), bits)

    local = math.ceil(min_count / shards)
    words = bit_table(counts(lambda t: [t.phrases(1)], "gram").where(F.col("uses") >= min_count).select("gram"), bits)
    pairs = mined(_pairs(words))
    longer = mined(_longer(pairs, most_words)) if most_words > 2 else pairs
    counted = written(
        texts.mapInArrow(_phrase_counter(words | pairs | longer, most_words), "lang string, phrase string, size int, uses bigint")
        .groupBy("lang", "phrase", "size").agg(F.sum("uses").alias("uses")).where((F.col("uses") >= min_count) | (F.col("size") == 0)),
        "frequent-phrases")
    return counted.where("size > 0"), counted.where("size = 0").select("lang", F.col("uses").alias("n"))


def _best_cuts(phrases: DataFrame) -> DataFrame:
    """For each phrase of two words and more the cut that scores lowest; of equal ones the first."""
    cuts = (phrases.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", "size", "k", F.col("uses").alias("a"),
                    F.expr("substring_index(phrase, ' ', k)").alias("first"),
                    F.expr("substring_index(phrase, ' ', k - size)").alias("rest")))
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("uses").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("uses").alias("r"))
    score = F.expr(f"cast({SCALE} as decimal(20, 0)) * a div (cast(l as decimal(20, 0)) + r)")
    return (cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
            .groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score"))


def _uses_within(phrases: DataFrame) -> DataFrame:
    """Per phrase that stands in longer ones, the most frequent of these."""
    inner = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), "
                   "i -> array_join(slice(split(phrase, ' '), i, n), ' '))))")
    return (phrases.where("size > 2").select("lang", "uses", F.explode(inner).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("uses").alias("longer")))


def _first_ranks(rows: DataFrame, order: list[Column], top: int) -> DataFrame:
    """Each language's first ``top`` rows in ``order``, with their ``rank``.

    A language may hold most rows, so they are cut into parts whose first rows are ranked again.
    """
    parts = rows.count() // RANK_ROWS
    while parts > 1:
        part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
        place = F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))
        rows = rows.withColumn("rank", place).where(F.col("rank") <= top).drop("rank")
        parts //= max(RANK_ROWS // (4 * top), 2)
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, most_words: int = MOST_WORDS,
                 covered_percent: int = COVERED_PERCENT, shards: int = SHARDS, bits: int = TABLE_BITS,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases by how much their words keep to one another.

    A phrase is cut in two after each of its words. A cut scores 2,000,000
    times the phrase's count, divided by the sum of both parts' counts and
    rounded down; the lowest cut is the phrase's score, of equal ones the
    first. A phrase is left out if a longer frequent phrase holds it and has
    ``covered_percent`` of its count. Equal scores go by count, then by the
    phrase's bytes.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the parts' counts
    ``l`` and ``r``, the language's words ``n`` and ``score``. See
    ``frequent_phrases`` for nulls, repeated rows and what a phrase is; an
    empty table gives no rows.
    """
    phrases, totals = frequent_phrases(docs, min_count, most_words, shards, bits, text_col, lang_col)
    scored = (_best_cuts(phrases).join(_uses_within(phrases), ["lang", "phrase"], "left")
              .where(F.expr(f"longer is null or 100 * longer < {covered_percent} * a")).drop("longer", "size"))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    return (_first_ranks(written(scored, "collocations"), order, top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
