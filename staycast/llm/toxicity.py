"""Toxic text by a weighted lexicon.

The lexicon is learned from labelled documents: the words, and word stems with
any ending, that toxic ones use far more often, each weighted by its log odds. Scoring folds letters that only
look different (other scripts, accents of full-width forms) and digits or
signs that stand for letters, finds lexicon words with one Aho-Corasick pass
over the whole text, takes out matches inside exception phrases, and compares
the weight found with the text's length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.automaton import build_automaton, whole_words

LABELLED_ROWS = 10_000
MIN_WEIGHT = 1.5
MIN_EVIDENCE = 18.0
STEM_LETTERS = range(3, 9)
# Lengths tried for the stretch of words in which one more match is put down to chance.
STRETCHES = (100, 200, 500, 1_000, 2_000, 5_000)

# Letters of other scripts that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "ε": "e", "ι": "i", "κ": "k",
    "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
}
# Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}
# Harmless phrases that contain words often used as insults.
EXCEPTIONS = ("trash can", "trash bin", "taking out the trash", "clown fish", "circus clown", "sore loser award")


class _Folding(dict):
    """Character map for str.translate, filled as characters are met; keeps every length."""

    def __missing__(self, code: int) -> int | str:
        char = chr(code)
        plain = LOOKALIKES.get(char.lower()) or SUBSTITUTES.get(char)
        if plain is None and code >= 0xFF00:
            wide = unicodedata.normalize("NFKC", char)
            plain = wide if len(wide) == 1 else None
        plain = (plain or char).lower()
        self[code] = plain if len(plain) == 1 else char
        return self[code]


def fold(text: str, folding: _Folding | None = None) -> str:
    """``text`` in lower case with look-alikes and substitutes as plain letters, same length."""
    return text.translate(_Folding() if folding is None else folding)


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted words, exception phrases, and what a text of some length must reach to count as toxic."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = EXCEPTIONS
    stretch: float = 2_000.0
    midpoint: float = 1.0


def _word_finder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, toxic, documents) counts of each batch; a document counts a word once."""
    folding = _Folding()
    for batch in batches:
        seen: tuple[dict, dict] = ({}, {})
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            counts = seen[toxic]
            used = set(_split(text.as_py() or "", folding))
            used |= {f"{word[:k]}*" for word in used for k in STEM_LETTERS if k < len(word)}
            for word in used:
                counts[word] = counts.get(word, 0) + 1
        words = [*seen[0], *seen[1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array([*seen[0].values(), *([0] * len(seen[1]))], pa.int64()),
             pa.array([*([0] * len(seen[0])), *seen[1].values()], pa.int64())], ["word", "clean_docs", "toxic_docs"])


def _split(text: str, folding: _Folding) -> Iterable[str]:
    """Folded words; signs at a word's ends are punctuation, not letters."""
    for piece in text.split():
        start, end = 0, len(piece)
        while start < end and not piece[start].isalnum():
            start += 1
        while end > start and not piece[end - 1].isalnum():
            end -= 1
        if end > start:
            yield piece[start:end].translate(folding)


def _weight_found(text: str, model: ToxicityModel, words, phrases, folding: _Folding) -> float:
    """Summed weight of lexicon words outside exception phrases."""
    folded = text.translate(folding)
    matches = whole_words(words, folded, text)
    if not matches:
        return 0.0
    spared = [(a, b) for a, b, _ in whole_words(phrases, folded, text)]
    return sum(model.weights[w] for a, b, w in matches if not any(x <= a and b <= y for x, y in spared))


def weight_column(text: Column, model: ToxicityModel) -> Column:
    """A struct of the lexicon weight found in a text and the text's length in words."""
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, phrases, folding = build_automaton(model.weights), build_automaton(model.exceptions), _Folding()
        for texts in batches:
            values = [value.as_py() or "" for value in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([_weight_found(v, model, words, phrases, folding) for v in values], pa.float64()),
                 pa.array([len(v.split()) for v in values], pa.int64())], ["weight", "words"])

    weigh.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(weigh, "struct<weight:double,words:bigint>").asNondeterministic()(text.cast("string"))


def scored(docs: DataFrame, model: ToxicityModel, into: str, text_col: str = "text") -> DataFrame:
    """``docs`` with its toxicity, from 0 to 1, in column ``into``.

    The score passes 0.5 where the weight per stretch of text reaches the
    model's midpoint. Null and empty texts score as texts without any match.
    """
    density = F.col(into)["weight"] / (1 + F.col(into)["words"] / F.lit(float(model.stretch)))
    return (docs.withColumn(into, weight_column(F.col(text_col), model))
            .withColumn(into, 1 / (1 + F.exp(F.lit(3.0) - density * (3.0 / model.midpoint)))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", labelled_rows: int = LABELLED_ROWS,
                 min_weight: float = MIN_WEIGHT, min_evidence: float = MIN_EVIDENCE,
                 exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn word weights from the labelled documents.

    ``labels`` holds ``id_col`` and ``label_col`` (1 toxic, 0 not); other
    values are ignored. At most ``labelled_rows`` labels of each kind are used,
    chosen by a hash of the id. Without toxic examples the lexicon is empty and
    every text scores low.
    """
    known = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).cast("int").alias("toxic")).where(
        F.col("id").isNotNull() & F.col(label_col).isin(0, 1)).dropDuplicates(["id"])
    order = [F.xxhash64("id"), F.col("id")]
    chosen = known.where("toxic = 1").orderBy(*order).limit(labelled_rows).union(
        known.where("toxic = 0").orderBy(*order).limit(labelled_rows))
    sizes = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
             .join(F.broadcast(chosen), "id").select("text", "toxic"))
    counted = (texts.mapInArrow(_word_finder, "word string, clean_docs bigint, toxic_docs bigint")
               .groupBy("word").agg(F.sum("clean_docs").alias("clean_docs"), F.sum("toxic_docs").alias("toxic_docs")))
    share = toxic / max(toxic + clean, 1)
    bad, good = F.col("toxic_docs"), F.col("clean_docs")

    def surprise(seen: Column, expected: float) -> Column:
        return F.when(seen > 0, seen * F.log(seen / ((bad + good) * F.lit(expected)))).otherwise(0.0)

    # The likelihood-ratio statistic of "toxic texts use the word more" keeps chance finds out.
    lexicon = (counted.where(bad > 0)
               .withColumn("evidence", 2 * (surprise(bad, share) + surprise(good, 1 - share)))
               .withColumn("weight", F.log((bad + 0.5) / (toxic + 1)) - F.log((good + 0.5) / (clean + 1)))
               .where((F.col("evidence") >= min_evidence) & (F.col("weight") >= min_weight)).select("word", "weight", "evidence"))
    model = ToxicityModel(_separate_entries(lexicon.collect()), exceptions)
    seen = (texts.withColumn("found", weight_column(F.col("text"), model))
            .select("toxic", "found.weight", "found.words").toPandas())
    return replace(model, **_border(seen["weight"].to_numpy(), seen["words"].to_numpy(), seen["toxic"].to_numpy()))


def _separate_entries(rows: list) -> dict[str, float]:
    """Entries without those that another one with more evidence makes needless.

    A stem ("idio*") covers all that begins with it. A stem of a kept entry
    has its evidence from that entry. Whole words never cover each other.
    """
    kept: dict[str, float] = {}
    for row in sorted(rows, key=lambda r: (-r["evidence"], r["word"].endswith("*"), -len(r["word"]), r["word"])):
        plain = row["word"].removesuffix("*")
        covered = any(k.endswith("*") and plain.startswith(k[:-1]) for k in kept)
        if not covered and not (row["word"].endswith("*") and any(k.startswith(plain) for k in kept)):
            kept[row["word"]] = row["weight"]
    return kept


def _border(weight: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> dict[str, float]:
    """Stretch and midpoint that put most labelled texts on their side."""
    best = (-1.0, {})
    for stretch in STRETCHES:
        density = weight / (1 + words / stretch)
        order = np.argsort(density)
        ranked, label = density[order], toxic[order]
        # Right answers when everything from position i on is called toxic.
        right = np.concatenate([[0], np.cumsum(label == 0)]) + np.concatenate([np.cumsum(label[::-1])[::-1], [0]])
        steps = np.flatnonzero(np.diff(ranked) > 0) + 1
        if len(steps):
            i = steps[np.argmax(right[steps])]
            best = max(best, (float(right[i]), {"stretch": float(stretch), "midpoint": float(ranked[i - 1] + ranked[i]) / 2}),
                       key=lambda x: x[0])
    return best[1]
