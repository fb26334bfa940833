"""Licence notices in texts, found through their rarest words.

A positional index over a list of notices. How often the documents use each
word of the notices decides which ones are rare. A text is looked up only for
the rarest word of each notice's key phrases; where it stands fixes the place
at which the whole notice would begin. The notice's other words are then held
against the text at the same relative positions, and every key phrase must
stand word for word. A place that holds all key phrases always holds the
rarest of their words, so none is missed.

Everything is built from column expressions. Nothing is shuffled but the word
counts, one row per notice word and task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Between words: all ASCII characters but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, its words, and the phrases that no copy of it lacks.

    The words are lower-case and separated by one space; each phrase is a run of them.
    """

    label: str
    text: str
    phrases: tuple[str, ...]

    def words(self) -> list[str]:
        return self.text.split(" ")

    def phrase_starts(self) -> list[tuple[int, list[str]]]:
        """Position and words of every key phrase."""
        words, found = self.words(), []
        for phrase in self.phrases:
            own = phrase.split(" ")
            starts = [i for i in range(len(words)) if words[i:i + len(own)] == own]
            if not starts:
                raise ValueError(f"{phrase!r} is not part of the notice {self.text!r}")
            found.append((starts[0], own))
        return found


def short_notice(label: str, text: str) -> Notice:
    """A notice that must stand whole."""
    return Notice(label, text, (text,))


# Names of licences and opening sentences of widely used notices.
NOTICES = (
    short_notice("mit", "mit license"),
    short_notice("apache", "apache license"),
    short_notice("gpl", "general public license"),
    short_notice("cc-by", "licensed under cc by"),
    short_notice("cc-by-nc", "licensed under cc by nc"),
    short_notice("cc-by-sa", "licensed under cc by sa"),
    short_notice("cc-by", "creative commons attribution"),
    short_notice("lgpl", "gnu lesser general public license"),
    short_notice("agpl", "gnu affero general public license"),
    short_notice("mpl", "mozilla public license"),
    short_notice("epl", "eclipse public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                  "documentation files to deal in the software without restriction",
           ("permission is hereby granted free of charge", "to any person obtaining a copy")),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
           ("permission to use copy modify and or distribute this software", "with or without fee")),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
                  "the following conditions are met",
           ("redistribution and use in source and binary forms", "with or without modification")),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           ("free and unencumbered software", "public domain")),
)


def text_words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for null."""
    lower = F.translate(text.cast("string"), ascii_uppercase, ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, SEPARATORS), ""), F.array().cast("array<string>"))


def word_rarity(docs: DataFrame, notices: tuple[Notice, ...], text_col: str = "text") -> dict[str, float]:
    """Inverse document frequency of every word of the notices, over all documents."""
    vocabulary = sorted({w for n in notices for w in n.words()})
    known = F.array_intersect(text_words(F.col(text_col)), _literal([F.lit(w) for w in vocabulary], "string"))
    # The empty word stands for the document itself.
    rows = (docs.select(F.explode(F.concat(F.array(F.lit("")), known)).alias("word"))
            .groupBy("word").count().collect())  # at most one row per notice word
    uses = {r["word"]: r["count"] for r in rows}
    total = uses.pop("", 0)
    return {w: math.log((total + 1) / (uses.get(w, 0) + 1)) + 1e-6 for w in vocabulary}


def _literal(values: list[Column], kind: str) -> Column:
    return F.array(*values).cast(f"array<{kind}>")


def _index_entry(number: int, notice: Notice, rarity: dict[str, float]) -> tuple[str, Column]:
    """A notice's rarest key word, and what must be compared once that word is found."""
    words, phrases = notice.words(), notice.phrase_starts()
    at = max((start + i for start, own in phrases for i in range(len(own))), key=lambda p: (rarity[words[p]], -p))
    total = sum(rarity[w] for w in words)
    return words[at], F.struct(
        F.lit(number).alias("notice"), F.lit(at).alias("at"),
        _literal([F.struct(F.lit(start).alias("start"), _literal([F.lit(w) for w in own], "string").alias("words"))
                  for start, own in phrases], "struct<start:int,words:array<string>>").alias("phrases"),
        _literal([F.struct(F.lit(w).alias("word"), F.lit(rarity[w] / total).alias("share")) for w in words],
                 "struct<word:string,share:double>").alias("words"))


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, text_col: str = "text", found_col: str = "found",
                 rarity: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with ``found_col``: the number of words, and every place where a notice stands.

    The new column is a struct of ``n_words`` and ``places``. A place has the
    number of the ``notice`` in the list, its ``label``, the word it starts at
    (from 0) and ``share``, from 0 to 1: the part of the notice, weighted by
    rarity, that stands there word for word. Places are ordered by notice and
    start; overlapping ones are all listed.

    Null and empty texts have no words and no places. Long texts are read
    whole. Repeated rows are judged each by itself, and all columns of ``docs``
    stay; a column called ``found_col`` is replaced. Of words that are equally
    rare, the first in the notice is looked up. ``rarity`` is counted over
    ``docs`` unless it is given.
    """
    if not notices:
        raise ValueError("no notices to look for")
    rarity = word_rarity(docs, notices, text_col) if rarity is None else rarity
    postings: dict[str, list[Column]] = {}
    for number, notice in enumerate(notices):
        word, entry = _index_entry(number, notice, rarity)
        postings.setdefault(word, []).append(entry)
    labels = _literal([F.lit(n.label) for n in notices], "string")
    taken, name = {c.lower() for c in docs.columns}, "words"
    while name in taken:
        name = f"_{name}"
    words = F.col(f"{name}.listed")

    def begins(word: str, entries: list[Column]) -> Column:
        """Places at which the notices with this rarest word would begin."""
        seen = F.array_compact(F.transform(words, lambda w, i: F.when(w == word, i)))
        return F.flatten(F.transform(seen, lambda i: F.transform(
            F.array(*entries), lambda e: F.struct(e["notice"].alias("notice"), (i - e["at"]).alias("start"), e.alias("entry")))))

    def holds(place: Column) -> Column:
        return (place["start"] >= 0) & F.forall(place["entry"]["phrases"], lambda p: F.slice(
            words, place["start"] + p["start"] + 1, F.size(p["words"])) == p["words"])

    def described(place: Column) -> Column:
        shares = F.transform(place["entry"]["words"], lambda w, i: F.when(
            F.get(words, place["start"] + i) == w["word"], w["share"]).otherwise(0.0))
        share = F.aggregate(shares, F.lit(0.0), lambda total, x: total + x)
        return F.struct(place["notice"].alias("notice"), F.get(labels, place["notice"]).alias("label"),
                        place["start"].alias("start"), F.least(F.round(share, 9), F.lit(1.0)).alias("share"))

    # Most texts have none of the looked-up words; their words are counted and not kept.
    all_words = text_words(F.col(text_col))
    indexed = F.arrays_overlap(all_words, _literal([F.lit(w) for w in sorted(postings)], "string"))
    listed = F.struct(F.size(all_words).cast("bigint").alias("n_words"), F.when(indexed, all_words).alias("listed"))
    places = F.concat(*[F.transform(F.filter(begins(w, e), holds), described) for w, e in sorted(postings.items())])
    none = F.array().cast("array<struct<notice:int,label:string,start:int,share:double>>")
    found = F.struct(F.col(f"{name}.n_words").alias("n_words"), F.coalesce(F.array_sort(places), none).alias("places"))
    kept = [c for c in docs.columns if c.lower() != found_col.lower()]
    return docs.withColumn(name, listed).select(*[F.col(f"`{c}`") for c in kept], found.alias(found_col))
