"""Mined phrases against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from tests.llm.plain import LOWER

from staycast.llm import collocations as C


def plain_phrases(rows, most=4):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, most + 1):
                counts[lang or "und"].update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    return counts, total


def plain_collocations(rows, min_count, top):
    counts, total = plain_phrases(rows)
    for lang, uses in counts.items():
        known = {p: a for p, a in uses.items() if a >= min_count and " " in p}
        ranked = []
        for phrase, a in known.items():
            words = phrase.split(" ")
            if any(f" {phrase} " in f" {other} " and 100 * b >= 80 * a for other, b in known.items() if other != phrase):
                continue
            cuts = [(uses[" ".join(words[:k])], uses[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, (left, right) = min((2_000_000 * a // (sum(c)), k, c) for k, c in enumerate(cuts))
            ranked.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.fixture(scope="module")
def rows():
    """Few words, so that many phrases repeat; set phrases, odd spaces, a null language, one long text."""
    pick = random.Random(5)
    words = ["a", "B", "c", "dé", "E-f", "g#", "#", "new", "york"]
    made = []
    for i in range(400):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(pick.randrange(60)))
        made.append((text + " New York city" * (i % 3), pick.choice(["en", "en", "de", None])))
    return [*made, (None, "en"), ("", "fr"), ("one more", "it"), (" ".join(pick.choices(words, k=40_000)), "en"), made[0], made[0]]


@pytest.mark.parametrize(("min_count", "top", "rank_rows"), [(30, 2_000, 50_000), (9, 25, 60)])
def test_equal_to_counting_everything(spark, monkeypatch, rows, min_count, top, rank_rows):
    monkeypatch.setattr(C, "RANK_ROWS", rank_rows)
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, uses int").repartition(5)
    got = sorted(map(tuple, C.collocations(frame, top=top, min_count=min_count).collect()))
    want = sorted(plain_collocations(rows, min_count, top))
    assert len(want) > 20 and got == want


def test_counts_past_64_bits_are_exact(spark):
    big = 8_000_000_000_000
    rows = [("en", "a", 1, big + 1), ("en", "b", 1, big + 2), ("en", "a b", 2, big)]
    row = C._best_cuts(spark.createDataFrame(rows, "lang string, phrase string, size int, uses bigint")).first()
    assert row["score"] == 2_000_000 * big // (2 * big + 3)


def test_shards_lose_no_phrase(spark):
    """A phrase that reaches its support only in all shards together."""
    frame = spark.createDataFrame([("red tape",)] * 30 + [("green tape",)] * 29, "text string").selectExpr("text", "'en' as lang")
    found, _ = C.frequent_phrases(frame.repartition(30), shards=7)
    assert {r["phrase"] for r in found.where("size = 2").collect()} == {"red tape"}


def test_phrases_with_equal_short_hashes_are_counted_apart(spark):
    """The lowest 40 bits of these two phrases' hashes are the same."""
    frame = spark.createDataFrame([("a1876 b1428, a2173 b610, " * 30,)], "text string").selectExpr("text", "'en' as lang")
    found, _ = C.frequent_phrases(frame)
    assert {(r["phrase"], r["uses"]) for r in found.where("size = 2").collect()} == {("a1876 b1428", 30), ("a2173 b610", 30)}


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
