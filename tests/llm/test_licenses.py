"""Licence notices against a search at every word."""

from __future__ import annotations

import pytest
from tests.llm.plain import words_of
from pyspark.sql import functions as F

from staycast.llm.licenses import NOTICES, Notice, find_notices, word_rarity
from staycast.llm.queries import document_licenses

SCHEMA = "doc_id bigint, text string, words string, found string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with notices, some broken, upper-cased, repeated or at the very end."""
    bsd = NOTICES[13].text
    texts = ["Under the MIT License. mit-license; MIT licenses, mit license", None, "", "!?", "mit\nlicense", "license mit",
             "GNU General Public License, general public License", bsd.upper(), bsd[:-1], bsd.replace("source", "sauce"),
             "é MIT LİCENSE, the Apache  License", " ".join(f"w{i}" for i in range(60_000)) + " apache license",
             "permission is hereby granted free of charge to some person obtaining a copy", "mit mit license license"]
    return [(i, t, "x", "y") for i, t in enumerate([*texts, texts[0]])]


def test_places_equal_a_search_at_every_word(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    got = find_notices(frame, found_col="notices")
    assert got.columns == [*frame.columns, "notices"]
    for r in got.collect():
        words, want = words_of(r["text"]), []
        for number, notice in enumerate(NOTICES):
            for start in range(len(words)):
                if all(words[start + at:start + at + len(own)] == own for at, own in notice.phrase_starts()):
                    want.append((number, notice.label, start))
        assert r["notices"]["n_words"] == len(words)
        assert [tuple(p)[:3] for p in r["notices"]["places"]] == want
        assert all(0 < p["share"] <= 1 for p in r["notices"]["places"])


def test_share_tells_how_much_of_a_notice_stands(spark):
    notice = Notice("x", "free to use and share alike with credit", ("free to use",))
    frame = spark.createDataFrame([(1, notice.text), (2, "free to use and share alike"), (3, "free use")], "a int, text string")
    shares = [[p["share"] for p in r["f"]["places"]] for r in find_notices(frame, (notice,), found_col="f").orderBy("a").collect()]
    assert shares[0] == [1.0] and 0 < shares[1][0] < 1 and shares[2] == []


def test_rarity_counts_every_document(spark, rows):
    frame = spark.createDataFrame(rows * 3, SCHEMA)
    rarity = word_rarity(frame, NOTICES)
    uses = {w: sum(w in words_of(t) for _, t, *_ in rows * 3) for w in rarity}
    assert sorted(rarity, key=lambda w: (rarity[w], w)) == sorted(uses, key=lambda w: (-uses[w], w))


def test_query_columns(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).select("doc_id", "text", F.lit("en").alias("found")).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in document_licenses(spark, str(tmp_path)).collect()}
    names = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for i, text, *_ in rows:
        words = words_of(text)
        found = [(s, label) for name, label in names.items() for s in range(len(words)) if tuple(words[s:s + len(name)]) == name]
        starts, labels = [s for s, _ in found], sorted({label for _, label in found})
        assert got[i][:5] == (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(got[i][5].split(",")) and 0 <= got[i][6] <= 1
    assert got[7][5] == "bsd"


def test_empty_table(spark, rows):
    assert find_notices(spark.createDataFrame(rows, SCHEMA).limit(0)).count() == 0
