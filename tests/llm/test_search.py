"""Ranked search against scoring every document in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from tests.llm.plain import words_of

from staycast.llm import search as S


def plain_search(docs, queries, top=10):
    known = [(i, Counter(words_of(t))) for i, t in docs if words_of(t)]
    size, total = len(known), sum(c.total() for _, c in known)
    uses = Counter(w for _, c in known for w in c)
    for name, text in queries:
        scores = []
        for i, counts in known:
            m = 25 + 75 * counts.total() * size // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * uses[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 8 * m))
                        for w in words_of(text) if w in counts)
            scores.append((-score, i is None, i))
        yield from ((name, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:top], 1))


def made_rows():
    """Skewed words, copies with equal scores, odd texts and a long one."""
    pick = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(pick.choices(words, [1 / (k + 1) for k in range(60)], k=pick.randrange(1, 80))) for _ in range(300)]
    docs = [(i, t) for i, t in enumerate([*texts, *texts[:40], None, "", "?!", "W1 É é", " ".join(pick.choices(words, k=50_000))])]
    queries = [(f"q{i}", " ".join(pick.choices(words, k=pick.randrange(1, 30)))) for i in range(25)]
    return docs, [*queries, ("q1", "w1 w1 w2"), ("none", None), ("odd", "unseen"), ("é", "É w3"), (None, "w7")]


def test_equal_to_scoring_everything(spark, monkeypatch):
    docs, queries = made_rows()
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id bigint, text string, score string, words int").repartition(4)
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id string, text string, rank int")
    want = sorted(plain_search(docs, queries), key=str)
    assert len(want) > 200
    assert sorted(map(tuple, S.search(frame, asked).collect()), key=str) == want
    monkeypatch.setattr(S, "BLOCK_POSTINGS", 200)
    monkeypatch.setattr(S, "FIRST_STEP", 2)
    assert sorted(map(tuple, S.search(frame, asked, query_set=11).collect()), key=str) == want


def test_repeated_rows_and_missing_ids(spark):
    rows = [(3, "blue sky"), (3, "blue sky"), (None, "blue sky"), (1, "blue sea"), (2, "sea")]
    frame, asked = spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame([(7, "blue")], "item_id int, text string")
    assert [(r["rank"], r["doc_id"]) for r in S.search(frame, asked).orderBy("rank").collect()] == [(1, 1), (2, 3), (3, 3), (4, None)]


def test_reading_stops_when_the_best_are_certain():
    """Random lists: every depth of the first step gives the best documents with their whole scores."""
    rng = np.random.default_rng(2)
    for case in range(60):
        pairs = np.unique(rng.integers(0, 50 * 6, 200))
        words, docs, impacts = pairs % 6, pairs // 6, rng.integers(1, 9, len(pairs))
        query = [(int(w), int(f)) for w, f in enumerate(rng.integers(0, 4, 7))]
        score = Counter()
        for w, d, i in zip(words.tolist(), docs.tolist(), impacts.tolist(), strict=True):
            score[d] += i * query[w][1]
        want = sorted(((d, s) for d, s in score.items() if s), key=lambda x: (-x[1], x[0]))[:4]
        assert S.best_documents(S.ImpactLists(50, words, docs, impacts), query, 4, 1 + case % 7) == want


def test_empty_tables(spark):
    docs, asked = spark.createDataFrame([(1, "a b")], "doc_id int, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert S.search(docs.limit(0), asked).count() == 0
    assert S.search(docs, asked.limit(0)).count() == 0
