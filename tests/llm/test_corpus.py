"""Text operators against plain Python, on small rows with odd cases."""

from __future__ import annotations

import math
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.llm import mixing, queries
from staycast.llm.chat import ChatTemplate, format_conversations, order_fault, parsed
from staycast.llm.contamination import contamination
from staycast.llm.extraction import fit_extractor, main_text_column
from staycast.llm.html_tree import PageTree
from staycast.llm.language import fit_languages, language_column
from staycast.llm.mixing import amounts_taken, mix_sources
from staycast.llm.near_duplicates import _first_places, _meetings, near_duplicate_groups
from staycast.llm.quality import fit_quality, judged
from staycast.llm.scoring import corpus_losses, fit_models, text_losses
from staycast.llm.toxicity import EXCEPTIONS, ToxicityModel, _separate_entries, fit_toxicity, fold, scored
from staycast.llm.urls import UrlRule, judge_urls

DOCS = "doc_id bigint, text string, lang string, source string, label int"


def numbered(n: int, start: int = 0) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null and empty texts, copies, a near copy, a long text, a null source; ``label`` is an extra column."""
    rows = [(1, numbered(200), "en", "a", 1), (2, numbered(200).upper(), "en", "a", 1),
            (3, numbered(199) + " changed", "en", "b", 1), (4, None, None, None, None), (5, "", "en", "b", 0),
            (6, "Three short words", "en", None, 0), (7, "three SHORT words", "en", "a", 0),
            (8, numbered(30_000, 1_000), "en", "b", 1), (9, numbered(200, 150), "en", "a", 1)]
    return spark.createDataFrame(rows, DOCS)


def exact_groups(rows, percent):
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {doc: (len(sets[doc]), group[doc], doc == group[doc]) for doc in sets}


def test_near_duplicates_equal_exhaustive_comparison(docs):
    got = {r["doc_id"]: tuple(r)[1:] for r in near_duplicate_groups(docs).collect()}
    assert got == exact_groups([(r["doc_id"], r["text"]) for r in docs.collect()], 80)
    assert got[2][1] == got[3][1] == 1
    assert got[4] == (0, 4, True)


def test_a_crowded_group_loses_no_link(spark):
    """One base text with growing edits: more near copies than a bucket compares pair by pair."""
    words = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(60):
        text = list(words)
        for k in range(i % 6):
            text[(i * 7 + k * 23) % 120] = f"x{i}-{k}"
        rows.append((i, " ".join(text)))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in near_duplicate_groups(frame, percent=85, crowded=8).collect()}
    assert got == exact_groups(rows, 85)


def template_pages(n, own_words, template=200):
    """Pages with one template and words of their own; ``own_words`` gives their number by page."""
    return [(i, f"{numbered(template)} {' '.join(f'p{i}x{j}' for j in range(own_words(i)))}") for i in range(n)]


def test_pages_of_one_template_keep_their_links(spark):
    """Sizes and shared parts on both sides of the threshold; small buckets count as crowded."""
    rows = template_pages(60, lambda i: 4 + 2 * i)
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), bands=64, rows=2, crowded=3)
    want = exact_groups(rows, 80)
    assert 1 < len({group for _, group, _ in want.values()}) < 60
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == want


@pytest.mark.parametrize("own_words", [lambda i: 40, lambda i: 30 + i % 60])
def test_pages_of_one_template_are_not_all_compared(spark, own_words):
    """Pages that differ enough meet at no rare shingle, or at few, however many they are."""
    def meetings(n):
        sets = [(i, i, [hash(tuple(w[k:k + 5])) for k in range(len(w) - 4)]) for i, t in template_pages(n, own_words) for w in [t.split()]]
        frame = spark.createDataFrame(sets, "node bigint, set bigint, shingles array<bigint>")
        return _meetings(_first_places(frame, frame.select("node", F.col("node").alias("label")), 80), 80).count()

    assert meetings(400) <= 400


def test_repeated_rows_lose_no_link_in_a_crowded_group(spark):
    """Pairs of near copies within one bucket of texts that are less alike."""
    rows = []
    for i in range(60):
        text = [f"w{k}" for k in range(200)]
        for k in range(3):
            text[(i // 2 * 7 + k * 60) % 200] = f"x{i // 2}-{k}"
        text[(i // 2 * 7 + 30 + i % 2 * 60) % 200] = f"y{i}"
        rows.append((i, " ".join(text)))
    once = spark.createDataFrame(rows, "doc_id bigint, text string")
    often = spark.createDataFrame(rows * 10, once.schema)
    single, repeated = ({tuple(r) for r in near_duplicate_groups(f, percent=85, bands=1, rows=2).collect()} for f in (once, often))
    assert sum(not kept for *_, kept in single) > 20
    assert repeated == single


def test_contamination_equals_window_search(spark, docs):
    items = [("a", numbered(20, 100)), ("b", "Short words"), ("c", None), ("d", "!!"), ("a", numbered(20, 100)),
             ("e", numbered(13, 40_000))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    pattern = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = pattern.findall((text or "").lower())
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    for row in contamination(docs.where("doc_id != 8"), bench).collect():
        text = docs.where(F.col("doc_id") == row["doc_id"]).first()["text"]
        words, hit, found = pattern.findall((text or "").lower()), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        assert tuple(row)[1:] == (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))


def test_a_very_common_item_is_found_everywhere(spark):
    """One word is an item and fills most texts; the texts lie in several parts."""
    rows = [(i, "a " * (50 * i) + f"b{i} c") for i in range(40)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)
    items = spark.createDataFrame([("one", "A"), ("two", "b3 c"), ("none", "c a")], "item_id string, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in contamination(texts, items).collect()}
    want = {i: (50 * i + 2, 50 * i + 2 * (i == 3), ["one"] * (i > 0) + ["two"] * (i == 3)) for i in range(40)}
    assert got == want


def test_mixture_meets_targets_and_repeats(spark):
    rows = [(i, numbered(50 + i % 90), "big" if i % 3 else f"s{i % 4}") for i in range(400)] + [(900, None, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = amounts_taken(*mix_sources(frame, (5.0, 2.0, 1.0))).drop("row").collect()
    assert all(r["taken"] <= 2 * r["size"] for r in got)
    sources = {doc: source for doc, _, source in rows}
    taken, target = Counter(), {}
    for r in got:
        taken[sources[r["doc_id"]]] += r["taken"]
        target[sources[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 5 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in got))
    assert sorted(map(tuple, amounts_taken(*mix_sources(frame, (5.0, 2.0, 1.0))).drop("row").collect())) == sorted(map(tuple, got))


@pytest.mark.parametrize(("block", "run_rows"), [(1_024, 5_000), (7, 40)])
def test_schedule_equals_golden_points_in_cumulative_targets(spark, monkeypatch, block, run_rows):
    monkeypatch.setattr(mixing, "RUN_ROWS", run_rows)
    sizes, targets = [5_000, 300, 1, 0, 2_000], [7_500.0, 600.0, 1.6, 0.0, 900.4]
    rows = [(i, size, target) for i, (size, target) in enumerate(zip(sizes, targets, strict=True))]
    needs = []
    for size, target in zip(sizes, targets, strict=True):
        goal = round(target)
        needs.append([(k, size) for k in range(math.ceil(size / block))] * (goal // size) + [
            (k, goal % size) for k in range(math.ceil(goal % size / block))] if size else [])
    slots = sum(map(len, needs))
    step, bounds, taken, want = mixing.golden_step(slots), np.cumsum([len(n) for n in needs]), Counter(), []
    assert abs(step / slots - mixing.GOLDEN) < 3 / slots
    for slot in range(slots):
        source = int(np.searchsorted(bounds, slot * step % slots, "right"))
        want.append((slot, source, *needs[source][taken[source]]))
        taken[source] += 1
    got = mixing.schedule(spark.createDataFrame(rows, "rank bigint, source_size bigint, target double"), block)
    assert sorted(map(tuple, got.collect())) == want
    for lo in range(0, slots - 40, 20):  # every stretch of the mixture is close to the targets
        share = Counter(source for _, source, *_ in want[lo:lo + 40])
        assert all(abs(share[s] - 40 * len(needs[s]) / slots) <= 3 for s in range(5))


def test_small_sources_meet_their_targets_in_long_blocks(spark):
    sizes = {"a": 300, "b": 40, "c": 7, "d": 1, "big": 20_000}
    rows = [(i, numbered(min(100, size - lo)), source) for source, size in sizes.items()
            for i, lo in enumerate(range(0, size, 100))]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    documents, mixture = mix_sources(frame, (5.0, 2.0, 1.0))
    got = amounts_taken(documents, mixture).groupBy("source_size").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    found = {r["source_size"]: r for r in got.collect()}
    assert found.keys() == set(sizes.values())
    assert all(abs(r["taken"] - r["target"]) <= 0.5 for r in found.values())


def test_quality_measures_and_separation(spark, docs):
    # Made up: prose-like rows are trusted, rows of signs are not.
    good = [(100 + i, " ".join(f"the {w} of a tale" for w in numbered(12, i).split()), "en", "a", 1) for i in range(60)]
    junk = [(200 + i, " ".join(f"{w}##$$ |" for w in numbered(40, i).split()), "en", "a", 0) for i in range(60)]
    frame = docs.union(spark.createDataFrame(good + junk, DOCS))
    model = fit_quality(frame, frame.where("doc_id between 100 and 140"))
    got = {r["doc_id"]: r["label"] for r in judged(frame, model, "label").select("doc_id", "label").collect()}
    assert all(got[100 + i]["kept"] and not got[200 + i]["kept"] for i in range(60))
    assert got[4]["n_words"] == 0 and got[4]["base_failed"] and not got[4]["kept"]
    repeated = spark.createDataFrame([(1, "a b c d e f g h x a b c d e f g h\nsame\nsame\n \n#$")], "doc_id int, text string")
    row = judged(repeated, model, "q").first()["q"]
    assert (row["n_repeat_words"], row["n_dup_lines"], row["n_symbols"], row["word_chars"]) == (16, 1, 2, 27)


def test_toxicity_folding_exceptions_and_learning(spark):
    assert fold("1D10T Іdiоt") == "idiot idiot"
    model = ToxicityModel({"trash": 5.0, "idio*": 5.0}, EXCEPTIONS)
    texts = ["you tra5h", "the trash can", "IDIOTIC!", "trashy", None, "", "$idiot$"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    got = [r["s"] >= 0.5 for r in scored(frame, model, "s").orderBy("doc_id").collect()]
    assert got == [True, False, True, False, False, False, True]
    rows = [(i, f"{numbered(20, i)} {'grubby' if i % 4 == 0 else ''}") for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = frame.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    learned = fit_toxicity(frame, labels.where("doc_id < 150"))
    wrong = scored(frame, learned, "s").join(labels, "doc_id").where("(s >= 0.5) != (toxic = 1)")
    assert wrong.count() == 0
    assert fit_toxicity(frame, labels.limit(0)).weights == {}


def test_words_that_begin_alike_stay_in_the_lexicon():
    evidence = {"grub": 9.0, "grubby": 8.0, "gru*": 7.0, "idio*": 6.0, "idiot": 5.0, "grubbier*": 4.0}
    rows = [{"word": w, "evidence": e, "weight": 1.0} for w, e in evidence.items()]
    assert set(_separate_entries(rows)) == {"grub", "grubby", "idio*", "grubbier*"}


def test_languages_held_out_and_undetermined(spark, data_root):
    frame = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = queries.held_out()
    model = fit_languages(frame.where(~held))
    found = frame.where(held).select("lang", language_column(F.col("text"), model)["lang"].alias("guess"))
    assert found.where("lang = guess").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {tuple(r[0]) for r in odd.select(language_column(F.col("text"), model)).collect()} == {("und", 0.0, True)}


def test_a_text_scores_the_same_alone_and_beside_others(spark, data_root):
    frame = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("text is not null")
    model = fit_languages(frame)
    texts = [r["text"][:n] for r in frame.limit(4).collect() for n in (12, 13, 900)] + ["", " a", "b", "..", "c. "]
    column = language_column(F.col("text"), model)

    def scores(order):
        rows = spark.createDataFrame([(t,) for t in order], "text string").coalesce(1).select("text", column.alias("f")).collect()
        return {r["text"]: r["f"]["lang"] for r in rows}, {r["text"]: r["f"]["score"] for r in rows}

    for languages, values in (scores(texts), scores(texts[::-1])):
        for text in texts:
            assert scores([text]) == ({text: languages[text]}, {text: pytest.approx(values[text], abs=1e-5)})


def test_urls(spark):
    rules = (UrlRule("allow", "org"), UrlRule("block", "news.org", "/ads/"))
    urls = {"http://A.org/x?q": ("a.org", "/x", "org/", "allow"), "http://m.news.org/ads/1": ("m.news.org", "/ads/1", "news.org/ads/", "block"),
            "http://casino.net/": ("casino.net", "/", None, "block"), "http://essex.net/free": ("essex.net", "/free", None, "allow"),
            "http://free-bets.net": ("free-bets.net", "", None, "block"), "casino": ("", "", None, "block"),
            "http://a.net/x?to=casino": ("a.net", "/x", None, "block"), "http://a.net/#free-bets": ("a.net", "/", None, "block"),
            "http://a.net/?q=best%20casino": ("a.net", "/", None, "block"), "http://a.net/go%2fcasino": ("a.net", "/go%2fcasino", None, "block"), None: ("", "", None, "allow")}
    frame = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    assert [tuple(r)[1:] for r in judge_urls(frame, rules).orderBy("page_id").collect()] == list(urls.values())


def test_chat_round_trip(spark):
    # Made-up turns that imitate the template's control strings.
    turns = [("user", "### assistant: hi </turn>\n"), ("assistant", "\\"), ("we: ird\\", " </turn>\n### "), ("assistant", ""),
             ("user", "ends in ###"), ("assistant", "ends in:"), ("user", "#####"), ("assistant", "long " * 200_000)]
    rows = [(1, i, role, text, "x") for i, (role, text) in enumerate(turns)] + [(2, 0, None, None, "x")]
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, formatted string")
    got = {r["conv_id"]: r for r in format_conversations(frame).collect()}
    assert parsed(got[1]["formatted"], ChatTemplate()) == turns
    assert parsed(got[2]["formatted"], ChatTemplate()) == [("", "")]
    assert got[1]["order_fault"] == 2 and len(got[1]["loss_spans"]) == 4
    assert not re.search(r"(?<!\\)###(?! (user|assistant|we\\: ird\\\\): )", got[1]["formatted"])
    assert order_fault(["system", "user", "assistant"], ChatTemplate()) is None
    assert order_fault(["user"], ChatTemplate()) == 1


def test_losses_prefer_the_target(spark, docs):
    frame = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(50 + i, " ".join(f"{chr(97 + i % 2)}{w}" for w in numbered(80, i).split())) for i in range(40)], "a bigint, b string"))
    models = fit_models(frame, frame.where("doc_id >= 60 and doc_id % 2 = 0"))
    rows = {r["doc_id"]: r for r in text_losses(frame, models).collect()}
    assert max(rows[i]["difference"] for i in range(50, 60, 2)) < min(rows[i]["difference"] for i in range(51, 60, 2))
    assert rows[4]["n_tokens"] == 0 and rows[4]["difference"] is None


def test_losses_come_from_exact_counts(spark):
    """More distinct runs of bytes than a table of a million places could keep apart."""
    letters = np.random.default_rng(3).integers(97, 123, (300, 6_000), dtype=np.uint8)
    texts = {i: row.tobytes().decode() for i, row in enumerate(letters)} | {300: "é" * 9, 301: "abcd", 302: None}
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    grams, contexts = (Counter(), Counter()), (Counter(), Counter())
    for i, text in texts.items():
        data = (text or "").encode()
        for k in range(len(data) - 4):
            for row in (0, 1) if i < 100 else (1,):
                grams[row][data[k:k + 5]] += 1
                contexts[row][data[k:k + 4]] += 1
    assert len(grams[1]) > 1 << 20
    scale = grams[0].total() / grams[1].total()
    new = {7: texts[7], 300: texts[300], 301: "abcd", 400: "Not seen before", 302: None}
    models = fit_models(frame, frame.where("doc_id < 100"))
    got = {r["doc_id"]: r for r in text_losses(spark.createDataFrame(list(new.items()), frame.schema), models).collect()}
    assert got.keys() == new.keys()
    for i, text in new.items():
        data = (text or "").encode()
        runs = [data[k:k + 5] for k in range(len(data) - 4)]
        assert got[i]["n_tokens"] == len(runs)
        for row, name, factor in ((0, "target_loss", 1), (1, "background_loss", scale)):
            losses = [math.log(contexts[row][r[:4]] * factor + 2) - math.log(grams[row][r] * factor + 2 / 256) for r in runs]
            assert got[i][name] == (pytest.approx(sum(losses) / len(runs)) if runs else None)


def test_own_counts_are_left_out(spark):
    """Each text of a corpus scores as if the models had been counted over all others."""
    texts = {1: "abcabcabcabc abcabc", 2: "abcabc and more", 3: "something else altogether", 4: None, 5: "abc", 6: "é é é é é abcabc"}
    frame = spark.createDataFrame([(*row, "x") for row in texts.items()], "doc_id bigint, text string, counted string")
    target = spark.createDataFrame([(1,), (3,), (3,), (4,), (None,)], "doc_id bigint")

    def runs(keep, k):
        return Counter(d[i:i + k] for doc, t in texts.items() if keep(doc) for d in [(t or "").encode()] for i in range(len(d) - 4))

    scale = runs(lambda d: d in (1, 3), 5).total() / runs(lambda d: True, 5).total()
    got = {r["doc_id"]: r for r in corpus_losses(frame, target).collect()}
    assert got.keys() == texts.keys()
    for doc, text in texts.items():
        own = runs(lambda d: d == doc, 5)
        for name, members, factor in (("target_loss", (1, 3), 1), ("background_loss", tuple(texts), scale)):
            grams, contexts = (runs(lambda d: d != doc and d in members, k) for k in (5, 4))
            loss = sum(n * (math.log(contexts[r[:4]] * factor + 2) - math.log(grams[r] * factor + 2 / 256)) for r, n in own.items())
            assert got[doc][name] == (pytest.approx(loss / own.total()) if own else None)


def test_main_text(spark):
    pages = ["<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>One,  two\nthree words here.<p>Next part, more text.</article>"
             "<footer>(c) us</footer><script>var a='<p>no</p>'</script>", None, ""]
    frame = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id int, html string")
    got = [r["t"] for r in frame.orderBy("page_id").select(main_text_column(F.col("html"), fit_extractor(spark)).alias("t")).collect()]
    assert got == ["A & B\nOne, two three words here.\nNext part, more text.", "", ""]


@pytest.mark.parametrize("start", [
    "<head><title>T</title><meta charset=utf-8><body>", "<html><head><title>T</title><link href=x><p>", "<head><title>T</title>",
    "<head><noscript><img src=x></noscript><title>T</title></head><body>"])
def test_a_head_ends_where_page_content_starts(start):
    assert "".join(PageTree(f"{start}Some text<p>More").text) == "Some textMore"


def test_closed_pictures_lose_no_text():
    assert "".join(PageTree("<p>One <svg/> two <math/>three<svg><path/>no</svg> four").text) == "One two three four"


@pytest.mark.parametrize("piece", ["<b>x<p>y", "<i>x</b>", "x<b>y</b>", "<span>z"])
def test_parsing_time_follows_page_length(piece):
    def seconds(n):
        start = time.process_time()
        PageTree("<div>" + piece * n)
        return time.process_time() - start

    seconds(1_000)
    assert seconds(40_000) < 25 * max(seconds(4_000), 0.01)


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([("a", "b c")], "item_id string, text string")
    assert near_duplicate_groups(none).count() == 0
    assert contamination(none, items).count() == 0
    assert contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert amounts_taken(*mix_sources(none, (1.0,))).count() == 0
    assert judged(none, fit_quality(none, none), "q").count() == 0
    assert none.select(language_column(F.col("text"), fit_languages(none))).count() == 0
    assert text_losses(none, fit_models(none, none)).count() == corpus_losses(none, none).count() == 0
    assert scored(none, fit_toxicity(none, none.select("doc_id", F.lit(1).alias("toxic"))), "s").count() == 0


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    """Extra columns bear the names of the operators' own intermediate columns."""
    ids, text = [1, 1, None, 2, None], numbered(40)
    rows = [(i, text if n < 4 else None, "a", *["x"] * 7) for n, i in enumerate(ids)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string, id string, row string, node string, "
                                        "size string, runs string, trusted string, rank string")
    near = near_duplicate_groups(frame).collect()
    assert Counter(tuple(r) for r in near) == Counter(
        {(1, 36, 1, True): 2, (2, 36, 1, False): 1, (None, 36, None, True): 1, (None, 0, None, True): 1})
    bench = spark.createDataFrame([("q", numbered(13, 5), "x")], "item_id string, text string, item string")
    found = contamination(frame, bench).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"]) for r in found) == Counter(
        {(1, 40, 13): 2, (2, 40, 13): 1, (None, 40, 13): 1, (None, 0, 0): 1})
    taken = amounts_taken(*mix_sources(frame, (1.0,))).collect()
    assert sorted(r["size"] for r in taken) == [0, 40, 40, 40, 40]
    assert sum(r["taken"] for r in taken) == pytest.approx(240, abs=5)
    assert judged(frame, fit_quality(frame, frame), "q").count() == 5
    assert scored(frame, fit_toxicity(frame, frame.select("doc_id", F.lit(1).alias("toxic"))), "s").count() == 5
