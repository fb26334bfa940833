"""Ranked search for many queries over all documents, by sequential reads.

Documents are scanned once for the words of the queries and kept as postings,
in blocks of neighbouring documents. Within a block every word has a list of
its documents, those with the highest impact first. A query reads its lists
from the top, in steps (NRA, no random access). What has been read of a
document is its lowest possible score; what the unread lists could still add,
at most their next impact each, gives the highest. Documents that cannot
reach the best ones drop out. Reading goes on until it is certain which
documents are the best, in which order, and with which scores.

The best documents of all blocks together hold the best of the corpus, so
only a few rows per query and block are shuffled. Queries are taken in sets of
bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.tables import written
from staycast.llm.tokens import ALNUM, find_words, slices, word_hashes

TOP = 10
QUERY_SET = 2_000
FIRST_STEP = 256
BLOCK_POSTINGS = 1 << 22


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each query's distinct words, as hashes, and how often it repeats them."""
    for batch in batches:
        for part in slices(batch.column(1)):
            words = find_words(part, ALNUM)
            hashes = word_hashes(part, words)
            found = [np.unique(hashes[lo:hi], return_counts=True)
                     for lo, hi in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, part.last - part.first),
                 pa.array([w.view(np.int64).tolist() for w, _ in found], pa.list_(pa.int64())),
                 pa.array([n.tolist() for _, n in found], pa.list_(pa.int64()))], ["query", "words", "repeats"])


def _posting_scan(vocabulary: np.ndarray):
    """Each document's number of words, and which words of the vocabulary it uses how often."""
    size = len(vocabulary)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                words = find_words(part, ALNUM)
                hashes = word_hashes(part, words)
                place = np.minimum(np.searchsorted(vocabulary, hashes), size - 1)
                known = vocabulary[place] == hashes
                text = np.repeat(np.arange(len(words.counts)), words.counts)[known]
                pairs, uses = np.unique(text * size + place[known], return_counts=True)
                offsets = np.searchsorted(pairs, np.arange(part.last - part.first + 1) * size).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.last - part.first), pa.array(words.counts, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array((pairs % size).astype(np.int32))),
                     pa.ListArray.from_arrays(offsets, pa.array(uses.astype(np.int64)))], ["id", "n_words", "words", "uses"])
    return scan


class ImpactLists:
    """The documents of a block by word, those with the highest impact first."""

    def __init__(self, documents: int, words: np.ndarray, docs: np.ndarray, impacts: np.ndarray) -> None:
        self.documents = documents
        order = np.lexsort((docs, -impacts, words))
        self.docs, self.impacts = docs[order], impacts[order]
        self.words, self.starts = np.unique(words[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(docs))

    def list_of(self, word: int) -> tuple[np.ndarray, np.ndarray] | None:
        at = np.searchsorted(self.words, word)
        if at == len(self.words) or self.words[at] != word:
            return None
        return self.docs[self.starts[at]:self.ends[at]], self.impacts[self.starts[at]:self.ends[at]]


def best_documents(lists: ImpactLists, query: list[tuple[int, int]], top: int = TOP,
                   step: int = FIRST_STEP) -> list[tuple[int, int]]:
    """The ``top`` documents of a block with a score above 0, as (document, score), highest first.

    ``query`` has words with their factors. Equal scores go to the smaller document number.
    """
    read = [(factor, found) for word, factor in query if factor > 0 and (found := lists.list_of(word))]
    slot = np.full(lists.documents, -1)  # where a document stands among the open ones
    open_docs, low = np.zeros(0, np.int64), np.zeros(0, np.int64)
    seen = np.zeros((len(read), 0), dtype=bool)
    begin, entry = 0, True
    while read:
        ends = [min(begin + step, len(docs)) for _, (docs, _) in read]
        if entry:
            new = np.unique(np.concatenate([docs[begin:end] for end, (_, (docs, _)) in zip(ends, read, strict=True)]))
            new = new[slot[new] == -1]
            slot[new] = np.arange(len(open_docs), len(open_docs) + len(new))
            open_docs, low = np.append(open_docs, new), np.append(low, np.zeros(len(new), np.int64))
            seen = np.hstack([seen, np.zeros((len(read), len(new)), dtype=bool)])
        ahead = np.zeros(len(read), np.int64)
        for i, (end, (factor, (docs, impacts))) in enumerate(zip(ends, read, strict=True)):
            at = slot[docs[begin:end]]
            inside = at >= 0
            low[at[inside]] += factor * impacts[begin:end][inside]
            seen[i, at[inside]] = True
            ahead[i] = factor * impacts[end] if end < len(docs) else 0
        high = low + ahead.sum() - ahead @ seen
        # The best by their lowest scores; of equal ones the smaller number.
        first = np.lexsort((open_docs, -low))[:top]
        if len(first) == top:
            floor, last = low[first[-1]], open_docs[first[-1]]
            entry = entry and ahead.sum() >= floor
            keep = (high > floor) | ((high == floor) & (open_docs <= last))
            slot[open_docs[~keep]] = -2
            open_docs, low, high, seen = open_docs[keep], low[keep], high[keep], seen[:, keep]
            slot[open_docs] = np.arange(len(open_docs))
        begin, step = begin + step, step * 2
        if not ahead.any() or (not entry and len(open_docs) <= top and (low == high).all()):
            break
    order = np.lexsort((open_docs, -low))[:top]
    return [(int(open_docs[i]), int(low[i])) for i in order if low[i] > 0]


def _block_search(queries: list[tuple[int, list[tuple[int, int]]]], documents: int, total_words: int, top: int):
    """The best documents of every query in each block of postings."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            offsets = whole.column(2).offsets.to_numpy()
            first = 0
            while first < whole.num_rows:
                last = max(int(np.searchsorted(offsets, offsets[first] + BLOCK_POSTINGS, "right")) - 1, first + 1)
                block = whole.slice(first, min(last, whole.num_rows) - first)
                first += block.num_rows
                # By id, so that of equal scores the smaller id comes first.
                block = block.take(pa.compute.sort_indices(block.column(0)))
                sizes = block.column(1).to_numpy()
                length = 25 + 75 * sizes * documents // total_words
                docs = np.repeat(np.arange(block.num_rows), pa.compute.list_value_length(block.column(2)).to_numpy())
                uses = block.column(3).flatten().to_numpy()
                lists = ImpactLists(block.num_rows, block.column(2).flatten().to_numpy(), docs,
                                    1_000_000_000 * uses // (1_000 * uses + 8 * length[docs]))
                found = [(query, doc, score) for query, words in queries for doc, score in best_documents(lists, words, top)]
                numbers, rows, scores = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers, pa.int32()), block.column(0).take(pa.array(rows, pa.int64())), pa.array(scores, pa.int64())],
                    ["number", "id", "score"])
    return search


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text", query_set: int = QUERY_SET) -> DataFrame:
    """Each query's ``top`` documents: ``query_id_col``, ``rank`` from 1, ``id_col`` and ``score``, above 0.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z
    lower-cased. A word held by df of the N documents that have words weighs
    ``floor(1000 ln((2N + 2) / (2df + 1)))``. It counts
    ``10^9 tf div (1000 tf + 8m)`` times that, where m is
    ``25 + 75 n N div L``, n the document's words and L those of all
    documents. Words that a query repeats count each time.

    Equal scores go by ascending id. Null and empty texts have no words: such
    queries give no rows and such documents are never found. Every document
    row is ranked by itself, rows without an id last among equals. Every query
    row is a query of its own. Long texts are read whole.
    """
    id_kind, query_kind = (frame.schema[c].dataType.simpleString() for frame, c in ((docs, id_col), (queries, query_id_col)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = written(queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_id_col).alias("name"),
                                   F.col(query_text_col).cast("string").alias("text")), "queries")
    parts = asked.count() // query_set + 1
    sets = []
    for part in range(parts):
        own = asked.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == part).select("query", "text")
        sets.append(_search_set(texts, own.mapInArrow(_query_words, "query bigint, words array<bigint>, repeats array<bigint>"),
                                id_kind, top))
    found = sets[0]
    for more in sets[1:]:
        found = found.union(more)
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(asked.drop("text"), "query")
            .select(F.col("name").cast(query_kind).alias(query_id_col), F.col("rank").cast("int").alias("rank"),
                    F.col("id").alias(id_col), "score"))


def _search_set(texts: DataFrame, queries: DataFrame, id_kind: str, top: int) -> DataFrame:
    """(query, id, score) of the best documents of every block, for one set of queries."""
    spark = texts.sparkSession
    rows = queries.where("size(words) > 0").collect()  # one set
    vocabulary = np.unique(np.array([w for r in rows for w in r["words"]], dtype=np.int64).view(np.uint64))
    if not len(vocabulary):
        return spark.createDataFrame([], f"query bigint, id {id_kind}, score bigint")
    postings = written(texts.mapInArrow(_posting_scan(vocabulary), f"id {id_kind}, n_words bigint, words array<int>, uses array<bigint>")
                       .where("n_words > 0"), "postings")
    size = postings.agg(F.count("*").alias("documents"), F.sum("n_words").alias("words")).first()
    used = postings.select(F.explode("words").alias("word")).groupBy("word").count().collect()  # the words of one set
    weight = {r["word"]: math.floor(1000 * math.log((2 * size["documents"] + 2) / (2 * r["count"] + 1))) for r in used}
    places = [np.searchsorted(vocabulary, np.array(r["words"], dtype=np.int64).view(np.uint64)).tolist() for r in rows]
    asked = [(number, [(w, n * weight[w]) for w, n in zip(own, r["repeats"], strict=True) if w in weight])
             for number, (own, r) in enumerate(zip(places, rows, strict=True))]
    names = spark.createDataFrame([(number, r["query"]) for number, r in enumerate(rows)], "number int, query bigint")
    found = postings.mapInArrow(_block_search(asked, size["documents"], size["words"] or 1, top),
                                f"number int, id {id_kind}, score bigint")
    return found.join(names, "number").select("query", "id", "score")
