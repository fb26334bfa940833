"""Documents that contain passages of evaluation benchmarks.

A prefix-filtered set join. Benchmark items are cut into windows of
consecutive words, windows into shingles. A document can hold a window only
if it holds all of its shingles, so it is enough to join on the window's
rarest one, with shingles ranked by how often the documents use them. Length
and position then decide whether the window fits around the match, and its
words are compared one by one.

Documents are read once. Runs of neighbouring benchmark shingles are all that
leaves the scan: a bit table of fixed size tells which shingles may belong to
the benchmark. A larger benchmark fills the table and lets more text through
to the join, which stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.tables import bit_table, known_bits, written
from staycast.llm.tokens import ALNUM, Slice, Words, find_words, ngrams, slices, word_hashes

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
TABLE_BITS = 22
MIN_PERCENT = 5

_RUN = pa.struct([("start", pa.int64()), ("words", pa.list_(pa.string())), ("shingles", pa.list_(pa.int64()))])
_RUN_SQL = "struct<start:bigint,words:array<string>,shingles:array<bigint>>"


def _texts(part: Slice, words: Words, lo: int, hi: int) -> list[str]:
    return [part.data[a:b].tobytes().lower().decode()
            for a, b in zip(words.starts[lo:hi].tolist(), words.ends[lo:hi].tolist(), strict=True)]


def _window_cutter(window: int, width: int):
    """Every window of an item; an item with fewer words is one window."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                words = find_words(part, ALNUM)
                hashes = word_hashes(part, words)
                rows = []
                for i, (lo, hi) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
                    text = _texts(part, words, lo, hi)
                    size, k = min(window, hi - lo), min(width, hi - lo)
                    item = batch.column(0)[part.first + i].as_py()
                    rows += [(item, text[s:s + size], k, ngrams(hashes[lo + s:lo + s + size], k).view(np.int64))
                             for s in range(hi - lo - size + 1) if size]
                columns = list(zip(*rows, strict=True)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], batch.column(0).type), pa.array(columns[1], pa.list_(pa.string())),
                     pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.list_(pa.int64()))],
                    ["item", "words", "width", "shingles"])
    return cut


def _run_finder(table: np.ndarray, widths: list[int]):
    """Each document's word count and its runs of shingles that the bit table knows."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                words = find_words(part, ALNUM)
                hashes = word_hashes(part, words)
                runs = [[] for _ in range(part.last - part.first)]
                for k in widths:
                    grams = ngrams(hashes, k)
                    known = np.flatnonzero(known_bits(table, grams))
                    text = np.searchsorted(words.bounds, known, "right") - 1
                    inside = known + k <= words.bounds[text + 1]
                    known, text = known[inside], text[inside]
                    if not len(known):
                        continue
                    breaks = np.flatnonzero((np.diff(known) != 1) | (np.diff(text) != 0)) + 1
                    for run in np.split(np.arange(len(known)), breaks):
                        lo, hi, doc = int(known[run[0]]), int(known[run[-1]]), int(text[run[0]])
                        runs[doc].append({"start": lo - int(words.bounds[doc]), "words": _texts(part, words, lo, hi + k),
                                          "shingles": grams[lo:hi + 1].view(np.int64).tolist()})
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.last - part.first), pa.array(words.counts, pa.int64()),
                     pa.array(runs, pa.list_(_RUN))], ["id", "n_words", "runs"])
    return find


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
                  width: int = SHINGLE_WORDS, bits: int = TABLE_BITS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """How much of each document is benchmark text, and from which items.

    Returns one row per row of ``docs``: ``id_col``, ``n_words``, ``n_hit``
    (words inside any occurrence of an item's window), ``items`` (sorted ids,
    as text, of items with an occurring window) and ``contaminated`` (at least
    ``min_percent`` of the words are hit). Words are runs of ASCII letters,
    digits and non-ASCII characters, A-Z lower-cased. Null and empty texts have
    no words; items without words or without an id match nothing. A repeated
    document row gives a repeated result row; a repeated item counts once.
    """
    item_kind = benchmark.schema[item_id_col].dataType.simpleString()
    windows = written(
        benchmark.select(F.col(item_id_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
        .where("item is not null")
        .mapInArrow(_window_cutter(window, width),
                    f"item {item_kind}, words array<string>, width int, shingles array<bigint>").distinct(), "windows")
    pieces = windows.select("item", "words", "width", F.posexplode("shingles").alias("offset", "shingle"))
    widths = sorted(r[0] for r in windows.select("width").distinct().collect())  # at most `width` values
    table = bit_table(pieces.select("shingle"), bits)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_kind = source.schema["id"].dataType.simpleString()
    # The row number is fixed by the write and tells repeated ids apart.
    scanned = written(source.mapInArrow(_run_finder(table, widths), f"id {id_kind}, n_words bigint, runs array<{_RUN_SQL}>")
                      .withColumn("row", F.monotonically_increasing_id()), "benchmark-runs")
    uses = (scanned.select("row", F.explode("runs").alias("run"))
            .select("row", "run", F.posexplode("run.shingles").alias("at", "shingle"))
            .select("row", F.shiftright("row", 33).alias("part"), "shingle", (F.col("run.start") + F.col("at")).alias("position"),
                    F.least("at", F.lit(window)).alias("before"),
                    F.expr(f"slice(run.words, at - least(at, {window}) + 1, {2 * window})").alias("near")))

    # A row's upper bits number the part of the scan that it came from.
    places = written(uses.groupBy("shingle", "part").agg(F.count("*").alias("uses")), "shingle-uses")
    counts = places.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    prefix = (pieces.join(counts, "shingle").groupBy("item", "words")
              .agg(F.min(F.struct("uses", "shingle", "offset")).alias("rarest"),
                   F.count("*").alias("found"), F.first("width").alias("width"))
              # A window with a shingle that no document uses cannot occur.
              .where(F.col("found") == F.size("words") - F.col("width") + 1)
              .select("item", "words", "rarest.shingle", "rarest.offset"))
    fits = ((F.col("offset") <= F.col("before"))
            & (F.size("near") - F.col("before") + F.col("offset") >= F.size("words")))
    # Windows go to each part that uses their shingle, so a very common one is spread over as many tasks.
    sent = written(prefix, "prefixes").join(places.select("shingle", "part"), "shingle")
    hits = written(
        uses.join(sent, ["shingle", "part"]).where(fits)
        .where(F.expr("slice(near, before - offset + 1, size(words)) = words"))
        .select("row", "item", (F.col("position") - F.col("offset")).alias("start"), F.size("words").alias("size")),
        "benchmark-hits")

    earlier = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    covered = (hits.groupBy("row", "start").agg(F.max("size").alias("size"))
               .withColumn("reached", F.coalesce(F.max(end).over(earlier), F.lit(0)))
               .groupBy("row").agg(F.sum(F.greatest(F.lit(0), end - F.greatest("start", "reached"))).alias("n_hit")))
    items = hits.groupBy("row").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (scanned.select("row", "id", "n_words").join(covered, "row", "left").join(items, "row", "left")
            .select(F.col("id").alias(id_col), "n_words", n_hit.cast("bigint").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (F.lit(100) * n_hit >= F.lit(min_percent) * F.col("n_words"))).alias("contaminated")))
