"""Near-duplicate documents by min-max hashing.

Each document is the set of its distinct word shingles. One hash function
gives two signature values, the smallest and the largest hash of the set, so
``hashes`` evaluations give ``2 * hashes`` values. Bands of the signature
bring similar sets into one bucket; every proposed pair is then confirmed on
the full sets, and linked documents form components.

Large groups cost no more than their size:

* documents with equal sets count as one from the start;
* in a crowded bucket, members are compared with its few best connected members
  only, and what stays apart is found over its rarest shingles (two sets as
  similar as the threshold must share one of them), so a group never emits
  all its pairs;
* components come from joins over tables written to shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.tables import bit_table, known_bits, written
from staycast.llm.tokens import SPACED, find_words, mix, shingle_sets, slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS = 32
ROWS_PER_BAND = 6
CROWDED = 16
CENTRES = 4
SIZE_STEP = 0.04
TABLE_BITS = 24
SEED = 71


def _multipliers(n: int) -> np.ndarray:
    return np.random.default_rng(SEED).integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def min_max_signature(shingles: np.ndarray, multipliers: np.ndarray, block: int = 4096) -> np.ndarray:
    """Smallest and largest value of every hash function over a non-empty set, side by side."""
    low = np.full(len(multipliers), np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(len(multipliers), dtype=np.uint64)
    for i in range(0, len(shingles), block):
        values = multipliers[:, None] * shingles[None, i:i + block]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.stack([low, high], axis=1).reshape(-1)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of neighbouring signature values; the band number is part of it."""
    rows = signature.reshape(bands, -1)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in rows.T:
        key = mix(key * np.uint64(31) + column)
    return key


def _sketcher(width: int, bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = _multipliers(bands * rows // 2)
        for batch in batches:
            for part in slices(batch.column(1)):
                words = find_words(part, SPACED)
                sets = shingle_sets(word_hashes(part, words), words.bounds, width)
                keys = [band_keys(min_max_signature(s, multipliers), bands).view(np.int64) if len(s) else None
                        for s in sets]
                first = np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)
                second = np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.last - part.first),
                     pa.array([len(s) for s in sets], pa.int64()), pa.array(first), pa.array(second),
                     pa.array(keys, pa.list_(pa.int64()))],
                    ["id", "n_shingles", "set_a", "set_b", "bands"])
    return sketch


def _set_builder(width: int, wanted: np.ndarray):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(known_bits(wanted, batch.column(2).to_numpy().view(np.uint64))))
            for part in slices(batch.column(1)):
                words = find_words(part, SPACED)
                sets = shingle_sets(word_hashes(part, words), words.bounds, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.last - part.first),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["id", "shingles"])
    return build


def _similar(common: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return F.lit(100) * common >= F.lit(percent) * (size_a + size_b - common)


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are at least ``percent`` similar."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(_similar(F.size(F.array_intersect("set_of_a", "set_of_b")),
                            F.size("set_of_a"), F.size("set_of_b"), percent))
            .select("a", "b").distinct())


def _pairs_of_small_buckets(members: DataFrame) -> DataFrame:
    """All pairs of buckets with a bounded number of members; equal buckets count once."""
    groups = (members.groupBy("band").agg(F.array_sort(F.collect_list("node")).alias("nodes"))
              .select("nodes").distinct())
    return (groups.select("nodes", F.posexplode("nodes").alias("at", "a"))
            .select("a", F.explode(F.expr("slice(nodes, at + 2, size(nodes))")).alias("b")).distinct())


def _size_band(n: Column) -> Column:
    return F.floor(F.log(n) / F.lit(SIZE_STEP))


def _first_places(sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """The places of each set's rarest shingles that a similar set can share first.

    Sets of a and b shingles that are similar enough share at least
    ``percent * (a + b) / (100 + percent)``. So the first shared one, in order
    of rarity, stands early enough in both to leave room for the others.
    ``reach`` is the size of the largest partner that a place leaves room for.
    """
    single = (sets.join(labels, "node").select("node", "set", "label", F.size("shingles").cast("bigint").alias("n"),
                                               F.explode("shingles").alias("shingle")))
    holders = single.groupBy("shingle").agg(F.count("*").alias("holders"))
    order = Window.partitionBy("node", "set").orderBy("holders", "shingle")
    return (single.join(holders, "shingle").withColumn("at", F.row_number().over(order))
            .where((F.lit(100) * (F.col("n") - F.col("at") + 1) >= F.lit(percent) * F.col("n")) & (F.col("holders") > 1))
            .select("shingle", "node", "label", "n", F.expr(f"{100 + percent} * (n - at + 1) div {percent} - n").alias("reach")))


def _meetings(first: DataFrame, percent: int) -> DataFrame:
    """Places of sets with different labels that meet at a shingle and at a size in reach.

    The smaller set of a pair must leave room for one at least as large, which
    few of its places do. Sets look for larger partners (bands from 0) and for
    smaller ones (bands below 0) by bands of sizes, so pages that share a
    template and are not near copies do not meet there.
    """
    # Most holders of a common shingle already share a label: only the others look for partners.
    usual = first.groupBy("shingle", "label").count().groupBy("shingle").agg(
        F.max(F.struct("count", "label"))["label"].alias("usual"), F.count("*").alias("labels"))
    n, reach, none = F.col("n"), F.col("reach"), F.array().cast("array<bigint>")
    least, most, below = n * F.lit(percent / 100), n * F.lit(100 / percent), F.least(reach, n - 1)
    larger = F.when(reach >= n, F.sequence(_size_band(n), _size_band(F.least(reach, most)))).otherwise(none)
    smaller = F.when(F.lit(100) * below >= F.lit(percent) * n, F.sequence(-1 - _size_band(below), -1 - _size_band(least))).otherwise(none)
    seeking = (first.join(usual.where("labels > 1"), "shingle").where("label != usual")
               .select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("node", "label", "n", "reach")],
                       F.explode(F.concat(larger, smaller)).alias("band")))
    own = F.when(reach > n, F.array(_size_band(n), -1 - _size_band(n))).otherwise(F.array(_size_band(n)))
    return seeking.join(first.select("*", F.explode(own).alias("band")), ["shingle", "band"])


def _rare_shingle_pairs(sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets with different labels that share one of their rarest shingles."""
    return (_meetings(written(_first_places(sets, labels, percent), "rare-shingles"), percent)
            .where("label_a != label and n <= reach_a and n_a <= reach")
            .select(F.least("node_a", "node").alias("a"), F.greatest("node_a", "node").alias("b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): (node, component), the smallest node of each.

    Every round takes the smallest label among a node's neighbours and then
    the label of that label, so long chains shorten by half or more.
    """
    both = written(links.select(F.col("a").alias("node"), F.col("b").alias("next"))
                   .union(links.select("b", "a")).distinct(), "links")
    labels = written(both.groupBy("node").agg(F.min("next").alias("near"))
                     .select("node", F.least("node", "near").alias("component")), "components")
    while True:
        around = (both.join(labels.select(F.col("node").alias("next"), "component"), "next")
                  .groupBy("node").agg(F.min("component").alias("around")))
        lower = written(labels.join(around, "node").select(
            "node", F.least("component", "around").alias("component"),
            (F.col("around") < F.col("component")).alias("moved")), "components")
        if lower.where("moved").isEmpty():
            return labels
        jump = lower.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = written(lower.join(jump, "component").select("node", F.col("further").alias("component")),
                         "components")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = SIMILARITY_PERCENT, width: int = SHINGLE_WORDS,
                          bands: int = BANDS, rows: int = ROWS_PER_BAND, crowded: int = CROWDED) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` similar.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id that
    links reach, the document's own included) and ``kept`` (it is that
    smallest). A text of fewer than ``width`` words is one shingle; a null or
    empty text has none and is linked with nothing. Rows that repeat an id
    count as one document with several texts. Rows without an id are left out
    of all groups and kept, with a null ``component_id``. Other columns of
    ``docs`` are neither read nor returned.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    sketches = written(source.mapInArrow(
        _sketcher(width, bands, rows),
        f"id {kind}, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"), "sketches")

    # One node for each different set, named by its smallest id.
    same = ["set_a", "set_b", "n_shingles"]
    known = sketches.where("n_shingles > 0 and id is not null")
    classes = written(known.groupBy(*same).agg(F.min("id").alias("node"), F.min_by("bands", "id").alias("bands")),
                      "shingle-sets")
    members = classes.select("node", F.explode("bands").alias("band"))
    shared = written(members.join(members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band"),
                     "buckets")

    near = written(_pairs_of_small_buckets(shared.where(F.col("size") <= crowded)), "pairs")
    dense = shared.where(F.col("size") > crowded)
    degree = dense.groupBy("node").agg(F.sum("size").alias("degree"))
    ranked = dense.join(degree, "node")
    best = Window.partitionBy("band").orderBy(F.desc("degree"), "node")
    centres = (ranked.withColumn("place", F.row_number().over(best)).where(F.col("place") <= CENTRES)
               .select("band", F.col("node").alias("centre")))
    stars = written(dense.join(centres, "band").where("node != centre")
                    .select(F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")).distinct(),
                    "pairs")

    wanted = near.select(F.explode(F.array("a", "b")).alias("id")).union(
        stars.select(F.explode(F.array("a", "b")))).distinct()
    wanted = written(wanted, "wanted")
    # A document's repeated rows count once; its different texts stay apart.
    marks = bit_table(wanted.select(F.xxhash64("id")), TABLE_BITS)
    sets = written(source.withColumn("hash", F.xxhash64("id")).mapInArrow(
        _set_builder(width, marks), f"id {kind}, shingles array<bigint>").where(F.size("shingles") > 0)
        .join(wanted, "id", "left_semi").groupBy(F.col("id").alias("node"), F.xxhash64("shingles").alias("set"))
        .agg(F.first("shingles").alias("shingles")), "sets")

    found = [written(confirm(p, sets, percent), "links") for p in (near, stars)]
    crowd = stars.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    if not crowd.isEmpty():
        labels = crowd.join(components(found[1]), "node", "left").select(
            "node", F.coalesce("component", "node").alias("label"))
        dense_sets = sets.join(crowd, "node", "left_semi")
        rest = written(_rare_shingle_pairs(dense_sets, written(labels, "labels"), percent), "pairs")
        found.append(confirm(rest, sets, percent))
    linked = components(reduce(DataFrame.union, found))

    named = classes.select(*same, "node").join(linked, "node", "left").select(
        *same, F.coalesce("component", "node").alias("component"))
    own = F.col("id")
    component = F.when(own.isNotNull(), F.coalesce("component", own))
    return (sketches.select("id", *same).join(written(named, "groups"), same, "left")
            .select(own.alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(own == component, F.lit(True)).alias("kept")))
