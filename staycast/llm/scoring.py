"""Language-model scoring by cross-entropy difference.

Two n-gram models of the same form are counted over whole corpora: one over
the texts of a target domain, one over all texts. Tokens are bytes, so both
share one vocabulary and new words are no surprise in themselves. The
background counts are scaled to the target's length, so neither model gains
from being larger. A text's score is the mean difference of the two losses per
token: the lower, the closer the text is to the target.

Counts are exact and stay a table, which grows with the corpus. Texts are
scored in groups of some megabytes: each group looks up its distinct n-grams
once by a join, so frequent ones cost no more than one row per group.

A text that a model was counted over would look familiar to it for that reason
alone. ``corpus_losses`` therefore takes a text's own n-grams out of the counts
before it scores the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.tables import written
from staycast.llm.tokens import byte_runs, slices

ORDER = 5
PRIOR = 2.0
VOCABULARY = 256
COUNTED_BYTES = 4 << 20
GROUP_BYTES = 8 << 20
ROW_BYTES = 64
# How a text took part in the counts.
NOT_COUNTED, IN_BACKGROUND, IN_BOTH = 0, 1, 2


@dataclass(frozen=True)
class MatchedModels:
    """Counts (``run``, ``target``, ``background``) of n-grams and of their contexts.

    An n-gram's ``run`` is its bytes as a number, a context's is -1 minus that.
    ``scale`` brings background counts to the target's length.
    """

    counts: DataFrame
    scale: float
    order: int


def _counter(order: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = batch.column(1).to_numpy() == IN_BOTH
            for part in slices(batch.column(0), COUNTED_BYTES):
                runs, counts = byte_runs(part, order)
                chosen, target = np.unique(runs[np.repeat(flags[part.first:part.last], counts)], return_counts=True)
                runs, background = np.unique(runs, return_counts=True)
                of_target = np.zeros(len(runs), dtype=np.int64)
                of_target[np.searchsorted(runs, chosen)] = target
                yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(of_target), pa.array(background)],
                                                 ["run", "target", "background"])
    return count


def _marked(docs: DataFrame, target: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text`` and ``counted``: whether only the background counts a text, or both models."""
    listed = target.select(F.col(id_col).alias("id")).where("id is not null").distinct().withColumn("chosen", F.lit(True))
    # The list grows with the corpus, so it is joined the same way at every size, never copied to all tasks.
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .join(listed.hint("merge"), "id", "left")
            .select("id", "text", F.when(F.col("chosen"), IN_BOTH).otherwise(IN_BACKGROUND).alias("counted")))


def _count_models(texts: DataFrame, order: int) -> MatchedModels:
    sums = [F.sum(c).alias(c) for c in ("target", "background")]
    grams = written(texts.select("text", "counted").mapInArrow(_counter(order), "run bigint, target bigint, background bigint")
                    .groupBy("run").agg(*sums), "n-grams")
    contexts = grams.groupBy((F.lit(-1) - F.shiftright("run", 8)).alias("run")).agg(*sums)
    total = grams.agg(*sums).first()
    return MatchedModels(grams.union(contexts), total["target"] / total["background"] if total["background"] else 1.0, order)


def fit_models(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               order: int = ORDER) -> MatchedModels:
    """Count both models over all of ``docs``; ``target`` lists the target domain's ids.

    ``order`` is the length of the n-grams in bytes, from 2 to 7.
    """
    return _count_models(_marked(docs, target, id_col, text_col), order)


def _grouper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the groups of neighbouring rows within a task."""
    size = 0
    for batch in batches:
        ends = size + np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(1)), 0), dtype=np.int64) + ROW_BYTES)
        size = int(ends[-1]) if len(ends) else size
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends // GROUP_BYTES)], ["id", "text", "counted", "part"])


def _grouped(texts: DataFrame) -> DataFrame:
    """Texts in groups of some megabytes, written, so that a text stays in its group whenever it is read."""
    kind = texts.schema["id"].dataType.simpleString()
    return written(texts.mapInArrow(_grouper, f"id {kind}, text string, counted int, part bigint")
                   .withColumn("part", F.shiftleft(F.spark_partition_id().cast("bigint"), 32) + F.col("part")), "text-groups")


def _run_finder(order: int):
    """The distinct n-grams and contexts of each group; a group cut by a batch gives some twice."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column(0).to_numpy()
            borders = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
            for lo, hi in zip(borders[:-1], borders[1:], strict=True):
                found = [np.unique(byte_runs(part, order)[0]) for part in slices(batch.column(1).slice(lo, hi - lo))]
                if found:
                    runs = np.unique(np.concatenate(found))
                    runs = np.concatenate([-1 - np.unique(runs >> 8), runs])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(runs), group[lo])), pa.array(runs)],
                                                     ["part", "run"])
    return find


def _measurer(order: int, scale: float):
    def measure(texts: pa.Table, counts: pa.Table) -> pa.Table:
        runs, first = np.unique(counts["run"].to_numpy(), return_index=True)
        grams = runs[runs >= 0]
        context = np.searchsorted(runs, -1 - (grams >> 8))
        models = [(counts[column].to_numpy()[first], factor, part_of) for column, factor, part_of in
                  (("target", 1.0, IN_BOTH), ("background", scale, IN_BACKGROUND))]
        counted, parts = texts["counted"].to_numpy(), [np.zeros((3, 0))]
        for part in slices(texts["text"]):
            found, n = byte_runs(part, order)
            # Each n-gram of a text once, with its number there; those of one context stand side by side.
            sets = [np.unique(x, return_counts=True) for x in np.split(found, np.cumsum(n)[:-1])]
            own_runs, own = (np.concatenate(x) for x in zip(*sets, strict=True))
            text, at = np.repeat(np.arange(len(n)), [len(x) for x, _ in sets]), np.searchsorted(grams, own_runs)
            starts = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(own_runs >> 8, prepend=-1) != 0))
            of_context = np.repeat(np.add.reduceat(own, starts), np.diff(starts, append=len(own))) if len(own) else own
            took_part = counted[part.first:part.last][text]
            sums = []
            for seen, factor, part_of in models:
                left_out = took_part >= part_of
                # The negative log of (n-gram + prior share) / (context + prior).
                loss = (np.log((seen[context[at]] - of_context * left_out) * factor + PRIOR)
                        - np.log((seen[runs >= 0][at] - own * left_out) * factor + PRIOR / VOCABULARY))
                sums.append(np.bincount(text, loss * own, len(n)))
            parts.append(np.stack([n, *sums]))
        n, target, background = np.concatenate(parts, axis=1)
        empty, divisor = n == 0, np.maximum(n, 1)
        return pa.Table.from_arrays(
            [texts["id"], pa.array(n.astype(np.int64)), *(pa.array(x / divisor, mask=empty) for x in
                                                         (target, background, target - background))],
            ["id", "n_tokens", "target_loss", "background_loss", "difference"])
    return measure


def _losses(texts: DataFrame, models: MatchedModels, id_col: str) -> DataFrame:
    counts = (texts.select("part", "text").mapInArrow(_run_finder(models.order), "part bigint, run bigint")
              .join(models.counts.hint("merge"), "run", "left")
              .select("part", "run", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("target", "background")]))
    kind = texts.schema["id"].dataType.simpleString()
    return (texts.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(
        _measurer(models.order, models.scale),
        f"id {kind}, n_tokens bigint, target_loss double, background_loss double, difference double")
            .withColumnRenamed("id", id_col))


def text_losses(docs: DataFrame, models: MatchedModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``difference`` of every row of ``docs``.

    Losses are means over the tokens that have a full context. Texts shorter
    than that, null and empty ones have 0 tokens and null losses. The texts
    should not be among those that the models were counted over; for these
    there is ``corpus_losses``.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.lit(NOT_COUNTED).alias("counted"))
    return _losses(_grouped(source), models, id_col)


def corpus_losses(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """Count both models over ``docs`` and score each row by the counts of all other rows.

    Returns the columns of ``text_losses``. A repeated row still meets the
    counts of its copies.
    """
    texts = _grouped(_marked(docs, target, id_col, text_col))
    return _losses(texts, _count_models(texts, order), id_col)
