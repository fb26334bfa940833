"""Mix sources to target weights.

The mixture is a sequence of slots for blocks of equal length. Slot ``i`` has
the point ``i`` times the golden ratio, without its whole part. The sources'
targets, added up, divide the range of these points, and a slot belongs to the
source whose stretch its point falls into. Such points fill every stretch
evenly, so each part of the mixture is close to the targets. The n-th slot of a
source takes the n-th block of its shuffled documents; a source that must give
more than it has starts over, at most ``max_repeats`` times in all. Its last
block is cut where the target is met, so small sources get theirs too.

The golden ratio is taken as the nearest fraction over the number of slots, so
the points are whole numbers: every slot is found from its point, and each
source has exactly the slots that it needs. Running sums and ranks are computed
in blocks, so a source that holds most of the corpus is not a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staycast.llm.tables import written
from staycast.operators.scan import Running, blocked_running

GOLDEN = 0.618_033_988_749_894_8
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 1_024
RUN_ROWS = 5_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    words = F.array_remove(F.split(text.cast("string"), "[ \\t\\n\\x0B\\f\\r]+"), "")
    return F.coalesce(F.size(words), F.lit(0)).cast("bigint")


def weights_by_rank(sizes: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Sources in code point order, null last, with the weights of ``cycle`` in turn.

    ``sizes`` has one row per source; adds ``rank`` (from 0) and ``weight``.
    """
    ordered = sizes.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex().map(
        lambda pair: Row(**pair[0].asDict(), rank=pair[1], weight=float(cycle[pair[1] % len(cycle)])))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sizes.schema)
    return sizes.sparkSession.createDataFrame(ordered, f"{fields}, rank bigint, weight double")


def with_targets(sources: DataFrame, total_share: float, max_repeats: int) -> DataFrame:
    """Add ``target``: the total shared by weight, no source above ``max_repeats`` times its size.

    What a full source cannot take goes to the others by weight. Only sums
    come to the driver: the words per unit of weight rise until they fit.
    """
    most = F.col("source_size") * F.lit(float(max_repeats))
    sums = sources.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    total = (sums["size"] or 0) * total_share
    level = total / sums["weight"] if sums["weight"] else 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= most
        state = sources.agg(F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)).alias("given"),
                            F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        higher = (total - state["given"]) / state["weight"] if state["weight"] else level
        if higher <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(most, F.col("weight") * F.lit(level)))
        level = higher


def golden_step(slots: int) -> int:
    """The whole number next to ``slots`` times the golden ratio that shares no divisor with ``slots``."""
    step = max(round(slots * GOLDEN), 1)
    while math.gcd(step, slots) > 1:
        step += 1
    return step


def schedule(sources: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """(slot, rank, block, stop): the block that each slot takes, up to word ``stop`` of its source.

    ``sources`` has ``rank``, ``source_size`` and ``target``. A source needs a
    slot for each of its blocks that its target covers, the last one in part.
    """
    size, goal = F.col("source_size"), F.round("target").cast("bigint")
    counted = (sources.where("target > 0").select("rank", size, goal.alias("goal"), F.ceil(size / F.lit(block)).alias("blocks"))
               .where("goal > 0").withColumn("rest", F.expr("goal % source_size"))
               .withColumn("turns", F.expr("goal div source_size") * F.col("blocks") + F.ceil(F.col("rest") / F.lit(block))))
    slots = counted.agg(F.sum("turns")).first()[0] or 0
    back = pow(golden_step(slots), -1, slots) if slots > 1 else 0  # from a point to its slot
    stretches = blocked_running(counted.withColumn("part", F.expr(f"rank div {RUN_ROWS}")), [], "part", ["rank"],
                                [Running("first", "sum", F.col("turns"))], inclusive=False)
    slot = F.expr(f"cast((cast(coalesce(first, 0) + turn as decimal(19, 0)) * {back}BD) % {max(slots, 1)}BD as bigint)")
    # In two steps, so that the slots of a large source are not made by one task.
    drawn = (stretches.withColumn("run", F.explode(F.expr(f"sequence(0L, (turns - 1) div {RUN_ROWS})")))
             .repartition("rank", "run")
             .withColumn("turn", F.explode(F.expr(f"sequence(run * {RUN_ROWS}, least(turns, (run + 1) * {RUN_ROWS}) - 1)")))
             .select("rank", "source_size", "goal", "blocks", "rest", slot.alias("slot"))
             .withColumn("part", F.expr(f"slot div {RUN_ROWS}")))
    turn = F.col("place") - 1
    return (blocked_running(drawn, ["rank"], "part", ["slot"], [Running("place", "sum", F.lit(1))])
            .select("slot", "rank", (turn % F.col("blocks")).alias("block"),
                    F.when(F.floor(turn / F.col("blocks")) == F.expr("goal div source_size"), F.col("rest"))
                    .otherwise(size).alias("stop")))


def mix_sources(docs: DataFrame, cycle: tuple[float, ...], id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", total_share: float = TOTAL_SHARE,
                max_repeats: int = MAX_REPEATS, block: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Plan a mixture of ``total_share`` times the corpus's words.

    Returns two tables. The first has one row per row of ``docs``: ``row``,
    ``id_col``, ``size`` in words, ``source_size`` and ``target`` of its
    source. The second is the mixture: ``slot``, ``row``, ``first_word`` and
    ``words``, the stretch of the document that the slot takes. No document is
    taken more than ``max_repeats`` times. Documents without text have size 0
    and are never taken; a null source is a source of its own. The same input
    gives the same mixture.
    """
    sizes = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                word_count(F.col(text_col)).alias("size"))
                    .withColumn("row", F.monotonically_increasing_id()), "document-sizes")
    per_source = written(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")),
                         "source-sizes")
    sources = written(with_targets(weights_by_rank(per_source, cycle), total_share, max_repeats), "targets")
    parts = max((sources.agg(F.sum("docs")).first()[0] or 0) // RUN_ROWS, 1)

    placed = sizes.withColumnRenamed("source", "own").join(
        sources.select("source", "rank", "source_size", "target"), F.col("own").eqNullSafe(F.col("source"))).drop("own")
    documents = placed.select("row", F.col("id").alias(id_col), "size", "source_size", "target")

    order = F.xxhash64(F.col("id"), F.lit(17))
    stream = blocked_running(
        placed.where("size > 0").withColumn("order", order)
        .withColumn("part", F.floor((F.col("order") / F.lit(2.0**64) + 0.5) * F.lit(parts))),
        ["rank"], "part", ["order", "row"], [Running("end", "sum", F.col("size"))])
    begin = F.col("end") - F.col("size")
    pieces = (stream.select("rank", "row", begin.alias("begin"), "end",
                            F.explode(F.sequence(F.expr(f"(end - size) div {block}"),
                                                 F.expr(f"(end - 1) div {block}"))).alias("block"))
              .select("rank", "row", "block", "begin",
                      (F.greatest("begin", F.col("block") * block) - F.col("begin")).alias("first_word"),
                      (F.least("end", (F.col("block") + 1) * block) - F.greatest("begin", F.col("block") * block)).alias("words")))
    left = F.col("stop") - F.col("begin") - F.col("first_word")
    return documents, (schedule(sources, block).join(pieces, ["rank", "block"]).where(left > 0)
                       .select("slot", "row", "first_word", F.least("words", left).alias("words")))


def amounts_taken(documents: DataFrame, mixture: DataFrame) -> DataFrame:
    """``documents`` with ``taken``, the words that the mixture takes of each, repeats counted."""
    taken = mixture.groupBy("row").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("bigint"))
