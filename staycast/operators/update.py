"""Folding new stays into saved baseline profiles.

The streaming job's running leader - the label moves to a stay type only
when that type's count strictly exceeds the current label's count - looks
like a sequential fold, but it has a closed form. Per key and stay type
keep ``added`` (new rows) and ``last`` (greatest arrival id among them):

* each count is the seed count plus ``added``;
* the candidates are the seed label ('Erroneous' without one) and every
  type with new rows;
* the winner has the greatest count; a tie goes to the type that reached
  that count first: the seed label without new rows, else the smallest
  ``last`` (arrival rule), or a fixed rank (rank rule).

``count`` and ``max`` merge, so the fold is an ordinary aggregate: combined
map-side, constant state per key on a stream, and independent of how the
rows are split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.stays import checked_int
from staycast.operators.scan import Running, blocked_running
from staycast.schemas import COUNTERS, ERRONEOUS, PROFILE_KEY, STAY_TYPES, TIE_ORDER

# Rank rule ties after the seed label: Short, Standard, Standard Extended,
# Long, Erroneous (a higher score wins).
_RANK_SCORE = {t.label: len(TIE_ORDER) - i for i, t in enumerate(TIE_ORDER)}


def stay_deltas(stays: DataFrame, order_col: str | None = None) -> DataFrame:
    """Per (hotel_id, withChildren): ``added_<counter>`` and, with an order column, ``last_<counter>``.

    Works on batch and streaming input (a streaming aggregate keeps one
    state row per key).
    """
    aggs = []
    for t in STAY_TYPES:
        is_t = F.col("stay_type") == t.label
        aggs.append(F.count_if(is_t).alias(f"added_{t.counter}"))
        if order_col:
            aggs.append(F.max(F.when(is_t, F.col(order_col))).alias(f"last_{t.counter}"))
    return stays.groupBy(*PROFILE_KEY).agg(*aggs)


def warm_stay_deltas(classified: DataFrame, warm: DataFrame, order_col: str | None = None) -> DataFrame:
    """``stay_deltas`` of the classified bookings whose join key is warm, pre-aggregated.

    Bookings are reduced per (join key, hotel, children flag, stay type)
    before the semi-join with the warm keys, so a hot key costs a few rows
    per task; counts are then summed and last ids maximised per profile.
    """
    pre_aggs = [F.count(F.lit(1)).alias("_n")]
    if order_col:
        pre_aggs.append(F.max(order_col).alias("_last"))
    pre = classified.groupBy("key", *PROFILE_KEY, "stay_type").agg(*pre_aggs)
    joined = pre.join(warm.select("key"), "key", "left_semi")
    aggs = []
    for t in STAY_TYPES:
        is_t = F.col("stay_type") == t.label
        aggs.append(F.coalesce(F.sum(F.when(is_t, F.col("_n"))), F.lit(0)).alias(f"added_{t.counter}"))
        if order_col:
            aggs.append(F.max(F.when(is_t, F.col("_last"))).alias(f"last_{t.counter}"))
    return joined.groupBy(*PROFILE_KEY).agg(*aggs)


def seed_label(label: Column) -> Column:
    """The seed's label, 'Erroneous' when there is no seed row or its label is null."""
    return F.coalesce(label, F.lit(ERRONEOUS.label))


def fold_deltas(deltas: DataFrame, seeds: DataFrame, tie: str = "rank",
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Combine per-key deltas with seed profiles into updated profiles.

    ``tie="rank"``: ties go to the seed label, then Short, Standard,
    Standard Extended, Long, Erroneous. ``tie="arrival"``: ties go to the
    type that reached the count first in arrival order (needs ``last_*``).
    Keys without deltas are not output. ``carry`` names further columns of
    ``deltas`` (such as a session window) kept on each output row.
    """
    if tie not in ("rank", "arrival"):
        raise ValueError("tie must be 'rank' or 'arrival'")
    s = seeds.select(*PROFILE_KEY, *[F.col(c).alias(f"seed_{c}") for c in COUNTERS],
                     F.col("most_popular_stay_type").alias("seed_label"))
    j = deltas.join(s, PROFILE_KEY, "left")
    label0 = seed_label(F.col("seed_label"))
    candidates = []
    for t in STAY_TYPES:
        added = F.col(f"added_{t.counter}")
        total = F.coalesce(F.col(f"seed_{t.counter}").cast("long"), F.lit(0)) + added
        is_seed = label0 == F.lit(t.label)
        if tie == "rank":
            score = F.struct(total.alias("total"), is_seed.cast("int").alias("seed"),
                             F.lit(_RANK_SCORE[t.label]).alias("rank"), F.lit(t.label).alias("label"))
        else:
            first = (is_seed & (added == 0)).cast("int")
            score = F.struct(total.alias("total"), first.alias("seed"),
                             (-F.coalesce(F.col(f"last_{t.counter}"), F.lit(0))).alias("rank"),
                             F.lit(t.label).alias("label"))
        candidates.append(F.when((added > 0) | is_seed, score))
        j = j.withColumn(t.counter, checked_int(total, t.counter))
    return j.select(*PROFILE_KEY, *carry, *COUNTERS,
                    F.greatest(*candidates).getField("label").alias("most_popular_stay_type"))


def fold_stays(stays: DataFrame, seeds: DataFrame, tie: str = "rank",
               order_col: str | None = None) -> DataFrame:
    """Fold classified stays (``stay_type`` per row) into ``seeds``; see ``fold_deltas``."""
    if tie == "arrival" and not order_col:
        raise ValueError("the arrival tie rule needs an order column")
    return fold_deltas(stay_deltas(stays, order_col if tie == "arrival" else None), seeds, tie)


def baseline_lookup(stays: DataFrame, seeds: DataFrame) -> DataFrame:
    """Attach each stay's saved baseline profile (nulls when there is none)."""
    return stays.select(*PROFILE_KEY, "durationOfStay").join(seeds, PROFILE_KEY, "left").select(
        *PROFILE_KEY, "durationOfStay", *COUNTERS, "most_popular_stay_type")


def leader_changes(updated: DataFrame, seeds: DataFrame) -> DataFrame:
    """Profiles whose label differs from their seed label after the fold."""
    s = seeds.select(*PROFILE_KEY, F.col("most_popular_stay_type").alias("_old"))
    total = None
    for c in COUNTERS:
        total = F.col(c).cast("long") if total is None else total + F.col(c).cast("long")
    j = updated.join(s, PROFILE_KEY, "left").withColumn("old_label", seed_label(F.col("_old")))
    return j.where(F.col("old_label") != F.col("most_popular_stay_type")).select(
        *PROFILE_KEY, "old_label", F.col("most_popular_stay_type").alias("new_label"),
        total.alias("total"))


def leader_change_events(stays: DataFrame, seeds: DataFrame, order_col: str = "id",
                         block_size: int = 1_000_000) -> DataFrame:
    """Replay stays per key in ``order_col`` order and list every change of label.

    Computed without a per-key sequential pass:

    * one blocked running sum per stay type gives, for each row, the counts
      of all five types before and after it, and its 1-based ``step``;
    * ``count_after`` is the row's own type's count after it is applied;
      ``before`` is the greatest count any candidate held before the row
      (the seed label's count, or the count of a type that already had new
      rows) - both read off those running counts;
    * a row is a *record* when ``count_after > before``: its type then
      leads. Records of a key have strictly rising counts, so the leader
      before a record is the record whose count equals ``before`` (or the
      seed label when none does) - found by grouping on (key, count), not
      by a scan;
    * a change is a record whose type differs from the leader before it.

    Rows sharing an order value (re-delivered copies) are separate steps in
    the order the sort gives them; copies are identical, so the output does
    not depend on it. The running sums run per (key, block of
    ``block_size`` ids), so a hot key is spread over many tasks.
    """
    rows = (stays.select(*PROFILE_KEY, order_col, "stay_type")
            .withColumn("_block", F.floor(F.col(order_col) / F.lit(block_size))))
    indicators = [Running(f"_n_{t.counter}", "sum", (F.col("stay_type") == t.label).cast("long"))
                  for t in STAY_TYPES]
    counted = blocked_running(rows, PROFILE_KEY, "_block", [order_col],
                              indicators + [Running("step", "sum", F.lit(1).cast("long"))])

    s = seeds.select(*PROFILE_KEY, *[F.col(c).cast("long").alias(f"_seed_{c}") for c in COUNTERS],
                     F.col("most_popular_stay_type").alias("_seed_label"))
    j = counted.join(s, PROFILE_KEY, "left").withColumn("_label0", seed_label(F.col("_seed_label")))
    own, c0, held = None, None, []
    for t in STAY_TYPES:
        seed_t = F.coalesce(F.col(f"_seed_{t.counter}"), F.lit(0))
        is_own = F.col("stay_type") == t.label
        after_t = seed_t + F.col(f"_n_{t.counter}")
        new_before = F.col(f"_n_{t.counter}") - is_own.cast("long")
        own = F.when(is_own, after_t) if own is None else own.when(is_own, after_t)
        c0 = F.when(F.col("_label0") == t.label, seed_t) if c0 is None else c0.when(F.col("_label0") == t.label, seed_t)
        held.append(F.when(new_before > 0, seed_t + new_before))
    before = F.greatest(c0.otherwise(F.lit(0)), *held)
    records = (j.select(*PROFILE_KEY, order_col, "stay_type", "step", "_label0",
                        own.alias("count_after"), before.alias("before"))
               .where(F.col("count_after") > F.col("before")))
    # Each record plays two roles: leader at its own count, and probe at the
    # count it had to beat. Grouping by (key, count) pairs every probe with
    # the record that led before it - one shuffle, no self-join.
    fields = [F.col(order_col).alias("id"), "stay_type", "step", "count_after", "_label0"]
    roles = F.explode(F.array(
        F.struct(F.col("count_after").alias("v"), F.lit(True).alias("lead"), *fields),
        F.struct(F.col("before").alias("v"), F.lit(False).alias("lead"), *fields)))
    paired = (records.select(*PROFILE_KEY, roles.alias("r"))
              .groupBy(*PROFILE_KEY, F.col("r.v").alias("v"))
              .agg(F.max(F.when(F.col("r.lead"), F.col("r.stay_type"))).alias("_prev_type"),
                   F.max(F.when(~F.col("r.lead"), F.struct(
                       "r.step", "r.id", "r.stay_type", "r.count_after", "r._label0"))).alias("p")))
    events = (paired.where(F.col("p").isNotNull())
              .withColumn("from_label", F.coalesce("_prev_type", "p._label0"))
              .where(F.col("from_label") != F.col("p.stay_type")))
    return events.select(
        *PROFILE_KEY, F.col("p.step").cast("long").alias("step"), F.col("p.id").alias("id"),
        "from_label", F.col("p.stay_type").alias("to_label"),
        checked_int("p.count_after", "to_count").alias("to_count"))
