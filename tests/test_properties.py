"""Properties checked against brute-force models on generated inputs."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from staycast.operators.scan import Running, blocked_running
from staycast.operators.update import fold_stays, leader_change_events
from staycast.schemas import COUNTERS, PROFILE_SCHEMA, STAY_TYPES

LABELS = [t.label for t in STAY_TYPES]
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck),
                    phases=[Phase.explicit, Phase.reuse, Phase.generate])

keys = st.tuples(st.sampled_from([1, 2]), st.booleans())
# Bookings with unique ids in arrival order; some are re-delivered as exact copies.
stay_rows = st.lists(st.tuples(keys, st.sampled_from(LABELS), st.integers(1, 2)), min_size=1, max_size=30).map(
    lambda items: [(k, i + 1, lab) for i, (k, lab, copies) in enumerate(items) for _ in range(copies)])
seed_rows = st.dictionaries(keys, st.tuples(st.lists(st.integers(0, 4), min_size=5, max_size=5),
                                            st.one_of(st.none(), st.sampled_from(LABELS))), max_size=4)


def _replay(rows, seeds):
    """Row-by-row model: start from the seed; the label moves on a strictly greater count."""
    state, events = {}, []
    steps = {}
    for (key, rid, label) in sorted(rows, key=lambda r: (r[0], r[1])):
        if key not in state:
            counts, seed_label = seeds.get(key, ([0] * 5, None))
            state[key] = [list(counts), seed_label or "Erroneous"]
        counts, current = state[key]
        i = LABELS.index(label)
        counts[i] += 1
        steps[key] = steps.get(key, 0) + 1
        if label != current and counts[i] > counts[LABELS.index(current)]:
            events.append((key[0], key[1], steps[key], rid, current, label, counts[i]))
            state[key][1] = label
    return {k: (tuple(v[0]), v[1]) for k, v in state.items()}, sorted(events)


def _frames(spark, rows, seeds):
    stays = spark.createDataFrame([(k[0], k[1], rid, lab) for k, rid, lab in rows],
                                  "hotel_id bigint, withChildren boolean, id bigint, stay_type string")
    seed_df = spark.createDataFrame([(k[0], k[1], *c, lab) for k, (c, lab) in seeds.items()], PROFILE_SCHEMA)
    return stays, seed_df


@SETTINGS
@given(rows=stay_rows, seeds=seed_rows)
@example(rows=[((1, False), 1, "Standard Stay"), ((1, False), 2, "Short Stay"), ((1, False), 3, "Short Stay"),
               ((1, False), 3, "Short Stay"), ((1, False), 4, "Standard Stay")],
         seeds={(1, False): ([0, 0, 0, 0, 1], "Long Stay")})
def test_arrival_fold_and_events_equal_replay(spark, rows, seeds):
    stays, seed_df = _frames(spark, rows, seeds)
    want_state, want_events = _replay(rows, seeds)
    got = {(r["hotel_id"], r["withChildren"]): (tuple(r[c] for c in COUNTERS), r["most_popular_stay_type"])
           for r in fold_stays(stays, seed_df, tie="arrival", order_col="id").collect()}
    assert got == want_state
    events = leader_change_events(stays, seed_df, order_col="id", block_size=3).collect()
    assert sorted(tuple(r) for r in events) == want_events


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(0, 2), st.integers(-5, 5)), min_size=1, max_size=50),
       block=st.integers(1, 7))
def test_blocked_running_equals_window(spark, values, block):
    df = spark.createDataFrame([(g, i, v) for i, (g, v) in enumerate(values)], "g int, i long, v long")
    df = df.withColumn("b", F.floor(F.col("i") / block))
    specs = [Running("s", "sum", F.col("v")), Running("m", "max", F.col("v"))]
    for inclusive in (True, False):
        got = blocked_running(df, ["g"], "b", ["i"], specs, inclusive=inclusive)
        frame = Window.partitionBy("g").orderBy("i").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        want = df.select("i", F.sum("v").over(frame).alias("s"), F.max("v").over(frame).alias("m"))
        assert sorted(map(tuple, got.select("i", "s", "m").collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_events_on_real_tables_equal_replay(spark, data_root, folder):
    """Leader changes over the real 2017 warm stays (repeated rows included) equal a row-by-row replay."""
    from staycast.plans.common import tables, warm_stays

    t = tables(spark, f"{data_root}/{folder}")
    stays = warm_stays(t, 2017, keep=("id",)).select("hotel_id", "withChildren", "id", "stay_type")
    rows = [((r["hotel_id"], r["withChildren"]), r["id"], r["stay_type"]) for r in stays.collect()]
    seeds = {(r["hotel_id"], r["withChildren"]): ([r[c] for c in COUNTERS], r["most_popular_stay_type"])
             for r in t.baselines().collect()}
    want_state, want_events = _replay(rows, seeds)
    got = leader_change_events(stays, t.baselines(), order_col="id", block_size=50).collect()
    assert sorted(tuple(r) for r in got) == want_events
    folded = fold_stays(stays, t.baselines(), tie="arrival", order_col="id").collect()
    assert {(r["hotel_id"], r["withChildren"]): (tuple(r[c] for c in COUNTERS), r["most_popular_stay_type"])
            for r in folded} == want_state
