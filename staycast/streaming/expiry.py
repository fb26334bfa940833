"""Stay profiles that end when their key has been idle, kept by a stateful function with timers.

A key's bookings form sessions: a booking belongs to a session if it was made
less than ``timeout`` before or after another one in it. Every session starts
from the saved baseline. The state holds the open sessions, as counts per stay
type, and timers for those that can end. A timer fires when the watermark
reaches a session's last booking plus ``timeout``; the session is then written
once more, flagged ``expired``, and leaves the state.

A call of the state costs far more than the few numbers of one key. So keys
share ``KEY_GROUPS`` states, each with one timer for its first session to end.

The result does not depend on how the bookings are split into files, nor on
their order as long as none is later than the watermark allows. A booking that
is later still is not dropped: it opens a session of its own, which expires at
once. So every booking counts exactly once.

Bookings are counted within tasks before they are joined with the warm days and
reach the state, so a hotel or day that holds a large share of them costs a few
rows for every ten thousand.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from staycast.operators.update import fold_deltas
from staycast.schemas import COUNTERS, PROFILE_KEY, PROFILE_SCHEMA, STAY_TYPES
from staycast.streaming.sinks import folder_writer, read_batches

KEY_GROUPS = 256

_SPAN_COLUMNS = [*PROFILE_KEY, "first", "last", *COUNTERS]
_SPAN_SCHEMA = ("key string, hotel_id bigint, withChildren boolean, first bigint, last bigint, "
                + ", ".join(f"{c} bigint" for c in COUNTERS))
# One array per column, with an element for every open session.
_STATE_SCHEMA = ("hotel_id array<bigint>, withChildren array<boolean>, first array<bigint>, last array<bigint>, "
                 + ", ".join(f"{c} array<bigint>" for c in COUNTERS))
_CHANGE_COLUMNS = [*PROFILE_KEY, "first", "last", *[f"added_{c}" for c in COUNTERS], "expired", "step"]
_CHANGE_SCHEMA = ("hotel_id bigint, withChildren boolean, first bigint, last bigint, "
                  + ", ".join(f"added_{c} bigint" for c in COUNTERS) + ", expired boolean, step int")
_WRITTEN_SCHEMA = ("hotel_id bigint, withChildren boolean, session_start timestamp, session_end timestamp, "
                   + ", ".join(f"{c} int" for c in COUNTERS) + ", most_popular_stay_type string, expired boolean, step int")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _count_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stays per weather key, profile and span of time, with the first and last booking in it."""
    for batch in batches:
        spans = pa.Table.from_batches([batch]).group_by(["key", *PROFILE_KEY, "span"]).aggregate(
            [("booked", "min"), ("booked", "max"), *[(c, "sum") for c in COUNTERS]])
        columns = ["key", *PROFILE_KEY, "booked_min", "booked_max", *[f"{c}_sum" for c in COUNTERS]]
        yield from spans.select(columns).rename_columns(["key", *_SPAN_COLUMNS]).to_batches()


def merged_sessions(parts: list[tuple[int, ...]], timeout: int) -> list[tuple[int, ...]]:
    """Join (first, last, counts...) parts that lie less than ``timeout`` apart, in order of time."""
    sessions: list[list[int]] = []
    for first, last, *counts in sorted(parts):
        if sessions and first < sessions[-1][1] + timeout:
            open_one = sessions[-1]
            open_one[1] = max(open_one[1], last)
            open_one[2:] = [a + b for a, b in zip(open_one[2:], counts, strict=True)]
        else:
            sessions.append([first, last, *counts])
    return [tuple(int(x) for x in s) for s in sessions]


class SessionKeeper(StatefulProcessor):
    """Open sessions of a group of keys, closed by an event-time timer. Times are microseconds."""

    def __init__(self, timeout: int) -> None:
        self.timeout = timeout

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.sessions = handle.getValueState("sessions", _STATE_SCHEMA)

    def _due(self, session: tuple[int, ...]) -> int:
        """The millisecond at which a session ends."""
        return -(-(session[1] + self.timeout) // 1000)

    def _open(self) -> defaultdict[tuple, list[tuple[int, ...]]]:
        """The open sessions of every key of the group."""
        sessions = defaultdict(list)
        for hotel_id, children, *session in zip(*(self.sessions.get() or ()), strict=True):
            sessions[hotel_id, children].append(tuple(session))
        return sessions

    def _keep(self, sessions: dict[tuple, list[tuple[int, ...]]]) -> None:
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        rows = [(*key, *s) for key, own in sessions.items() for s in own]
        if rows:
            self.sessions.update(tuple(map(list, zip(*rows, strict=True))))
            self.handle.registerTimer(min(self._due(s) for own in sessions.values() for s in own))
        else:
            self.sessions.clear()

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        sessions, touched = self._open(), set()
        for part in rows:
            new = defaultdict(list)
            for hotel_id, children, *span in part[_SPAN_COLUMNS].itertuples(index=False, name=None):
                new[hotel_id, children].append(tuple(span))
            for k, spans in new.items():
                sessions[k] = merged_sessions([*sessions[k], *spans], self.timeout)
            touched.update(new)
        self._keep(sessions)
        yield pd.DataFrame([(*k, *s, False, 0) for k in touched for s in sessions[k]], columns=_CHANGE_COLUMNS)

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = max(timerValues.getCurrentWatermarkInMs(), expiredTimerInfo.getExpiryTimeInMs())
        sessions = self._open()
        changed = [k for k, own in sessions.items() if any(self._due(s) <= now for s in own)]
        yield pd.DataFrame([(*k, *s, self._due(s) <= now, 1) for k in changed for s in sessions[k]], columns=_CHANGE_COLUMNS)
        self._keep({k: [s for s in own if self._due(s) > now] for k, own in sessions.items()})

    def close(self) -> None:
        pass


def session_changes(stays: DataFrame, warm: DataFrame, timeout: str, lateness: str, time_col: str = "booking_time") -> DataFrame:
    """The sessions of every key that a micro-batch touched or whose timer fired, as counts per stay type."""
    gap = stays.sparkSession.sql(f"select unix_micros(timestamp_seconds(0) + interval '{timeout}')").first()[0]
    if gap <= 0:
        raise ValueError("the timeout must be longer than nothing")
    booked = F.unix_micros(time_col)
    marked = stays.select(
        "key", *PROFILE_KEY, booked.alias("booked"), F.floor(booked / F.lit(gap)).alias("span"),
        *[(F.col("stay_type") == t.label).cast("bigint").alias(t.counter) for t in STAY_TYPES])
    on_warm_days = marked.mapInArrow(_count_spans, _SPAN_SCHEMA).join(warm.select("key"), "key", "left_semi")
    # The time column goes at once: Spark would drop the rows that are later than the watermark.
    spans = (on_warm_days.withColumn("booked", F.timestamp_micros("last")).withWatermark("booked", lateness)
             .select(F.pmod(F.xxhash64(*PROFILE_KEY), F.lit(KEY_GROUPS)).alias("key_group"), *_SPAN_COLUMNS))
    return spans.groupBy("key_group").transformWithStateInPandas(SessionKeeper(gap), _CHANGE_SCHEMA, "Update", "EventTime")


@contextmanager
def timer_state(spark: SparkSession):
    """The state store that functions with timers need, for queries started inside the block."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def start_expiring_profiles(stays: DataFrame, warm: DataFrame, seeds_path: str, output_root: str, checkpoint: str,
                            timeout: str = "14 days", lateness: str = "60 days", time_col: str = "booking_time", trigger: dict | None = None):
    """Start the stream of profiles per session; returns the ``StreamingQuery``.

    ``stays`` are classified stays with ``time_col``; those whose ``key`` is in
    ``warm``, which has each key once, are counted. With the booking time
    a key is idle when no booking was made for ``timeout``. With the stamp of
    the micro-batch (``with_batch_stamp``) and no lateness it is idle when no
    micro-batch touched it for that long. Micro-batches are written to
    ``<output_root>/<batch>``; ``expiring_profiles`` reads them.
    """
    spark = stays.sparkSession

    def shape(changes: DataFrame, _: int) -> DataFrame:
        seeds = spark.read.schema(PROFILE_SCHEMA).parquet(seeds_path)
        gap = F.expr(f"interval '{timeout}'")
        return fold_deltas(changes, seeds, "rank", carry=("first", "last", "expired", "step")).select(
            *PROFILE_KEY, F.timestamp_micros("first").alias("session_start"), (F.timestamp_micros("last") + gap).alias("session_end"),
            *COUNTERS, "most_popular_stay_type", "expired", "step")

    with timer_state(spark):
        return (session_changes(stays, warm, timeout, lateness, time_col).writeStream.outputMode("update")
                .foreachBatch(folder_writer(output_root, shape)).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())


def expiring_profiles(spark: SparkSession, output_root: str) -> DataFrame:
    """Every expired session, and each key's open ones as its last change left them."""
    rows = read_batches(spark, output_root, spark.createDataFrame([], _WRITTEN_SCHEMA).schema)
    change = F.struct("batch_id", "step")
    newest = rows.groupBy(*PROFILE_KEY).agg(F.max(change).alias("newest"))
    return (rows.join(newest, PROFILE_KEY).where(F.col("expired") | (change == F.col("newest")))
            .drop("batch_id", "step", "newest"))
