"""Streaming signal correlation: signals wait in keyed state until every feed has
delivered up to their arrival, and join groups in the order of the batch job. An
event-time timer emits a group once no further signal can join it, even when none of its
key arrives.

No signal is dropped: one that comes behind its feed's watermark joins a group at once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from pitchside.functions import rules as R
from pitchside.operators.signals import _correlate_step, with_incident_key

OUT = "match_id string, category string, minute int, emit_tick bigint, first_signal_id bigint, signal_id bigint"
# Signals that wait are (arr_us, signal_id, ts_us, tick, confidence, source).
WAITING = ["arr_us", "signal_id", "ts_us", "tick", "confidence", "source"]
STATE = ("first_ts long, members array<long>, conf double, sources array<string>, last_tick long, seen array<long>, "
         "waiting array<struct<arr_us: long, signal_id: long, ts_us: long, tick: long, confidence: double, source: string>>")
TICK_US = R.POLL_TICK_MS * 1000
WATERMARK_KEY = "spark.watermarkDelayMs"


def _to_state(s, seen, waiting):
    group = (None,) * 5 if s is None else (s["first_ts"], list(s["members"]), s["conf"], list(s["sources"]), s["last_tick"])
    return (*group, sorted(seen), waiting)


def _from_state(t):
    group = None if t[0] is None else {"first_ts": t[0], "members": list(t[1]), "conf": t[2], "sources": set(t[3]),
                                       "last_tick": t[4]}
    return group, set(t[5]), [tuple(w) for w in t[6]]


def _closing_us(s):
    """Arrival time from which no signal can join the group."""
    ready = s["conf"] >= R.EMIT_CONFIDENCE or len(s["sources"]) >= R.EMIT_SOURCES
    age_tick = (s["first_ts"] + R.GROUP_WINDOW_MS * 1000) // TICK_US
    return ((s["last_tick"] if ready else max(age_tick, s["last_tick"])) + 1) * TICK_US


def _fn(key, batches, state):
    s, seen, waiting = _from_state(state.get) if state.exists else (None, set(), [])
    if not state.hasTimedOut:
        for pdf in batches:
            for row in pdf[WAITING].astype(object).where(pdf[WAITING].notna(), None).itertuples(index=False, name=None):
                if row[1] not in seen:
                    seen.add(row[1])
                    waiting.append(row)
    now = state.getCurrentWatermarkMs() * 1000
    waiting.sort(key=lambda w: w[:2])
    due = sum(w[0] < now for w in waiting)
    out = []
    for w in waiting[:due]:
        s, rows = _correlate_step(s, key, dict(zip(WAITING, w)))
        out.extend(rows)
    waiting = waiting[due:]
    if s is not None and _closing_us(s) <= now:
        s, rows = _correlate_step(s, key, None)
        out.extend(rows)
    # The ids stay for good, so a late repeat is never taken for a new signal.
    state.update(_to_state(s, seen, waiting))
    times = [w[0] for w in waiting[:1]] + ([_closing_us(s)] if s is not None else [])
    if times:
        state.setTimeoutTimestamp(max(min(times) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame(out, columns=[c.split(" ")[0] for c in OUT.split(", ")])


def correlate_stream(signals: DataFrame, watermark: str = "0 seconds") -> DataFrame:
    """Member rows of emitted signal groups (as ``correlation_members``) from a signal stream.

    Feeds from ``read_feeds`` bring a watermark each, and the slowest feed sets the time. A
    stream without one is taken as a single feed that may be ``watermark`` out of order.
    Signals later than that are not lost, but may come too late for their group and open
    another.
    """
    if WATERMARK_KEY not in signals.schema["arrived_at"].metadata:
        signals = signals.withWatermark("arrived_at", watermark)
    # Spark drops rows whose event time is behind the watermark before they reach the state.
    # The state needs an event-time column for its timers only, so it gets an empty one.
    clock = F.lit(None).cast("timestamp").alias("clock", metadata={WATERMARK_KEY: 0})
    rows = with_incident_key(signals).select(
        "match_id", "category", "minute", "signal_id", "source", F.col("confidence").cast("double").alias("confidence"),
        F.unix_micros("ts").alias("ts_us"), F.unix_micros("arrived_at").alias("arr_us"),
        F.floor(F.unix_micros("arrived_at") / F.lit(TICK_US)).cast("long").alias("tick"), clock)
    return rows.groupBy("match_id", "category", "minute").applyInPandasWithState(
        _fn, OUT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
