"""All signals about one incident fused into one event.

A group is anchored at its first signal: whatever arrives within the correlation window of
that signal's time joins it, so a fast camera signal gains the details that an operator
enters seconds later. Unlike the gateway's early emission, a confident or corroborated group
stays open until its window has passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions import json as J
from pitchside.functions import rules as R
from pitchside.operators.folds import fold_sorted
from pitchside.operators.signals import merge_groups, signal_player
from pitchside.operators.windows import quiet_segments

KEY = ["match_id", "category", "minute"]
WINDOW_US = R.GROUP_WINDOW_MS * 1000
FUSED = ["match_id", "category", "minute", "first_signal_id", "signal_count", "occurred_at", "confidence", "sources",
         "primary_signal_id", "event_type", "player_id"]


def _join_step(state, key, row):
    """``state`` is the open group: the last arrival that joins it, and its first signal."""
    if row is None:
        return None, []
    if state is None or row["arr_us"] > state[0]:
        state = row["ts_us"] + WINDOW_US, row["signal_id"]
    return state, [{"signal_id": row["signal_id"], "first_signal_id": state[1]}]


def fuse(keyed: DataFrame) -> DataFrame:
    """Fused incidents of signals with their incident key (see ``with_incident_key``).

    The primary signal, by source, then arrival, gives the event type and the player. A key
    with many signals is cut wherever no earlier signal's window reaches the next one, so
    it spreads over several tasks.
    """
    times = keyed.select(*KEY, "signal_id", F.unix_micros("arrived_at").alias("arr_us"), F.unix_micros("ts").alias("ts_us"))
    cut = quiet_segments(times, KEY, "arr_us", F.col("ts_us") + WINDOW_US)
    members = fold_sorted(cut, [*KEY, "segment"], ["arr_us", "signal_id"], _join_step, "signal_id bigint, first_signal_id bigint")
    merged = merge_groups(keyed.join(members, "signal_id"), (*KEY, "first_signal_id"))
    merged, payload = J.with_parsed(merged.select("*", F.col("_primary.payload").alias("_text")), "_text", "_payload")
    player = signal_player(payload)
    return merged.select(*KEY, "first_signal_id", "signal_count", "occurred_at", "confidence", "sources",
                         F.col("_primary.signal_id").alias("primary_signal_id"), "event_type",
                         F.when(player != "", player).alias("player_id"))
