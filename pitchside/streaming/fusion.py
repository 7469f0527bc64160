"""Streaming form of incident fusion: signals wait in keyed state, across batches and
restarts, and a group leaves it by timer once its window has passed, even if no further
signal of its key arrives."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from pitchside.functions import json as J
from pitchside.functions import rules as R
from pitchside.operators.fusion import FUSED, KEY, WINDOW_US
from pitchside.operators.signals import resolved_event_type, signal_player, with_incident_key
from pitchside.streaming.correlate import WATERMARK_KEY

SIGNAL = ["arr_us", "signal_id", "ts_us", "confidence", "source", "rank", "event_type", "player_id"]
STATE = ("held array<struct<arr_us: long, signal_id: long, ts_us: long, confidence: double, source: string, rank: int, "
         "event_type: string, player_id: string>>, seen array<long>")
OUT = ("match_id string, category string, minute int, first_signal_id long, signal_count long, occurred_at timestamp, "
       "confidence double, sources string, primary_signal_id long, event_type string, player_id string")


def _fused(key: tuple, group: list[dict]) -> tuple:
    primary = min(group, key=lambda s: (s["rank"], s["arr_us"], s["signal_id"]))
    return (*key, group[0]["signal_id"], len(group), pd.Timestamp(min(s["ts_us"] for s in group), unit="us"),
            max(s["confidence"] for s in group), ",".join(sorted({s["source"] for s in group})), primary["signal_id"],
            primary["event_type"], primary["player_id"])


def _closing_us(first: dict) -> int:
    return max(first["ts_us"] + WINDOW_US, first["arr_us"])


def _hold(key, batches, state):
    held, seen = ([dict(zip(SIGNAL, s)) for s in state.get[0]], set(state.get[1])) if state.exists else ([], set())
    if not state.hasTimedOut:
        for pdf in batches:
            for row in pdf[SIGNAL].astype(object).where(pdf[SIGNAL].notna(), None).to_dict("records"):
                if row["signal_id"] not in seen:
                    seen.add(row["signal_id"])
                    held.append(row)
    held.sort(key=lambda s: (s["arr_us"], s["signal_id"]))
    now, out = state.getCurrentWatermarkMs() * 1000, []
    while held and _closing_us(held[0]) < now:
        group = [s for s in held if s is held[0] or s["arr_us"] <= held[0]["ts_us"] + WINDOW_US]
        out.append(_fused(key, group))
        held = held[len(group):]
    state.update(([tuple(s[c] for c in SIGNAL) for s in held], sorted(seen)))
    if held:
        state.setTimeoutTimestamp(max(_closing_us(held[0]) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame(out, columns=FUSED)


def fusion_stream(signals: DataFrame, watermark: str = "0 seconds") -> DataFrame:
    """Fused incidents from a signal stream, columns as ``fuse``.

    Feeds from ``read_feeds`` bring a watermark each, and the slowest one sets the time; a
    stream without one may be ``watermark`` out of order. A signal that comes later still
    counts, but in a group of its own if its group has left.
    """
    if WATERMARK_KEY not in signals.schema["arrived_at"].metadata:
        signals = signals.withWatermark("arrived_at", watermark)
    keyed, payload = J.with_parsed(with_incident_key(signals), "payload", "_payload")
    player = signal_player(payload)
    # The timers need an event-time column; an empty one keeps Spark from dropping late signals.
    clock = F.lit(None).cast("timestamp").alias("clock", metadata={WATERMARK_KEY: 0})
    rows = keyed.select(*KEY, "signal_id", "source", F.unix_micros("arrived_at").alias("arr_us"), F.unix_micros("ts").alias("ts_us"),
                        F.coalesce(F.col("confidence").cast("double"), F.lit(1.0)).alias("confidence"),
                        R.source_rank(F.col("source")).alias("rank"),
                        resolved_event_type(F.col("category"), F.col("signal_type"), F.col("card_type")).alias("event_type"),
                        F.when(player != "", player).alias("player_id"), clock)
    return rows.groupBy(*KEY).applyInPandasWithState(_hold, OUT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
