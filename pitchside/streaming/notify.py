"""Streaming notification routing with the per-user cap kept in state.

Events from the stream meet the static audience tables (stream-static joins:
the match audience per preference level, and followers of the players an event
names). A keyed state per (user, match) remembers how many notifications the
user has had for that match and which events, so the cap of ten holds across
micro-batches and restarts, and a redelivered event is never sent twice.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from pitchside.functions import json as J
from pitchside.functions import rules as R
from pitchside.operators.notify import (admitting_levels, event_players, followers, language, match_audience,
                                        notifiable, player_audience)

OUT = "user_id string, event_id string, match_id string, event_type string"
STATE = "sent int, seen array<string>"


def _cap_fn(key, batches, state):
    sent, seen = (state.get[0], set(state.get[1] or [])) if state.exists else (0, set())
    pdf = pd.concat(list(batches), ignore_index=True).drop_duplicates("event_id")
    pdf = pdf[~pdf["event_id"].isin(seen)]
    pdf = pdf.assign(seq_null=pdf["sequence_number"].isna()).sort_values(
        ["seq_null", "sequence_number", "occ_us", "event_id"])
    out = []
    for r in pdf.itertuples(index=False):
        if sent >= R.NOTIFICATIONS_PER_USER_MATCH:
            break
        sent += 1
        seen.add(r.event_id)
        out.append((key[0], r.event_id, key[1], r.event_type))
    state.update((sent, sorted(seen)))
    yield pd.DataFrame(out, columns=["user_id", "event_id", "match_id", "event_type"])


def notification_stream(events: DataFrame, matches: DataFrame, users: DataFrame) -> DataFrame:
    """(user, event) notifications from an event stream, capped per user and match
    in state; columns as the batch job: user, event, match, type, priority, language."""
    ev, v = J.with_parsed(notifiable(events), "data")
    ev = ev.select("event_id", "match_id", "event_type", "sequence_number", F.unix_micros("occurred_at").alias("occ_us"),
                   event_players(v).alias("players"))
    aud = match_audience(matches, users)
    via_match = (ev.select("*", F.explode(admitting_levels(F.col("event_type"))).alias("level"))
                 .join(aud, ["match_id", "level"]).drop("level", "players"))
    via_player = player_audience(ev, matches, followers(users)).drop("level")
    pairs = via_match.unionByName(via_player)
    capped = pairs.groupBy("user_id", "match_id").applyInPandasWithState(
        _cap_fn, OUT, STATE, "append", GroupStateTimeout.NoTimeout)
    lang = users.select("user_id", language(F.col("language")).alias("language"))
    return (capped.join(lang, "user_id")
            .select("user_id", "event_id", "match_id", "event_type",
                    R.push_priority(F.col("event_type")).alias("priority"), "language"))
