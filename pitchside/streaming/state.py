"""Stateful streaming forms of the event operators.

Each function takes a streaming DataFrame of canonical match events (or feed
signals) read with the declared schema and returns a streaming DataFrame.
Keyed state lives in the query's checkpoint, so a restarted query continues
where it stopped. The state of a match, its minute statistics and the content
deduplication come out the same in whatever order files arrive.

No watermark drops rows from the match-state operators: late goals still count.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from pitchside.functions import json as J
from pitchside.functions import rules as R
from pitchside.streaming.correlate import WATERMARK_KEY

_NO_TIMEOUT = GroupStateTimeout.NoTimeout


def _flat(events: DataFrame) -> DataFrame:
    v = J.parse("data")
    return events.select(
        "match_id", "event_id", "event_type", "occurred_at", "received_at", "sequence_number",
        J.side(v).alias("side"), J.integer(v, "$.match_minute").alias("minute_in"), J.player_id(v).alias("player_id"),
        F.coalesce(J.number(v, "$.expected_goals"), F.lit(0.0)).alias("xg"),
        F.unix_micros("received_at").alias("_rec"), F.unix_micros("occurred_at").alias("_occ"))


# ---------------------------------------------------------------- match state
MATCH_STATE_OUT = ("match_id string, event_id string, event_type string, occurred_at timestamp, sequence_number int, "
                   "side string, player_id string, home_score int, away_score int, period string, match_minute int")
# The events that change a match's state, each with its place in match order, and all ids seen.
MATCH_STATE_STATE = ("marks array<struct<unnumbered: boolean, seq: int, occ: long, id: string, home: int, away: int, "
                     "period: string, minute: int>>, seen array<string>")


def _match_state_fn(key, batches, state):
    marks, seen = (state.get[0], set(state.get[1])) if state.exists else ([], set())
    marks = {tuple(m)[:4]: tuple(m)[4:] for m in marks}
    pdf = pd.concat(list(batches), ignore_index=True)
    pdf = pdf.sort_values(["_rec", "event_id"]).drop_duplicates("event_id")
    pdf = pdf[~pdf["event_id"].isin(seen)].rename(columns={"_occ": "occ"})
    new = {}
    for r in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False):
        place = r.sequence_number is None, int(r.sequence_number or 0), int(r.occ), r.event_id
        new[place] = r
        delta = 1 if r.event_type == "GOAL_SCORED" else -1 if r.event_type == "GOAL_DISALLOWED" else 0
        change = (delta if r.side == "HOME" else 0, delta if r.side == "AWAY" else 0, R.PERIOD_AFTER.get(r.event_type),
                  None if r.minute_in is None else int(r.minute_in))
        if change != (0, 0, None, None):
            marks[place] = change
        seen.add(r.event_id)
    # Walk the match in its own order, whatever order the events came in.
    out, (home, away, period, minute) = [], (0, 0, R.INITIAL_PERIOD, 0)
    for place in sorted(marks.keys() | new.keys()):
        to_home, to_away, starts, at = marks.get(place, (0, 0, None, None))
        home, away = max(0, home + to_home), max(0, away + to_away)
        period, minute = starts or period, minute if at is None else at
        if place in new:
            r = new[place]
            out.append((key[0], r.event_id, r.event_type, r.occurred_at, None if place[0] else place[1], r.side, r.player_id,
                        home, away, period, minute))
    state.update(([(*place, *change) for place, change in marks.items()], sorted(seen)))
    yield pd.DataFrame(out, columns=[c.split(" ")[0] for c in MATCH_STATE_OUT.split(", ")])


def match_state_stream(events: DataFrame) -> DataFrame:
    """Per event, the match's score, period and minute after it in match order, from all
    events that have arrived by then; repeated deliveries are applied once. A row that has
    left is not corrected: ``live_state_stream`` has the state that late events change."""
    return _flat(events).groupBy("match_id").applyInPandasWithState(
        _match_state_fn, MATCH_STATE_OUT, MATCH_STATE_STATE, "append", _NO_TIMEOUT)


def match_state(events: DataFrame) -> DataFrame:
    """State of every match after all its events, each of which must occur once.

    All parts are sums, maxima, or the few goals of a match put in order at the end, so the
    order in which events arrive makes no difference and a stream can keep them up to date.
    """
    e = _flat(events)
    place = F.struct(F.col("sequence_number").isNull(), "sequence_number", "_occ", "event_id")
    period = R.period_after(F.col("event_type"))
    delta = F.when(F.col("event_type") == "GOAL_SCORED", 1).when(F.col("event_type") == "GOAL_DISALLOWED", -1)
    goal = F.when(delta.isNotNull() & F.col("side").isNotNull(), F.struct(place.alias("place"), "side", delta.alias("delta")))

    def score(side: str):
        return F.aggregate(F.filter(F.array_sort("goals"), lambda g: g["side"] == side), F.lit(0),
                           lambda total, g: F.greatest(F.lit(0), total + g["delta"]))

    return e.groupBy("match_id").agg(
        F.collect_list(goal).alias("goals"), F.max_by(period, F.when(period.isNotNull(), place)).alias("period"),
        F.max_by("minute_in", F.when(F.col("minute_in").isNotNull(), place)).alias("minute"),
        F.count("*").alias("events"), F.max("sequence_number").alias("last_sequence")).select(
        "match_id", score("HOME").alias("home_score"), score("AWAY").alias("away_score"),
        F.coalesce("period", F.lit(R.INITIAL_PERIOD)).alias("period"), F.coalesce("minute", F.lit(0)).alias("minute"),
        "events", "last_sequence")


def live_state_stream(events: DataFrame) -> DataFrame:
    """Current state of every match, one updated row per changed match and micro-batch
    (output mode update). No watermark drops late events; copies of an event count once."""
    return match_state(events.dropDuplicates(["match_id", "event_id"]))


# ---------------------------------------------------------------- arrival numbering
SEQ_OUT = "event_id string, match_id string, received_at timestamp, seq long"


def _seq_fn(key, batches, state):
    n = state.get[0] if state.exists else 0
    pdf = pd.concat(list(batches), ignore_index=True).sort_values(["_rec", "event_id"])
    seqs = range(n + 1, n + 1 + len(pdf))
    state.update((n + len(pdf),))
    yield pd.DataFrame({"event_id": pdf["event_id"].values, "match_id": key[0],
                        "received_at": pdf["received_at"].values, "seq": list(seqs)})


def sequence_stream(events: DataFrame) -> DataFrame:
    """Arrival numbers per match, continuing each match's counter across
    micro-batches and restarts."""
    return _flat(events).groupBy("match_id").applyInPandasWithState(
        _seq_fn, SEQ_OUT, "n long", "append", _NO_TIMEOUT)


# ---------------------------------------------------------------- TTL dedup
DEDUP_OUT = "event_id string, match_id string, received_at timestamp, idempotency_key string"
DEDUP_ROW = ["rec_us", "event_id", "unpublished", "pub_us", "match_id"]
DEDUP_STATE = ("last long, waiting array<struct<rec_us: long, event_id: string, unpublished: boolean, pub_us: long, "
               "match_id: string>>")


def _dedup_fn(key, batches, state):
    last, waiting = (state.get[0], [tuple(w) for w in state.get[1]]) if state.exists else (None, [])
    if not state.hasTimedOut:
        for pdf in batches:
            waiting += pdf[DEDUP_ROW].itertuples(index=False, name=None)
    now, keep, held = state.getCurrentWatermarkMs() * 1000, [], []
    for row in sorted(waiting):
        if row[0] >= now:
            held.append(row)
        elif last is None or row[0] - last >= R.DEDUP_TTL_SECONDS * 1_000_000:
            last = int(row[0])
            keep.append((row[1], row[4], pd.Timestamp(last, unit="us"), key[0]))
    state.update((last, held))
    if held:
        state.setTimeoutTimestamp(max(int(held[0][0]) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame(keep, columns=["event_id", "match_id", "received_at", "idempotency_key"])


def dedup_stream(events: DataFrame, watermark: str = "0 seconds") -> DataFrame:
    """Content deduplication with the last kept arrival of each idempotency key in state.

    Rows wait until the stream is ``watermark`` past their arrival and are then judged in
    order of arrival, so files may come that far out of order. A row that comes later still
    is judged at once; it counts as a repeat of a later one already kept. Rows without a key
    pass straight through.
    """
    e = events.withWatermark("received_at", watermark)
    # The timers need an event-time column; an empty one keeps Spark from dropping late rows.
    clock = F.lit(None).cast("timestamp").alias("clock", metadata={WATERMARK_KEY: 0})
    has_key = F.coalesce(F.col("metadata.idempotency_key"), F.lit("")) != ""
    keyed = e.filter(has_key).select(
        F.col("metadata.idempotency_key").alias("idempotency_key"), F.unix_micros("received_at").alias("rec_us"), "event_id",
        F.col("published_at").isNull().alias("unpublished"), F.coalesce(F.unix_micros("published_at"), F.lit(0)).alias("pub_us"),
        "match_id", clock)
    kept = keyed.groupBy("idempotency_key").applyInPandasWithState(
        _dedup_fn, DEDUP_OUT, DEDUP_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    keyless = e.filter(~has_key).select("event_id", "match_id", F.timestamp_micros(F.unix_micros("received_at")).alias("received_at"),
                                        F.col("metadata.idempotency_key").alias("idempotency_key"))
    return kept.unionByName(keyless)


# ---------------------------------------------------------------- cumulative xG
XG_OUT = "event_id string, match_id string, side string, xg double, cumulative_xg double"


def _xg_fn(key, batches, state):
    total = state.get[0] if state.exists else 0.0
    seen = set(state.get[1] or []) if state.exists else set()
    pdf = pd.concat(list(batches), ignore_index=True).drop_duplicates("event_id")
    pdf = pdf[~pdf["event_id"].isin(seen)]
    pdf = pdf.assign(_seqnull=pdf["sequence_number"].isna()).sort_values(["_seqnull", "sequence_number", "_occ", "event_id"])
    out = []
    for r in pdf.itertuples(index=False):
        total = round(total + float(r.xg), 9)
        seen.add(r.event_id)
        out.append((r.event_id, key[0], key[1], float(r.xg), total))
    state.update((total, sorted(seen)))
    yield pd.DataFrame(out, columns=["event_id", "match_id", "side", "xg", "cumulative_xg"])


def cumulative_xg_stream(events: DataFrame) -> DataFrame:
    """Running xG per match and side at each goal and missed penalty, with the
    totals kept in state across restarts."""
    shots = _flat(events).filter(F.col("event_type").isin("GOAL_SCORED", "PENALTY_MISSED") & F.col("side").isNotNull())
    return shots.groupBy("match_id", "side").applyInPandasWithState(
        _xg_fn, XG_OUT, "total double, seen array<string>", "append", _NO_TIMEOUT)


# ---------------------------------------------------------------- one-minute windows
def minute_stats_stream(events: DataFrame, watermark: str | None = "5 seconds") -> DataFrame:
    """One-minute tumbling statistics per match.

    With a watermark, a window is emitted once the latest event of the whole stream is so
    far past its end, and rows behind the watermark are left out. That suits a topic in
    order of time. Where one match may be read long after another, pass None: every event
    counts, and each micro-batch has the new totals of the windows it changed (output mode
    update; ``sinks.newest`` picks the last of each)."""
    v = J.parse("data")
    once = (events.dropDuplicates(["event_id"]) if watermark is None
            else events.withWatermark("occurred_at", watermark).dropDuplicatesWithinWatermark(["event_id"]))
    e = (once
         .withColumn("side", J.side(v)).withColumn("_xg", J.number(v, "$.expected_goals")))
    et, sd = F.col("event_type"), F.col("side")
    agg = e.groupBy("match_id", F.window("occurred_at", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(sd == "HOME").alias("home_events"),
        F.count_if(sd == "AWAY").alias("away_events"), F.count_if(et == "GOAL_SCORED").alias("goals"),
        F.count_if(et.isin("YELLOW_CARD", "RED_CARD")).alias("cards"),
        F.sum(F.when(et.isin("GOAL_SCORED", "PENALTY_MISSED"), F.coalesce(F.col("_xg"), F.lit(0.0))).otherwise(0.0)).alias("xg"))
    total = F.col("home_events") + F.col("away_events")
    return agg.select("match_id", F.col("w.start").alias("window_start"), "events", "home_events", "away_events",
                      "goals", "cards", "xg", F.when(total > 0, F.col("home_events") / total).alias("home_share"))


# ---------------------------------------------------------------- odds triggers
def odds_stream(events: DataFrame) -> DataFrame:
    """Betting triggers from a stream, each event once, in whatever order files arrive.

    The ids of odds-relevant events stay in state for good: a watermark would bound the
    state but drop events that arrive behind it. Run with the RocksDB state store, which
    keeps the ids on disk."""
    from pitchside.plans.odds import _rule, markets
    e = events.filter(F.col("event_type").isin(*R.ODDS_RULES)).dropDuplicates(["match_id", "event_id"])
    et = F.col("event_type")
    return e.select("event_id", "match_id", "event_type", "occurred_at",
                    _rule(et, lambda r: r[0]).cast("int").alias("priority"),
                    F.array_join(markets(et), ",").alias("markets"),
                    _rule(et, lambda r: r[1]).cast("boolean").alias("suspend"), "data")
