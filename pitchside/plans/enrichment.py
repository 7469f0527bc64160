"""Enrichment jobs: raw match events to enriched events and per-match state.

The enrichment job keeps the first copy of each event, flattens its payload,
looks up player and team details and attaches the running score, period and
minute in match order. The same running state, reduced to its last row, is the
live state of every match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions import json as J
from pitchside.functions import sqlref as Q
from pitchside.operators.enrich import add_player_details, add_team_details, flatten_payload
from pitchside.operators.events import (distinct_events, first_copy, match_chunk, match_order,
                                        running_match_state)
from pitchside.operators.running import Scan, prefix_scan
from pitchside.sources.tables import Tables

ENRICHED_COLUMNS = ["event_id", "match_id", "event_type", "occurred_at", "sequence_number", "side",
                    "player_id", "player_name", "jersey_number", "position", "team_name", "logo_url",
                    "home_score", "away_score", "period", "match_minute"]


def enrich_events(events: DataFrame, players: DataFrame, teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Raw events to enriched events (one row per event of a match)."""
    ev, v = J.with_parsed(first_copy(events), "data")
    state = running_match_state(ev.withColumn("player_id", J.player_id(v)).drop("_payload"))
    out = add_team_details(add_player_details(state, players), matches, teams)
    return out.select(*ENRICHED_COLUMNS)


def enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return enrich_events(t.match_events, t.players, t.teams, t.matches)


ENRICHMENT_JOB_SQL = f"""
WITH ev AS (
  SELECT event_id, match_id, event_type, occurred_at, sequence_number, {Q.side()} AS side,
         {Q.player()} AS player_id, {Q.jint('data', '$.match_minute')} AS minute_in
  FROM {Q.first_copy()}
), d AS (
  SELECT *,
    CASE WHEN side = 'HOME' THEN (CASE event_type WHEN 'GOAL_SCORED' THEN 1 WHEN 'GOAL_DISALLOWED' THEN -1 ELSE 0 END) ELSE 0 END AS dh,
    CASE WHEN side = 'AWAY' THEN (CASE event_type WHEN 'GOAL_SCORED' THEN 1 WHEN 'GOAL_DISALLOWED' THEN -1 ELSE 0 END) ELSE 0 END AS da,
    CASE event_type WHEN 'KICK_OFF' THEN 'FIRST_HALF' WHEN 'HALF_TIME' THEN 'HALF_TIME_BREAK'
                    WHEN 'FULL_TIME' THEN 'POST_MATCH' END AS period_in
  FROM ev
), s AS (
  SELECT *,
    sum(dh) OVER w AS sh, sum(da) OVER w AS sa,
    last_value(period_in IGNORE NULLS) OVER w AS period_l,
    last_value(minute_in IGNORE NULLS) OVER w AS minute_l
  FROM d WINDOW w AS (PARTITION BY match_id ORDER BY {Q.MATCH_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), f AS (
  SELECT *, min(sh) OVER w AS mh, min(sa) OVER w AS ma
  FROM s WINDOW w AS (PARTITION BY match_id ORDER BY {Q.MATCH_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT f.event_id, f.match_id, f.event_type, f.occurred_at, f.sequence_number, f.side, f.player_id,
       p.name AS player_name, p.jersey_number, p.position,
       CASE f.side WHEN 'HOME' THEN th.name WHEN 'AWAY' THEN ta.name END AS team_name,
       CASE f.side WHEN 'HOME' THEN th.logo_url WHEN 'AWAY' THEN ta.logo_url END AS logo_url,
       CAST(sh - least(0, mh) AS INTEGER) AS home_score, CAST(sa - least(0, ma) AS INTEGER) AS away_score,
       coalesce(period_l, 'PRE_MATCH') AS period, CAST(coalesce(minute_l, 0) AS INTEGER) AS match_minute
FROM f
LEFT JOIN players p ON p.player_id = f.player_id
LEFT JOIN matches m ON m.match_id = f.match_id
LEFT JOIN teams th ON th.team_id = m.home_team_id
LEFT JOIN teams ta ON ta.team_id = m.away_team_id
"""


def live_match_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return final_match_state(t.match_events)


def final_match_state(events: DataFrame) -> DataFrame:
    """One row per match with score, period and minute after its last event."""
    ev = first_copy(events)
    state = running_match_state(ev, Scan(row_number="position"))
    return (state.groupBy("match_id").agg(
        F.max_by(F.struct("home_score", "away_score", "period", "match_minute"), F.col("position")).alias("s"),
        F.count(F.lit(1)).alias("events"),
        F.max("sequence_number").alias("last_sequence"))
        .select("match_id", F.col("s.home_score").alias("home_score"), F.col("s.away_score").alias("away_score"),
                F.col("s.period").alias("period"), F.col("s.match_minute").alias("minute"),
                "events", "last_sequence"))


LIVE_MATCH_STATE_SQL = f"""
WITH e AS ({ENRICHMENT_JOB_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY match_id
                                  ORDER BY sequence_number DESC NULLS FIRST, occurred_at DESC, event_id DESC) AS rn,
             count(*) OVER (PARTITION BY match_id) AS events,
             max(sequence_number) OVER (PARTITION BY match_id) AS last_sequence FROM e)
SELECT match_id, home_score, away_score, period, match_minute AS minute, events, last_sequence
FROM r WHERE rn = 1
"""


def ledger(events: DataFrame) -> DataFrame:
    """Per event, the match's running tally of goals, cards and substitutions and
    the latest scorer so far, in match order."""
    ev = first_copy(events)
    v = J.parse("data")
    et = F.col("event_type")
    scan = Scan(sums={"goals": (et == "GOAL_SCORED").cast("long"),
                      "yellow_cards": (et == "YELLOW_CARD").cast("long"),
                      "red_cards": (et == "RED_CARD").cast("long"),
                      "substitutions": (et == "SUBSTITUTION").cast("long")},
                lasts={"last_scorer_id": F.when(et == "GOAL_SCORED", J.string(v, "$.scorer.player_id"))})
    out = prefix_scan(ev, ["match_id"], match_order(), match_chunk(), scan)
    return out.select("event_id", "match_id", "goals", "yellow_cards", "red_cards", "substitutions",
                      "last_scorer_id")


def match_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger(Tables(spark, tables_dir).match_events)


MATCH_LEDGER_SQL = f"""
SELECT event_id, match_id,
  sum(CASE WHEN event_type = 'GOAL_SCORED' THEN 1 ELSE 0 END) OVER w AS goals,
  sum(CASE WHEN event_type = 'YELLOW_CARD' THEN 1 ELSE 0 END) OVER w AS yellow_cards,
  sum(CASE WHEN event_type = 'RED_CARD' THEN 1 ELSE 0 END) OVER w AS red_cards,
  sum(CASE WHEN event_type = 'SUBSTITUTION' THEN 1 ELSE 0 END) OVER w AS substitutions,
  last_value(CASE WHEN event_type = 'GOAL_SCORED' THEN {Q.jstr('data', '$.scorer.player_id')} END IGNORE NULLS) OVER w AS last_scorer_id
FROM {Q.first_copy()}
WINDOW w AS (PARTITION BY match_id ORDER BY {Q.MATCH_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def flattened_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = distinct_events(Tables(spark, tables_dir).match_events)
    return flatten_payload(ev).select(
        "event_id", "match_id", "event_type", "side", "match_minute", "match_period", "player_id",
        "player_in_id", "x", "y", "expected_goals", "added_time", "var_reviewed")


FLATTEN_PAYLOAD_SQL = f"""
SELECT event_id, match_id, event_type, {Q.side()} AS side, {Q.jint('data', '$.match_minute')} AS match_minute,
  {Q.jstr('data', '$.match_period')} AS match_period, {Q.player()} AS player_id,
  {Q.jstr('data', '$.player_in.player_id')} AS player_in_id,
  {Q.jnum('data', '$.coordinates.x')} AS x, {Q.jnum('data', '$.coordinates.y')} AS y,
  {Q.jnum('data', '$.expected_goals')} AS expected_goals,
  coalesce({Q.jint('data', '$.added_time')}, 0) AS added_time,
  coalesce({Q.jbool('data', '$.var_reviewed')}, false) AS var_reviewed
FROM {Q.distinct_events()}
"""


def player_misses(events: DataFrame, players: DataFrame) -> DataFrame:
    """Per match, events naming a player and those whose player is unknown."""
    ev = distinct_events(events).withColumn("player_id", J.player_id(J.parse("data")))
    ev = ev.filter(F.col("player_id").isNotNull()).select("match_id", "player_id")
    known = players.select("player_id").distinct().withColumn("_known", F.lit(True))
    return (ev.join(known, "player_id", "left")
            .groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("with_player"),
                 F.count_if(F.col("_known").isNull()).alias("misses")))


def unknown_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return player_misses(t.match_events, t.players)


UNKNOWN_PLAYERS_SQL = f"""
WITH e AS (SELECT match_id, {Q.player()} AS player_id FROM {Q.distinct_events()})
SELECT match_id, count(*) AS with_player,
       count(*) FILTER (WHERE player_id NOT IN (SELECT player_id FROM players)) AS misses
FROM e WHERE player_id IS NOT NULL GROUP BY match_id
"""
