"""Serving queries: match lists, match detail, event pages, key timelines,
range lookups and payload search, each answered for many matches at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions import json as J
from pitchside.functions import sqlref as Q
from pitchside.operators.events import distinct_events, first_copy, running_match_state
from pitchside.operators.running import Scan, prefix_scan, time_order_chunk
from pitchside.sources.tables import Tables

MAX_PAGE = 200


def _normal_status(status):
    s = F.upper(F.trim(status))
    return F.when(s == "UPCOMING", F.lit("SCHEDULED")).otherwise(s)


def list_of_matches(matches: DataFrame, status: str = "LIVE", competition_id: str | None = None) -> DataFrame:
    """Matches with a status (UPCOMING and SCHEDULED are aliases) and optional
    competition, ranked by kick-off, with the total count."""
    want = status.strip().upper()
    want = "SCHEDULED" if want == "UPCOMING" else want
    m = matches.filter(_normal_status(F.col("status")) == want)
    if competition_id is not None:
        m = m.filter(F.col("competition_id") == competition_id)
    m = m.withColumn("_all", F.lit(0))
    ranked = prefix_scan(m, ["_all"], [F.col("scheduled_at"), F.col("match_id")],
                         time_order_chunk(F.col("scheduled_at")), Scan(row_number="position"))
    total = m.groupBy("_all").agg(F.count(F.lit(1)).alias("total"))
    return (ranked.join(total, "_all")
            .select("match_id", "competition_id", "home_team_name", "away_team_name", "scheduled_at",
                    F.col("position").cast("int").alias("position"), "total"))


def list_matches(spark: SparkSession, tables_dir: str, status: str = "LIVE",
                 competition_id: str | None = None) -> DataFrame:
    return list_of_matches(Tables(spark, tables_dir).matches, status, competition_id)


LIST_MATCHES_SQL = """
WITH m AS (SELECT * FROM matches WHERE CASE WHEN upper(trim(status)) = 'UPCOMING' THEN 'SCHEDULED' ELSE upper(trim(status)) END = 'LIVE')
SELECT match_id, competition_id, home_team_name, away_team_name, scheduled_at,
  CAST(row_number() OVER (ORDER BY scheduled_at, match_id) AS INTEGER) AS position, count(*) OVER () AS total FROM m
"""


def details(matches: DataFrame, events: DataFrame) -> DataFrame:
    """One row per match: teams, stored status, current score from the events
    (stored score when it has none), event count and last event time."""
    state = running_match_state(first_copy(events), Scan(row_number="_pos"))
    per = state.groupBy("match_id").agg(
        F.max_by(F.struct("home_score", "away_score"), F.col("_pos")).alias("_s"),
        F.count(F.lit(1)).alias("events"), F.max("occurred_at").alias("last_event_at"))
    return (matches.join(per, "match_id", "left")
            .select("match_id", "home_team_name", "away_team_name", "status",
                    F.when(F.col("_s").isNotNull(), F.col("_s.home_score")).otherwise(F.col("home_score")).alias("home_score"),
                    F.when(F.col("_s").isNotNull(), F.col("_s.away_score")).otherwise(F.col("away_score")).alias("away_score"),
                    F.coalesce(F.col("events"), F.lit(0)).alias("events"), "last_event_at"))


def match_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return details(t.matches, t.match_events)


def _match_detail_sql() -> str:
    from pitchside.plans.analytics import _score_sql
    return f"""
WITH ev AS (SELECT *, {Q.side()} AS side FROM {Q.first_copy()}),
s AS {_score_sql('ev')},
a AS (SELECT match_id, max(CASE WHEN _last = 1 THEN home_score END) AS hs, max(CASE WHEN _last = 1 THEN away_score END) AS aws,
             count(*) AS events, max(occurred_at) AS last_event_at FROM s GROUP BY match_id)
SELECT m.match_id, m.home_team_name, m.away_team_name, m.status,
  CASE WHEN a.match_id IS NOT NULL THEN a.hs ELSE m.home_score END AS home_score,
  CASE WHEN a.match_id IS NOT NULL THEN a.aws ELSE m.away_score END AS away_score,
  coalesce(a.events, 0) AS events, a.last_event_at
FROM matches m LEFT JOIN a USING (match_id)
"""


MATCH_DETAIL_SQL = _match_detail_sql()


def pages(events: DataFrame, since_sequence: int = 10, event_type: str | None = None, limit: int = 50) -> DataFrame:
    """Per match, the next ``limit`` events after the cursor (optionally of one
    type) and the cursor of the following page. A top-k per match: Spark keeps
    only the first ``limit`` rows of each match before the shuffle."""
    if not 1 <= limit <= MAX_PAGE:
        raise ValueError(f"limit must be between 1 and {MAX_PAGE}")
    ev = distinct_events(events).filter(F.col("sequence_number") > since_sequence)
    if event_type is not None:
        ev = ev.filter(F.col("event_type") == event_type)
    w = Window.partitionBy("match_id").orderBy("sequence_number", "event_id")
    top = ev.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
    nxt = top.groupBy("match_id").agg(F.max_by("sequence_number", "rank").alias("next_sequence"))
    return top.join(nxt, "match_id").select("match_id", F.col("rank").cast("int").alias("rank"), "event_id",
                                            "sequence_number", "event_type", "next_sequence")


def event_page(spark: SparkSession, tables_dir: str, since_sequence: int = 10, event_type: str | None = None,
               limit: int = 50) -> DataFrame:
    return pages(Tables(spark, tables_dir).match_events, since_sequence, event_type, limit)


EVENT_PAGE_SQL = f"""
WITH r AS (SELECT match_id, CAST(row_number() OVER (PARTITION BY match_id ORDER BY sequence_number, event_id) AS INTEGER) AS rank,
                  event_id, sequence_number, event_type FROM {Q.distinct_events()} WHERE sequence_number > 10),
t AS (SELECT * FROM r WHERE rank <= 50)
SELECT *, last_value(sequence_number) OVER (PARTITION BY match_id ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS next_sequence FROM t
"""

KEY_TYPES = ("GOAL_SCORED", "YELLOW_CARD", "RED_CARD", "SUBSTITUTION")


def key_events(events: DataFrame) -> DataFrame:
    """Goals, cards and substitutions of every match in time order."""
    ev, v = J.with_parsed(distinct_events(events).filter(F.col("event_type").isin(*KEY_TYPES)), "data")
    ev = (ev.withColumn("minute", J.integer(v, "$.match_minute")).withColumn("side", J.side(v))
          .withColumn("player_id", J.player_id(v, ("$.scorer.player_id", "$.player.player_id", "$.player_out.player_id")))
          .drop("_payload"))
    ranked = prefix_scan(ev, ["match_id"], [F.col("occurred_at"), F.col("sequence_number").asc_nulls_last(),
                                            F.col("event_id")],
                         time_order_chunk(F.col("occurred_at")), Scan(row_number="position"))
    return ranked.select("match_id", F.col("position").cast("int").alias("position"), "event_id", "event_type",
                         "minute", "side", "player_id")


def key_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_events(Tables(spark, tables_dir).match_events)


KEY_TIMELINE_SQL = f"""
SELECT match_id, CAST(row_number() OVER (PARTITION BY match_id ORDER BY occurred_at, sequence_number NULLS LAST, event_id) AS INTEGER) AS position,
  event_id, event_type, {Q.jint('data', '$.match_minute')} AS minute, {Q.side()} AS side,
  {Q.player('data', ('scorer', 'player', 'player_out'))} AS player_id
FROM {Q.distinct_events()} WHERE event_type IN ('GOAL_SCORED', 'YELLOW_CARD', 'RED_CARD', 'SUBSTITUTION')
"""


def day_range(events: DataFrame, event_type: str, day: dt.date) -> DataFrame:
    """Events of one type across matches on one UTC day, in time order. The day
    bound is a plain range on occurred_at, so it reaches the Parquet scan (row
    groups, or whole partitions of a table stored by month, are skipped)."""
    start = dt.datetime.combine(day, dt.time(0), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    ev = events.filter((F.col("occurred_at") >= F.lit(start)) & (F.col("occurred_at") < F.lit(end))
                       & (F.col("event_type") == event_type))
    ev = distinct_events(ev).withColumn("_all", F.lit(0))
    ranked = prefix_scan(ev, ["_all"], [F.col("occurred_at"), F.col("event_id")], time_order_chunk(F.col("occurred_at")),
                         Scan(row_number="position"))
    return ranked.select(F.col("position").cast("int").alias("position"), "event_id", "match_id", "occurred_at")


def events_in_range(spark: SparkSession, tables_dir: str, event_type: str = "GOAL_SCORED",
                    day: dt.date = dt.date(2025, 10, 18)) -> DataFrame:
    return day_range(Tables(spark, tables_dir).match_events, event_type, day)


EVENTS_IN_RANGE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY occurred_at, event_id) AS INTEGER) AS position, event_id, match_id, occurred_at
FROM {Q.distinct_events()} WHERE event_type = 'GOAL_SCORED' AND CAST(occurred_at AS DATE) = DATE '2025-10-18'
"""


def events_in_range_stored(spark: SparkSession, warehouse_path: str, event_type: str = "GOAL_SCORED",
                           day: dt.date = dt.date(2025, 10, 18)) -> DataFrame:
    """The same lookup over the month-partitioned warehouse table: the month
    filter prunes every partition that cannot hold the day."""
    rows = (spark.read.parquet(warehouse_path)
            .filter(F.col("occurred_month") == day.strftime("%Y-%m"))
            .filter((F.col("occurred_date") == F.lit(day)) & (F.col("event_type") == event_type)))
    ranked = prefix_scan(rows.dropDuplicates(["event_id"]).withColumn("_all", F.lit(0)), ["_all"],
                         [F.col("occurred_at"), F.col("event_id")], time_order_chunk(F.col("occurred_at")),
                         Scan(row_number="position"))
    return ranked.select(F.col("position").cast("int").alias("position"), "event_id", "match_id", "occurred_at")


def search(events: DataFrame, path: str, value: str, substring: str) -> DataFrame:
    """Events whose payload has a JSON string ``value`` at ``path``, and events
    whose payload text contains ``substring`` (case-sensitive)."""
    ev = distinct_events(events)
    v = J.parse("data")
    by_path = ev.filter(J.string(v, path) == value).select("event_id", F.lit("path").alias("search"), "match_id", "event_type")
    by_text = ev.filter(F.col("data").contains(substring)).select("event_id", F.lit("substring").alias("search"),
                                                                  "match_id", "event_type")
    return by_path.unionByName(by_text)


def payload_search(spark: SparkSession, tables_dir: str, path: str = "$.team.team_id", value: str = "tm00000000",
                   substring: str = "HEADER") -> DataFrame:
    return search(Tables(spark, tables_dir).match_events, path, value, substring)


PAYLOAD_SEARCH_SQL = f"""
SELECT event_id, 'path' AS search, match_id, event_type FROM {Q.distinct_events()} WHERE {Q.jstr('data', '$.team.team_id')} = 'tm00000000'
UNION ALL
SELECT event_id, 'substring', match_id, event_type FROM {Q.distinct_events()} WHERE contains(data, 'HEADER')
"""
