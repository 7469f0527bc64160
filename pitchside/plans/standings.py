"""League tables, and a check of stored scores, from the goals in the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions import json as J
from pitchside.functions import rules as R
from pitchside.functions import sqlref as Q
from pitchside.operators.events import goal_deltas, match_chunk, match_order
from pitchside.operators.running import Scan, prefix_scan
from pitchside.sources.tables import Tables


def goals(events: DataFrame) -> DataFrame:
    """Every goal and annulment once, with the running score after it and its ``place`` in the match.

    Rows of a match with the same id, or with the same content key, report one incident; the
    one received first counts."""
    key = F.col("metadata.idempotency_key")
    incident = F.when(key != "", F.struct(F.lit("key").alias("by"), key.alias("value"))).otherwise(F.struct(F.lit("id").alias("by"), F.col("event_id").alias("value")))
    fields = F.struct("event_id", "event_type", "occurred_at", "sequence_number", "data")
    once = (events.withColumn("_incident", incident).groupBy("match_id", "_incident")
            .agg(F.min_by(fields, F.struct("received_at", "event_id")).alias("e")).select("match_id", "e.*"))
    scoring, v = J.with_parsed(once.filter(F.col("event_type").isin(*R.GOAL_TYPES)), "data", "_payload")
    rows = scoring.select("match_id", "event_id", "event_type", "occurred_at", "sequence_number", J.string(v, "$.team.side").alias("side"),
                          J.integer(v, "$.score_after.home").alias("said_home"), J.integer(v, "$.score_after.away").alias("said_away"))
    home, away = goal_deltas(F.col("event_type"), F.col("side"))
    return prefix_scan(rows, ["match_id"], match_order(), match_chunk(), Scan(floored={"home": home, "away": away}, row_number="place"))


def final_scores(events: DataFrame) -> DataFrame:
    """(match_id, home_score, away_score, goals_checked, goals_wrong) of every match with events.
    A goal is wrong if the score that the feed gave with it differs from the running one."""
    said = (F.col("event_type") == "GOAL_SCORED") & F.col("said_home").isNotNull() & F.col("said_away").isNotNull()
    differs = (F.col("said_home") != F.col("home")) | (F.col("said_away") != F.col("away"))
    scores = goals(events).groupBy("match_id").agg(F.max_by(F.struct("home", "away"), "place").alias("s"), F.count_if(said).alias("goals_checked"),
                                                   F.count_if(said & differs).alias("goals_wrong"))
    return (events.select("match_id").distinct().join(scores, "match_id", "left").select(
        "match_id", F.coalesce("s.home", F.lit(0)).cast("int").alias("home_score"), F.coalesce("s.away", F.lit(0)).cast("int").alias("away_score"),
        F.coalesce("goals_checked", F.lit(0)).alias("goals_checked"), F.coalesce("goals_wrong", F.lit(0)).alias("goals_wrong")))


def score_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match, the score its events give, next to the stored one and the feed's own figures."""
    t = Tables(spark, tables_dir)
    stored = t.matches.select("match_id", F.col("home_score").alias("stored_home"), F.col("away_score").alias("stored_away"))
    agrees = (F.col("stored_home") == F.col("home_score")) & (F.col("stored_away") == F.col("away_score"))
    known = F.col("stored_home").isNotNull() & F.col("stored_away").isNotNull()
    return final_scores(t.match_events).join(stored, "match_id", "left").select(
        "match_id", "home_score", "away_score", "stored_home", "stored_away", F.when(known, agrees).alias("stored_agrees"), "goals_checked", "goals_wrong")


def league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table of every competition over its finished league matches: record, goals, points and rank."""
    t = Tables(spark, tables_dir)
    league = t.matches.filter((F.upper(F.trim("status")) == "FINISHED") & F.col("matchday").isNotNull())
    played = league.select("match_id", "competition_id", "home_team_id", "away_team_id").join(final_scores(t.match_events), "match_id")

    def side(team: str, own: str, other: str):
        return F.struct(F.col(team).alias("team_id"), F.col(own).alias("own"), F.col(other).alias("other"))

    clubs = played.select("competition_id", F.explode(F.array(side("home_team_id", "home_score", "away_score"),
                                                              side("away_team_id", "away_score", "home_score"))).alias("c")).select("competition_id", "c.*")
    won, drawn = F.col("own") > F.col("other"), F.col("own") == F.col("other")
    rows = clubs.groupBy("competition_id", "team_id").agg(
        F.count("*").alias("played"), F.count_if(won).alias("won"), F.count_if(drawn).alias("drawn"), F.count_if(~won & ~drawn).alias("lost"),
        F.sum("own").alias("goals_for"), F.sum("other").alias("goals_against"), (3 * F.count_if(won) + F.count_if(drawn)).alias("points"))
    order = Window.partitionBy("competition_id").orderBy(F.desc("points"), (F.col("goals_for") - F.col("goals_against")).desc(), F.desc("goals_for"))
    return rows.withColumn("rank", F.rank().over(order))


_SCORES_SQL = f"""
i AS (SELECT *, coalesce('key ' || nullif(metadata.idempotency_key, ''), 'id ' || event_id) AS incident FROM match_events),
e AS (SELECT DISTINCT ON (match_id, incident) *, {Q.jstr('data', '$.team.side')} AS side, {Q.jint('data', '$.score_after.home')} AS said_home,
        {Q.jint('data', '$.score_after.away')} AS said_away, CASE event_type WHEN 'GOAL_SCORED' THEN 1 WHEN 'GOAL_DISALLOWED' THEN -1 ELSE 0 END AS delta
      FROM i ORDER BY received_at, event_id),
s AS (SELECT *, row_number() OVER w AS place, sum(CASE WHEN side = 'HOME' THEN delta ELSE 0 END) OVER w AS h,
        sum(CASE WHEN side = 'AWAY' THEN delta ELSE 0 END) OVER w AS a FROM e
      WINDOW w AS (PARTITION BY match_id ORDER BY {Q.MATCH_ORDER} ROWS UNBOUNDED PRECEDING)),
r AS (SELECT *, h - least(0, min(h) OVER w) AS home, a - least(0, min(a) OVER w) AS away FROM s
      WINDOW w AS (PARTITION BY match_id ORDER BY place ROWS UNBOUNDED PRECEDING)),
f AS (SELECT match_id, CAST(arg_max(home, place) AS INTEGER) AS home_score, CAST(arg_max(away, place) AS INTEGER) AS away_score,
        count(*) FILTER (WHERE event_type = 'GOAL_SCORED' AND said_home IS NOT NULL AND said_away IS NOT NULL) AS goals_checked,
        count(*) FILTER (WHERE event_type = 'GOAL_SCORED' AND (said_home <> home OR said_away <> away)
                           AND said_home IS NOT NULL AND said_away IS NOT NULL) AS goals_wrong FROM r GROUP BY match_id)
"""

SCORE_CHECK_SQL = f"""
WITH {_SCORES_SQL}
SELECT f.match_id, f.home_score, f.away_score, m.home_score AS stored_home, m.away_score AS stored_away,
  CASE WHEN m.home_score IS NOT NULL AND m.away_score IS NOT NULL THEN m.home_score = f.home_score AND m.away_score = f.away_score END AS stored_agrees,
  goals_checked, goals_wrong FROM f LEFT JOIN matches m USING (match_id)
"""

LEAGUE_TABLE_SQL = f"""
WITH {_SCORES_SQL},
p AS (SELECT competition_id, home_team_id, away_team_id, f.home_score AS h, f.away_score AS a FROM matches m JOIN f USING (match_id)
      WHERE upper(trim(status)) = 'FINISHED' AND matchday IS NOT NULL),
c AS (SELECT competition_id, home_team_id AS team_id, h AS own, a AS other FROM p UNION ALL SELECT competition_id, away_team_id, a, h FROM p),
t AS (SELECT competition_id, team_id, count(*) AS played, count(*) FILTER (WHERE own > other) AS won, count(*) FILTER (WHERE own = other) AS drawn,
        count(*) FILTER (WHERE own < other) AS lost, sum(own) AS goals_for, sum(other) AS goals_against FROM c GROUP BY ALL)
SELECT *, 3 * won + drawn AS points, rank() OVER (PARTITION BY competition_id
  ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC) AS rank FROM t
"""
