"""Match analytics: summaries, timelines, statistics, maps, expected goals and
tumbling-window momentum, over stored match events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions import json as J
from pitchside.functions import sqlref as Q
from pitchside.functions.quantiles import exact_percentiles
from pitchside.operators.events import (STATE_FIELDS, distinct_events, first_copy, match_chunk, match_order,
                                        running_match_state)
from pitchside.operators.running import Scan, prefix_scan
from pitchside.operators.windows import share, shift_since_previous, window_start
from pitchside.sources.tables import Tables

SHOT_TYPES = ("GOAL_SCORED", "PENALTY_MISSED")
XG_DECIMAL = "decimal(24,9)"


def _ms(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000.0)


def _xg_sum(cond, xg):
    """Sum expected goals exactly (as decimal) so the total does not depend on
    the order partial sums are merged in."""
    return F.sum(F.when(cond, F.coalesce(xg, F.lit(0.0)).cast(XG_DECIMAL)).otherwise(F.lit(0).cast(XG_DECIMAL))).cast("double")


# ---------------------------------------------------------------- match summary
def summarise_matches(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Per match: event counts, final score, cards, substitutions, penalties,
    gateway latency (mean and exact p99) and the time of the last update."""
    ev = first_copy(events, (*STATE_FIELDS, "received_at"))
    state = running_match_state(ev, Scan(row_number="_pos_in_match"))
    et = F.col("event_type")
    counts = state.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.max_by(F.struct("home_score", "away_score"), F.col("_pos_in_match")).alias("_final"),
        F.count_if(et == "YELLOW_CARD").alias("yellow_cards"),
        F.count_if(et == "RED_CARD").alias("red_cards"),
        F.count_if(et == "SUBSTITUTION").alias("substitutions"),
        F.count_if(et == "PENALTY_AWARDED").alias("penalties"),
        F.avg(_ms(F.col("received_at"), F.col("occurred_at"))).alias("avg_latency_ms"),
        F.min("occurred_at").alias("_first"),
        F.max("received_at").alias("last_updated"))
    p99 = exact_percentiles(ev.withColumn("_lat", _ms(F.col("received_at"), F.col("occurred_at"))),
                            ["match_id"], "_lat", {"p99_latency_ms": 0.99}).drop("_n")
    comp = matches.select("match_id", "competition_id")
    return (counts.join(p99, "match_id", "left").join(comp, "match_id", "left")
            .select("match_id", "competition_id", F.to_date("_first").alias("match_date"), "total_events",
                    F.col("_final.home_score").alias("goals_home"), F.col("_final.away_score").alias("goals_away"),
                    "yellow_cards", "red_cards", "substitutions", "penalties", "avg_latency_ms",
                    "p99_latency_ms", "last_updated"))


def match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summarise_matches(t.match_events, t.matches)


def _score_sql(source: str) -> str:
    """Per-row floored running score over ``source`` (rows with event_type, side, match order)."""
    return f"""
    (SELECT *, CAST(sh - least(0, mh) AS INTEGER) AS home_score, CAST(sa - least(0, ma) AS INTEGER) AS away_score,
            row_number() OVER (PARTITION BY match_id ORDER BY sequence_number DESC NULLS FIRST, occurred_at DESC, event_id DESC) AS _last
     FROM (SELECT *, min(sh) OVER w AS mh, min(sa) OVER w AS ma FROM
            (SELECT *, sum(dh) OVER w AS sh, sum(da) OVER w AS sa FROM
              (SELECT *, CASE WHEN side = 'HOME' THEN (CASE event_type WHEN 'GOAL_SCORED' THEN 1 WHEN 'GOAL_DISALLOWED' THEN -1 ELSE 0 END) ELSE 0 END AS dh,
                         CASE WHEN side = 'AWAY' THEN (CASE event_type WHEN 'GOAL_SCORED' THEN 1 WHEN 'GOAL_DISALLOWED' THEN -1 ELSE 0 END) ELSE 0 END AS da
               FROM {source}) WINDOW w AS (PARTITION BY match_id ORDER BY {Q.MATCH_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
           WINDOW w AS (PARTITION BY match_id ORDER BY {Q.MATCH_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)))
    """


MATCH_SUMMARY_SQL = f"""
WITH ev AS (SELECT *, {Q.side()} AS side, {Q.ms('received_at', 'occurred_at')} AS lat FROM {Q.first_copy()}),
s AS {_score_sql('ev')}
SELECT s.match_id, m.competition_id, CAST(min(occurred_at) AS DATE) AS match_date, count(*) AS total_events,
  max(CASE WHEN _last = 1 THEN s.home_score END) AS goals_home, max(CASE WHEN _last = 1 THEN s.away_score END) AS goals_away,
  count(*) FILTER (WHERE event_type = 'YELLOW_CARD') AS yellow_cards,
  count(*) FILTER (WHERE event_type = 'RED_CARD') AS red_cards,
  count(*) FILTER (WHERE event_type = 'SUBSTITUTION') AS substitutions,
  count(*) FILTER (WHERE event_type = 'PENALTY_AWARDED') AS penalties,
  avg(lat) AS avg_latency_ms, quantile_cont(lat, 0.99) AS p99_latency_ms, max(received_at) AS last_updated
FROM s LEFT JOIN matches m ON m.match_id = s.match_id
GROUP BY s.match_id, m.competition_id
"""


# ---------------------------------------------------------------- timeline
def timeline_counts(events: DataFrame) -> DataFrame:
    """Event counts per match, integer match minute and event type."""
    ev = J.extract(distinct_events(events), "data", {"minute": lambda v: J.integer(v, "$.match_minute")})
    return (ev.filter(F.col("minute").isNotNull())
            .groupBy("match_id", "minute", "event_type").agg(F.count(F.lit(1)).alias("event_count")))


def merge_timeline_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Add a new batch's partial counts to the stored counts (counts are additive)."""
    return (stored.unionByName(new).groupBy("match_id", "minute", "event_type")
            .agg(F.sum("event_count").alias("event_count")))


def match_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline_counts(Tables(spark, tables_dir).match_events)


MATCH_TIMELINE_SQL = f"""
SELECT match_id, minute, event_type, count(*) AS event_count FROM
  (SELECT match_id, event_type, {Q.jint('data', '$.match_minute')} AS minute FROM {Q.distinct_events()})
WHERE minute IS NOT NULL GROUP BY ALL
"""


# ---------------------------------------------------------------- match statistics
def statistics(events: DataFrame) -> DataFrame:
    """Home and away possession, shots, shots on target, corners, fouls and xG per
    match. No event records possession or fouls directly, so they are proxies:
    possession is the share of sided events (50/50 when none), shots are goals
    plus missed penalties, on target is goals, fouls are the opponent's free
    kicks and awarded penalties."""
    ev, v = J.with_parsed(distinct_events(events), "data")
    ev = ev.withColumn("side", J.side(v)).withColumn("_xg", J.number(v, "$.expected_goals")).drop("_payload")
    et, sd = F.col("event_type"), F.col("side")
    home, away = sd == "HOME", sd == "AWAY"
    shot = et.isin(*SHOT_TYPES)
    foul = et.isin("FREE_KICK", "PENALTY_AWARDED")
    agg = ev.groupBy("match_id").agg(
        F.count_if(home).alias("_h"), F.count_if(away).alias("_a"),
        F.count_if(home & shot).alias("home_shots"), F.count_if(away & shot).alias("away_shots"),
        F.count_if(home & (et == "GOAL_SCORED")).alias("home_on_target"),
        F.count_if(away & (et == "GOAL_SCORED")).alias("away_on_target"),
        F.count_if(home & (et == "CORNER_KICK")).alias("home_corners"),
        F.count_if(away & (et == "CORNER_KICK")).alias("away_corners"),
        F.count_if(away & foul).alias("home_fouls"), F.count_if(home & foul).alias("away_fouls"),
        _xg_sum(home & shot, F.col("_xg")).alias("home_xg"), _xg_sum(away & shot, F.col("_xg")).alias("away_xg"))
    sided = F.col("_h") + F.col("_a")
    return agg.select(
        "match_id",
        F.when(sided > 0, F.col("_h") * 100.0 / sided).otherwise(F.lit(50.0)).alias("home_possession"),
        F.when(sided > 0, F.col("_a") * 100.0 / sided).otherwise(F.lit(50.0)).alias("away_possession"),
        "home_shots", "away_shots", "home_on_target", "away_on_target", "home_corners", "away_corners",
        "home_fouls", "away_fouls", "home_xg", "away_xg")


def match_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics(Tables(spark, tables_dir).match_events)


MATCH_STATS_SQL = f"""
WITH e AS (SELECT match_id, event_type, {Q.side()} AS side, {Q.jnum('data', '$.expected_goals')} AS xg FROM {Q.distinct_events()}),
a AS (SELECT match_id,
  count(*) FILTER (WHERE side = 'HOME') AS h, count(*) FILTER (WHERE side = 'AWAY') AS a,
  count(*) FILTER (WHERE side = 'HOME' AND event_type IN ('GOAL_SCORED', 'PENALTY_MISSED')) AS home_shots,
  count(*) FILTER (WHERE side = 'AWAY' AND event_type IN ('GOAL_SCORED', 'PENALTY_MISSED')) AS away_shots,
  count(*) FILTER (WHERE side = 'HOME' AND event_type = 'GOAL_SCORED') AS home_on_target,
  count(*) FILTER (WHERE side = 'AWAY' AND event_type = 'GOAL_SCORED') AS away_on_target,
  count(*) FILTER (WHERE side = 'HOME' AND event_type = 'CORNER_KICK') AS home_corners,
  count(*) FILTER (WHERE side = 'AWAY' AND event_type = 'CORNER_KICK') AS away_corners,
  count(*) FILTER (WHERE side = 'AWAY' AND event_type IN ('FREE_KICK', 'PENALTY_AWARDED')) AS home_fouls,
  count(*) FILTER (WHERE side = 'HOME' AND event_type IN ('FREE_KICK', 'PENALTY_AWARDED')) AS away_fouls,
  coalesce(sum(coalesce(xg, 0)) FILTER (WHERE side = 'HOME' AND event_type IN ('GOAL_SCORED', 'PENALTY_MISSED')), 0) AS home_xg,
  coalesce(sum(coalesce(xg, 0)) FILTER (WHERE side = 'AWAY' AND event_type IN ('GOAL_SCORED', 'PENALTY_MISSED')), 0) AS away_xg
  FROM e GROUP BY match_id)
SELECT match_id, CASE WHEN h + a > 0 THEN h * 100.0 / (h + a) ELSE 50.0 END AS home_possession,
  CASE WHEN h + a > 0 THEN a * 100.0 / (h + a) ELSE 50.0 END AS away_possession,
  home_shots, away_shots, home_on_target, away_on_target, home_corners, away_corners, home_fouls, away_fouls,
  home_xg, away_xg FROM a
"""


# ---------------------------------------------------------------- pitch maps
def pitch_cells(events: DataFrame, cells: int = 10) -> DataFrame:
    """Heat map of every located event and shot map of goals and missed penalties,
    on a ``cells`` x ``cells`` grid over pitch coordinates 0-100 (100 falls in the
    last cell)."""
    ev = J.extract(distinct_events(events), "data", {"_x": lambda v: J.number(v, "$.coordinates.x"),
                                                      "_y": lambda v: J.number(v, "$.coordinates.y")})
    ev = ev.filter(F.col("_x").between(0, 100) & F.col("_y").between(0, 100))
    width = 100.0 / cells
    ev = (ev.withColumn("cell_x", F.least(F.floor(F.col("_x") / width), F.lit(cells - 1)).cast("int"))
          .withColumn("cell_y", F.least(F.floor(F.col("_y") / width), F.lit(cells - 1)).cast("int")))
    maps = F.when(F.col("event_type").isin(*SHOT_TYPES), F.array(F.lit("heat"), F.lit("shot"))).otherwise(F.array(F.lit("heat")))
    return (ev.select("match_id", F.explode(maps).alias("map"), "cell_x", "cell_y")
            .groupBy("match_id", "map", "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("events")))


def pitch_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pitch_cells(Tables(spark, tables_dir).match_events)


PITCH_MAPS_SQL = f"""
WITH e AS (SELECT match_id, event_type, {Q.jnum('data', '$.coordinates.x')} AS x, {Q.jnum('data', '$.coordinates.y')} AS y
           FROM {Q.distinct_events()}),
c AS (SELECT match_id, event_type, CAST(least(floor(x / 10), 9) AS INTEGER) AS cell_x,
             CAST(least(floor(y / 10), 9) AS INTEGER) AS cell_y
      FROM e WHERE x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100)
SELECT match_id, 'heat' AS map, cell_x, cell_y, count(*) AS events FROM c GROUP BY ALL
UNION ALL
SELECT match_id, 'shot' AS map, cell_x, cell_y, count(*) AS events FROM c
WHERE event_type IN ('GOAL_SCORED', 'PENALTY_MISSED') GROUP BY ALL
"""


# ---------------------------------------------------------------- cumulative xG
def running_xg(events: DataFrame) -> DataFrame:
    """Running expected-goals total per match and side at each goal and missed
    penalty, in match order (a disallowed goal keeps its xG)."""
    ev = J.extract(first_copy(events, types=SHOT_TYPES), "data", {
        "side": J.side, "xg": lambda v: F.coalesce(J.number(v, "$.expected_goals"), F.lit(0.0))})
    shots = ev.filter(F.col("side").isNotNull())
    out = prefix_scan(shots, ["match_id", "side"], match_order(), match_chunk(),
                      Scan(sums={"_cum": F.col("xg").cast(XG_DECIMAL)}))
    return out.select("event_id", "match_id", "side", "xg", F.col("_cum").cast("double").alias("cumulative_xg"))


def cumulative_xg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_xg(Tables(spark, tables_dir).match_events)


CUMULATIVE_XG_SQL = f"""
SELECT event_id, match_id, side, xg,
  sum(xg) OVER (PARTITION BY match_id, side ORDER BY {Q.MATCH_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_xg
FROM (SELECT *, {Q.side()} AS side, coalesce({Q.jnum('data', '$.expected_goals')}, 0.0) AS xg FROM {Q.first_copy()})
WHERE event_type IN ('GOAL_SCORED', 'PENALTY_MISSED') AND side IS NOT NULL
"""


# ---------------------------------------------------------------- summary versions
def summary_versions(events: DataFrame) -> DataFrame:
    """Stored versions of a match summary: one per match and UTC hour with
    arrivals, holding the distinct events received up to the end of that hour
    and the latest arrival so far."""
    first_seen = (events.groupBy("match_id", "event_id").agg(F.min("received_at").alias("_at"))
                  .withColumn("_hour", F.date_trunc("hour", "_at")))
    hourly = (events.withColumn("_hour", F.date_trunc("hour", "received_at"))
              .groupBy("match_id", "_hour").agg(F.max("received_at").alias("_last")))
    new = first_seen.groupBy("match_id", "_hour").agg(F.count(F.lit(1)).alias("_new"))
    per_hour = hourly.join(new, ["match_id", "_hour"], "left").fillna(0, ["_new"])
    w = Window.partitionBy("match_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, 0)
    return per_hour.select("match_id", F.sum("_new").over(w).alias("total_events"),
                           F.max("_last").over(w).alias("last_updated"))


def newest_versions(versions: DataFrame, key: str = "match_id", version: str = "last_updated",
                    tie: str = "total_events") -> DataFrame:
    """Keep the newest version per key (greatest ``version``, ties by ``tie``),
    as a replacing store does at merge time."""
    cols = [c for c in versions.columns if c != key]
    return (versions.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(F.col(version), F.col(tie))).alias("_v"))
            .select(key, *[F.col(f"_v.{c}").alias(c) for c in cols]))


def merge_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Keep the summary table current: rows of a new batch replace the stored
    row of the same match when they are newer (later ``last_updated``)."""
    return newest_versions(stored.unionByName(new))


def latest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return newest_versions(summary_versions(Tables(spark, tables_dir).match_events))


LATEST_SUMMARY_SQL = """
SELECT match_id, count(DISTINCT event_id) AS total_events, max(received_at) AS last_updated
FROM match_events GROUP BY match_id
"""


# ---------------------------------------------------------------- one-minute windows
def minute_windows(events: DataFrame, seconds: int = 60) -> DataFrame:
    """Tumbling event-time statistics per match: counts by side, goals, cards,
    expected goals and the home share of sided events."""
    ev, v = J.with_parsed(distinct_events(events), "data")
    ev = (ev.withColumn("side", J.side(v)).withColumn("_xg", J.number(v, "$.expected_goals"))
          .withColumn("window_start", window_start(F.col("occurred_at"), seconds)).drop("_payload"))
    return _window_stats(ev)


def _window_stats(ev: DataFrame) -> DataFrame:
    et, sd = F.col("event_type"), F.col("side")
    agg = ev.groupBy("match_id", "window_start").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(sd == "HOME").alias("home_events"), F.count_if(sd == "AWAY").alias("away_events"),
        F.count_if(et == "GOAL_SCORED").alias("goals"),
        F.count_if(et.isin("YELLOW_CARD", "RED_CARD")).alias("cards"),
        _xg_sum(et.isin(*SHOT_TYPES), F.col("_xg")).alias("xg"))
    return agg.withColumn("home_share", share(F.col("home_events"), F.col("away_events")))


def minute_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minute_windows(Tables(spark, tables_dir).match_events)


MINUTE_STATS_SQL = f"""
SELECT match_id, time_bucket(INTERVAL 1 MINUTE, occurred_at) AS window_start, count(*) AS events,
  count(*) FILTER (WHERE side = 'HOME') AS home_events, count(*) FILTER (WHERE side = 'AWAY') AS away_events,
  count(*) FILTER (WHERE event_type = 'GOAL_SCORED') AS goals,
  count(*) FILTER (WHERE event_type IN ('YELLOW_CARD', 'RED_CARD')) AS cards,
  coalesce(sum(coalesce(xg, 0)) FILTER (WHERE event_type IN ('GOAL_SCORED', 'PENALTY_MISSED')), 0) AS xg,
  CASE WHEN count(*) FILTER (WHERE side IN ('HOME', 'AWAY')) > 0
       THEN count(*) FILTER (WHERE side = 'HOME') / count(*) FILTER (WHERE side IN ('HOME', 'AWAY')) END AS home_share
FROM (SELECT *, {Q.side()} AS side, {Q.jnum('data', '$.expected_goals')} AS xg FROM {Q.distinct_events()})
GROUP BY ALL
"""


# ---------------------------------------------------------------- five-minute trends
def trend_windows(events: DataFrame, seconds: int = 300) -> DataFrame:
    """Momentum per match and tumbling window: home minus away events, home share
    and its change since the previous window with a share."""
    ev, v = J.with_parsed(distinct_events(events), "data")
    ev = (ev.withColumn("side", J.side(v)).withColumn("window_start", window_start(F.col("occurred_at"), seconds))
          .drop("_payload"))
    sd = F.col("side")
    agg = (ev.groupBy("match_id", "window_start")
           .agg(F.count_if(sd == "HOME").alias("home_events"), F.count_if(sd == "AWAY").alias("away_events"))
           .withColumn("momentum", F.col("home_events") - F.col("away_events"))
           .withColumn("home_share", share(F.col("home_events"), F.col("away_events"))))
    return agg.withColumn("shift", shift_since_previous(agg, ["match_id"], "window_start", "home_share"))


def trend_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend_windows(Tables(spark, tables_dir).match_events)


TREND_STATS_SQL = f"""
WITH a AS (SELECT match_id, time_bucket(INTERVAL 5 MINUTE, occurred_at) AS window_start,
    count(*) FILTER (WHERE side = 'HOME') AS home_events, count(*) FILTER (WHERE side = 'AWAY') AS away_events
  FROM (SELECT *, {Q.side()} AS side FROM {Q.distinct_events()}) GROUP BY ALL),
b AS (SELECT *, home_events - away_events AS momentum,
    CASE WHEN home_events + away_events > 0 THEN home_events / (home_events + away_events) END AS home_share FROM a)
SELECT *, home_share - last_value(home_share IGNORE NULLS) OVER (PARTITION BY match_id ORDER BY window_start
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS shift FROM b
"""


# ---------------------------------------------------------------- combined analytics output
def analytics_records(events: DataFrame) -> DataFrame:
    """Minute statistics, five-minute trends and cumulative xG updates in one
    output, told apart by ``kind`` and carrying their metrics as JSON."""
    minute = minute_windows(events)
    trend = trend_windows(events)
    xg = running_xg(events)
    common = ["kind", "match_id", "window_start", "event_id", "side", "metrics"]
    m = minute.select(F.lit("minute_stats").alias("kind"), "match_id", "window_start",
                      F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("string").alias("side"),
                      F.to_json(F.struct("events", "home_events", "away_events", "goals", "cards", "xg",
                                         "home_share")).alias("metrics"))
    t = trend.select(F.lit("trend_stats").alias("kind"), "match_id", "window_start",
                     F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("string").alias("side"),
                     F.to_json(F.struct("home_events", "away_events", "momentum", "home_share", "shift")).alias("metrics"))
    x = xg.select(F.lit("cumulative_xg").alias("kind"), "match_id",
                  F.lit(None).cast("timestamp").alias("window_start"), "event_id", "side",
                  F.to_json(F.struct("xg", "cumulative_xg")).alias("metrics"))
    return m.select(*common).unionByName(t.select(*common)).unionByName(x.select(*common))


def analytics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics_records(Tables(spark, tables_dir).match_events)


# ---------------------------------------------------------------- possession chains
def chains(events: DataFrame) -> DataFrame:
    """Runs of consecutive same-side events per match (a change of side ends a
    run), in match order over first copies: a steadier possession proxy than
    the share of sided events. One row per chain with its side, length, first
    event and time span."""
    ev, v = J.with_parsed(first_copy(events), "data")
    sided = ev.withColumn("side", J.side(v)).drop("_payload").filter(F.col("side").isNotNull())
    prev = prefix_scan(sided, ["match_id"], match_order(), match_chunk(), Scan(previous={"_prev_side": F.col("side")}))
    starts = prev.withColumn("_start", (F.col("_prev_side").isNull() | (F.col("_prev_side") != F.col("side"))).cast("long"))
    numbered = prefix_scan(starts, ["match_id"], match_order(), match_chunk(), Scan(sums={"chain_no": F.col("_start")}))
    return (numbered.groupBy("match_id", "chain_no")
            .agg(F.first("side").alias("side"), F.count(F.lit(1)).alias("events"),
                 F.max_by("event_id", F.col("_start")).alias("first_event_id"),
                 F.min("occurred_at").alias("started_at"), F.max("occurred_at").alias("ended_at"))
            .withColumn("duration_s", (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6))
            .select("match_id", "chain_no", "side", "events", "first_event_id", "started_at", "ended_at", "duration_s"))


def possession_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chains(Tables(spark, tables_dir).match_events)


POSSESSION_CHAINS_SQL = f"""
WITH e AS (SELECT event_id, match_id, occurred_at, sequence_number, {Q.side()} AS side FROM {Q.first_copy()}),
s AS (SELECT *, lag(side) OVER (PARTITION BY match_id ORDER BY {Q.MATCH_ORDER}) AS prev FROM e WHERE side IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> side THEN 1 ELSE 0 END)
        OVER (PARTITION BY match_id ORDER BY {Q.MATCH_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain_no,
        row_number() OVER (PARTITION BY match_id ORDER BY {Q.MATCH_ORDER}) AS rn FROM s)
SELECT match_id, chain_no, any_value(side) AS side, count(*) AS events, arg_min(event_id, rn) AS first_event_id,
  min(occurred_at) AS started_at, max(occurred_at) AS ended_at,
  (epoch_us(max(occurred_at)) - epoch_us(min(occurred_at))) / 1e6 AS duration_s
FROM n GROUP BY match_id, chain_no
"""
