"""Notification jobs: priorities, audiences, routing with the per-user cap,
message rendering, device batches and push dispatch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions import json as J
from pitchside.functions import rules as R
from pitchside.functions import sqlref as Q
from pitchside.operators.events import first_copy, running_match_state
from pitchside.operators.notify import (TEMPLATES, audience_counts, batch_summary, device_requests, needed_variables,
                                        notifiable, render, route, user_phones)
from pitchside.sources.tables import Tables

_NOTIFIABLE_SQL = ", ".join(f"'{t}'" for t in R.NOTIFIABLE_TYPES)


def notification_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Push priority and provider delivery hints of every event that has one."""
    ev = Tables(spark, tables_dir).match_events.filter(F.col("event_type").isin(*R.PUSH_PRIORITY))
    ev = ev.dropDuplicates(["event_id"])
    p = R.push_priority(F.col("event_type"))
    return ev.select("event_id", "match_id", "event_type", p.alias("priority"),
                     F.when(p.isin("critical", "high"), "high").otherwise("normal").alias("fcm_priority"),
                     F.when(p == "critical", "goal.caf").otherwise("default").alias("apns_sound"))


NOTIFICATION_PRIORITY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, match_id, event_type,
  CASE WHEN event_type IN ('GOAL_SCORED', 'RED_CARD', 'GOAL_DISALLOWED') THEN 'critical'
       WHEN event_type IN ('PENALTY_AWARDED', 'VAR_DECISION') THEN 'high'
       WHEN event_type IN ('FULL_TIME', 'HALF_TIME') THEN 'normal'
       WHEN event_type = 'SUBSTITUTION' THEN 'low' END AS priority FROM match_events)
SELECT event_id, match_id, event_type, priority,
  CASE WHEN priority IN ('critical', 'high') THEN 'high' ELSE 'normal' END AS fcm_priority,
  CASE WHEN priority = 'critical' THEN 'goal.caf' ELSE 'default' END AS apns_sound
FROM e WHERE priority IS NOT NULL
"""


def audience_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users reached by each notifiable event: the fan-out each goal causes."""
    t = Tables(spark, tables_dir)
    return audience_counts(t.match_events, t.matches, t.user_preferences)


def _follows_sql(events: str) -> str:
    """(event, user) pairs where the user follows the event and the level admits it."""
    return f"""
    (SELECT DISTINCT e.event_id, e.match_id, e.event_type, e.sequence_number, e.occurred_at, u.user_id, u.language
     FROM {events} e JOIN matches m ON m.match_id = e.match_id
     JOIN user_preferences u ON (
        list_contains(coalesce(u.followed_teams, []), m.home_team_id)
        OR list_contains(coalesce(u.followed_teams, []), m.away_team_id)
        OR list_contains(coalesce(u.followed_competitions, []), m.competition_id)
        OR list_contains(coalesce(u.followed_players, []), e.p1)
        OR list_contains(coalesce(u.followed_players, []), e.p2)
        OR list_contains(coalesce(u.followed_players, []), e.p3))
     WHERE CASE coalesce(u.notification_level, 'ALL')
             WHEN 'NONE' THEN false
             WHEN 'GOALS_ONLY' THEN e.event_type IN ('GOAL_SCORED', 'GOAL_DISALLOWED')
             WHEN 'CRITICAL_ONLY' THEN e.event_type IN ('GOAL_SCORED', 'RED_CARD', 'GOAL_DISALLOWED')
             ELSE true END)"""


def _events_sql(source: str) -> str:
    return f"""(SELECT *, {Q.jstr('data', '$.scorer.player_id')} AS p1, {Q.jstr('data', '$.player.player_id')} AS p2,
       {Q.jstr('data', '$.fouled_player.player_id')} AS p3 FROM {source} WHERE event_type IN ({_NOTIFIABLE_SQL}))"""


def _audience_sql() -> str:
    return f"""
SELECT event_id, match_id, event_type, count(DISTINCT user_id) AS users
FROM {_follows_sql(_events_sql(Q.distinct_events()))} GROUP BY ALL
"""


AUDIENCE_SIZE_SQL = _audience_sql()


def notification_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications ready to render: (user, event) pairs under the per-user,
    per-match cap, with priority and message language."""
    t = Tables(spark, tables_dir)
    return route(first_copy(notifiable(t.match_events)), t.matches, t.user_preferences)


def _notification_sql() -> str:
    return f"""
WITH f AS {_follows_sql(_events_sql(Q.first_copy()))},
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, match_id ORDER BY {Q.MATCH_ORDER}) AS rk FROM f)
SELECT user_id, event_id, match_id, event_type,
  CASE WHEN event_type IN ('GOAL_SCORED', 'RED_CARD', 'GOAL_DISALLOWED') THEN 'critical'
       WHEN event_type IN ('PENALTY_AWARDED', 'VAR_DECISION') THEN 'high' ELSE 'normal' END AS priority,
  CASE WHEN language IS NULL THEN 'fr' WHEN lower(trim(language)) IN ('fr', 'en', 'ar') THEN lower(trim(language))
       ELSE 'en' END AS language
FROM r WHERE rk <= 10
"""


NOTIFICATION_JOB_SQL = _notification_sql()


def template_variables(events: DataFrame, matches: DataFrame) -> tuple[DataFrame, dict]:
    """Events with the columns templates read: team names of the match and of the
    event's side, scorer and player names, minute and the running score."""
    state = running_match_state(first_copy(events))
    v = J.parse("data")
    m = matches.select("match_id", F.col("home_team_name").alias("_home"), F.col("away_team_name").alias("_away"))
    ev = (notifiable(state).join(m, "match_id", "left")
          .withColumn("_scorer", J.string(v, "$.scorer.name"))
          .withColumn("_player", J.string(v, "$.player.name"))
          .withColumn("_minute", J.integer(v, "$.match_minute"))
          .withColumn("_team", F.when(F.col("side") == "HOME", F.col("_home"))
                      .when(F.col("side") == "AWAY", F.col("_away"))))
    variables = {"team_name": F.col("_team"), "scorer_name": F.col("_scorer"), "minute": F.col("_minute"),
                 "home_team": F.col("_home"), "away_team": F.col("_away"), "home_score": F.col("home_score"),
                 "away_score": F.col("away_score"), "player_name": F.col("_player")}
    return ev, variables


def rendered(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Title and body of each notifiable event in fr, en, ar and de."""
    ev, variables = template_variables(events, matches)
    out = render(ev.dropDuplicates(["event_id"]), variables)
    return out.select("event_id", "language", "template_language", "templated", "complete", "title", "body")


def render_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rendered(t.match_events, t.matches)


def split_rendered(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(complete messages, incomplete ones for the dead-letter table)."""
    return messages.filter(F.col("complete")), messages.filter(~F.col("complete"))


def device_batches(spark: SparkSession, tables_dir: str, team_id: str = "tm00000000") -> DataFrame:
    """Provider requests for a club's followers: up to 500 FCM tokens per request,
    one APNs token per request."""
    t = Tables(spark, tables_dir)
    fans = (t.user_preferences.filter(F.array_contains(F.col("followed_teams"), F.lit(team_id)))
            .select("user_id"))
    return batch_summary(device_requests(fans, t.devices))


DEVICE_BATCHES_SQL = """
WITH t AS (SELECT DISTINCT lower(trim(d.platform)) AS platform, d.token FROM devices d
           WHERE d.is_valid AND lower(trim(d.platform)) IN ('fcm', 'apns')
             AND d.user_id IN (SELECT user_id FROM user_preferences WHERE list_contains(followed_teams, 'tm00000000'))),
r AS (SELECT *, row_number() OVER (PARTITION BY platform ORDER BY token) AS rk FROM t)
SELECT platform, CAST(CASE WHEN platform = 'fcm' THEN (rk - 1) // 500 ELSE rk - 1 END AS INTEGER) AS batch_no,
  CAST(count(*) AS INTEGER) AS token_count, min(token) AS first_token, max(token) AS last_token
FROM r GROUP BY ALL
"""


def provider_requests(targets: DataFrame, summed: bool = False) -> DataFrame:
    """Messages to single tokens, counted per event and platform: recipients, tokens,
    complete messages, and the requests they fill, each holding one language's text.
    With ``summed``, the targets are those of ``phone_targets``."""
    if summed:
        counts = (F.sum("recipients"), F.sum("own") + F.count_distinct("token"),
                  F.sum(F.when(F.col("complete"), F.col("own") + F.col("token").isNotNull().cast("long")).otherwise(0)))
    else:
        counts = F.count_distinct("user_id"), F.count_distinct("token"), F.count_if(F.col("complete"))
    per_text = targets.groupBy("event_id", "platform", "language").agg(
        *[c.alias(name) for c, name in zip(counts, ("recipients", "tokens", "rendered"))])
    requests = (F.when(F.col("platform") == "fcm", F.ceil(F.col("tokens") / F.lit(R.FCM_BATCH_SIZE)))
                .otherwise(F.col("tokens")))
    return per_text.withColumn("requests", requests).groupBy("event_id", "platform").agg(
        *[F.sum(c).alias(c) for c in ("recipients", "tokens", "rendered", "requests")])


def phone_targets(messages: DataFrame) -> DataFrame:
    """Messages to users with ``user_phones``, as rows that add up before any shuffle. The first
    row per message and platform counts the recipient and their ``own`` tokens; ``token`` holds
    the tokens that other users have as well, one per row."""
    per_platform = messages.select("event_id", "language", "complete", F.inline("phones"))
    first = F.coalesce(F.col("_place"), F.lit(0)) == 0
    return (per_platform.select("event_id", "language", "complete", "platform", "own", F.posexplode_outer("shared").alias("_place", "token"))
            .select("event_id", "platform", "language", "complete", "token", first.cast("long").alias("recipients"),
                    F.when(first, F.col("own")).otherwise(0).alias("own")))


def push_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Push service run: routed notifications rendered in each user's language,
    resolved to valid tokens, packed into provider requests, with the sent and
    failed attempt counts recorded for each event and platform.

    One row per (event_id, platform): recipients, tokens, requests, rendered
    (messages with complete text), sent and failed attempts, retried pairs.
    A request carries one text, so each language fills its own requests; a token
    registered by users of two languages gets both texts and counts twice.

    Texts travel with the events and phones with the users, so messages are counted
    where routing makes them; neither they nor tokens are shuffled per message.
    """
    t = Tables(spark, tables_dir)
    ev, variables = template_variables(t.match_events, t.matches)
    texts = (render(ev.dropDuplicates(["event_id"]), variables).filter("complete")
             .groupBy("event_id").agg(F.collect_set("language").alias("_texts")))
    events = first_copy(notifiable(t.match_events)).join(texts, "event_id", "left")
    reachable = t.user_preferences.join(user_phones(t.devices), "user_id")
    routed = route(events, t.matches, reachable, of_event=("_texts",), of_user=("phones",))
    complete = F.coalesce(F.array_contains("_texts", F.col("language")), F.lit(False))
    per_event = provider_requests(phone_targets(routed.withColumn("complete", complete)), summed=True)
    plat = F.lower(F.trim(F.col("platform")))
    attempts = (t.delivery_attempts.dropDuplicates().withColumn("platform", plat)
                .groupBy("event_id", "platform")
                .agg(F.count_if(F.col("ok")).alias("sent"), F.count_if(~F.col("ok")).alias("failed"),
                     F.count_distinct(F.when(F.col("attempt") > 1, F.struct("token"))).alias("retried")))
    return (per_event.join(attempts, ["event_id", "platform"], "left")
            .fillna(0, ["sent", "failed", "retried"])
            .select("event_id", "platform", "recipients", "tokens", "requests", "rendered", "sent", "failed",
                    "retried"))



def template_gaps(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Rendered messages that went to the dead-letter table for a missing template
    variable, per event type and requested language, with the variables that
    were missing."""
    ev, variables = template_variables(events, matches)
    out = render(ev.dropDuplicates(["event_id"]), variables).filter(~F.col("complete"))
    missing = F.lit(None).cast("array<string>")
    for etype in TEMPLATES:
        names = sorted(needed_variables(etype))
        arr = F.filter(F.array(*[F.when(variables[n].isNull(), F.lit(n)) for n in names]), lambda x: x.isNotNull())
        missing = F.when(F.col("event_type") == etype, arr).otherwise(missing)
    return (out.withColumn("_missing", missing)
            .groupBy("event_type", "language")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("_missing")))), ",").alias("missing")))


def notification_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return template_gaps(t.match_events, t.matches)
