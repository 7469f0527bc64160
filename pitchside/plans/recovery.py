"""Jobs for the time after something went wrong: outages, unusable data and slow stages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions import sqlref as Q
from pitchside.operators.outbox import decode_lines
from pitchside.operators.recovery import backlog
from pitchside.operators.validate import split_dead_letters
from pitchside.plans.delivery import dead_lettered, outcomes
from pitchside.plans.notifications import rendered, split_rendered
from pitchside.sources.published import add_new, expire
from pitchside.sources.tables import Tables

KEEP_DAYS = 30


def outage_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gateway, what its log still holds unacknowledged after an outage and how large the
    backlog grew. ``operators.recovery.republish`` sends the missing events."""
    t = Tables(spark, tables_dir)
    return backlog(t.outbox_lines, t.match_events)


OUTAGE_RECOVERY_SQL = f"""
WITH e AS (SELECT gateway_id, line_no, {Q.jstr('line', '$.status')} AS status, {Q.jstr('line', '$.event_id')} AS event_id FROM outbox_lines),
l AS (SELECT gateway_id, event_id, min(line_no) FILTER (WHERE status = 'PENDING') AS opened,
        min(line_no) FILTER (WHERE status = 'ACKNOWLEDGED') AS closed,
        event_id IN (SELECT event_id FROM match_events WHERE published_at IS NOT NULL) AS known
      FROM e WHERE event_id IS NOT NULL GROUP BY ALL HAVING opened IS NOT NULL),
s AS (SELECT gateway_id, opened AS line_no, 1 AS step FROM l WHERE closed IS NULL OR closed > opened
      UNION ALL SELECT gateway_id, closed, -1 FROM l WHERE closed > opened),
r AS (SELECT gateway_id, sum(step) OVER (PARTITION BY gateway_id ORDER BY line_no) AS open FROM s),
p AS (SELECT gateway_id, max(open) AS peak FROM r GROUP BY 1),
c AS (SELECT gateway_id, count(*) AS logged, count(*) FILTER (WHERE closed IS NULL) AS pending,
        count(*) FILTER (WHERE closed IS NULL AND known) AS on_topic, count(*) FILTER (WHERE closed IS NULL AND NOT known) AS to_republish
      FROM l GROUP BY 1)
SELECT g.gateway_id, coalesce(logged, 0) AS logged, coalesce(pending, 0) AS pending, coalesce(on_topic, 0) AS on_topic,
  coalesce(to_republish, 0) AS to_republish, coalesce(peak, 0) AS peak_backlog
FROM (SELECT DISTINCT gateway_id FROM outbox_lines) g LEFT JOIN c USING (gateway_id) LEFT JOIN p USING (gateway_id)
"""


# ---------------------------------------------------------------- dead letters
def dead_letters(events: DataFrame, matches: DataFrame, lines: DataFrame, attempts: DataFrame) -> DataFrame:
    """Everything that could not be used: (origin, reason, content, at), content as JSON. Events
    are dated by their arrival and deliveries by their first attempt; others have no date."""
    def letter(df: DataFrame, origin: str, reason, at=None) -> DataFrame:
        content = F.to_json(F.struct(*[c for c in df.columns if c != "reason"]))
        return df.select(F.lit(origin).alias("origin"), reason.alias("reason"), content.alias("content"),
                         (F.lit(None) if at is None else F.col(at)).cast("timestamp").alias("at"))

    _, unusable = split_dead_letters(events)
    corrupt = lines.join(decode_lines(lines).filter("corrupt").select("gateway_id", "line_no"), ["gateway_id", "line_no"], "left_semi")
    _, incomplete = split_rendered(rendered(events, matches))
    return (letter(unusable, "event", F.col("reason"), "received_at")
            .union(letter(corrupt, "log_line", F.when(F.col("line").rlike(r"^\s*$"), "empty").otherwise("undecodable")))
            .union(letter(dead_lettered(outcomes(attempts)), "push", F.coalesce("last_error", F.lit("unknown")), "first_attempt_at"))
            .union(letter(incomplete, "message", F.lit("missing_field"))))


def dead_letter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of dead letters by origin and reason."""
    t = Tables(spark, tables_dir)
    letters = dead_letters(t.match_events, t.matches, t.outbox_lines, t.delivery_attempts)
    return letters.groupBy("origin", "reason").agg(F.count("*").alias("letters"))


def store_dead_letters(spark: SparkSession, name: str, path: str, letters: DataFrame, now: dt.datetime) -> int:
    """Add letters to the dead-letter table ``name``, each once, and hide those older than 30
    days. Equal letters of one batch are numbered, so copies stay and a rerun adds nothing.
    Letters without a date count from the day they are stored. Returns the number added."""
    same = letters.groupBy("origin", "reason", "content", "at").agg(F.count("*").alias("n"))
    rows = same.select("origin", "reason", "content", "at", F.explode(F.sequence(F.lit(1), "n")).alias("copy"))
    rows = rows.withColumn("letter_id", F.sha2(F.concat_ws("|", "origin", "copy", "content"), 256))
    undated = rows.filter("at IS NULL").withColumn("day", F.lit(now.date()))
    added = add_new(spark, path, rows.filter("at IS NOT NULL").withColumn("day", F.to_date("at")), ["letter_id"], "day")
    # A letter without a date may be stored under any earlier day.
    undated = undated.join(spark.read.parquet(path).select("letter_id"), "letter_id", "left_anti")
    added += add_new(spark, path, undated, ["letter_id"], "day")
    expire(spark, name, path, KEEP_DAYS, now, "day")
    return added


# ---------------------------------------------------------------- latency trace
# How long after the moment on the pitch an event may reach each stage, in milliseconds.
BUDGET_MS = {"received": 300, "published": 450, "enriched": 800, "notified": 1100, "pushed": 2600}


def trace(events: DataFrame, log: DataFrame, attempts: DataFrame) -> DataFrame:
    """When each event reached each stage from pitch to phone, against the stage's budget."""
    def reached(stage: str):
        return F.min(F.when((F.col("stage") == stage) & (F.col("status") == "SUCCESS"), F.col("created_at")))

    fields = ("match_id", "event_type", "occurred_at", "received_at", "published_at", F.col("source.stadium_gateway_id").alias("gateway_id"))
    event = events.groupBy("event_id").agg(F.min_by(F.struct(*fields), F.struct("received_at", "published_at")).alias("e")).select("event_id", "e.*")
    steps = log.groupBy("event_id").agg(reached("ENRICHED").alias("enriched"), reached("NOTIFIED").alias("notified"))
    pushes = attempts.filter("ok").groupBy("event_id").agg(F.min("attempted_at").alias("pushed"))
    joined = event.join(steps, "event_id", "left").join(pushes, "event_id", "left")
    at = {"received": "received_at", "published": "published_at"}
    stages = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(at.get(s, s)).alias("at"), F.lit(ms).alias("budget_ms")) for s, ms in BUDGET_MS.items()])
    ms = (F.unix_micros("s.at") - F.unix_micros("occurred_at")) / 1000.0
    return (joined.select("*", F.explode(stages).alias("s")).filter("s.at IS NOT NULL")
            .select("event_id", "s.stage", "match_id", "event_type", "gateway_id", "occurred_at", ms.alias("latency_ms"), "s.budget_ms",
                    (ms > F.col("s.budget_ms")).alias("over_budget")))


def latency_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latency table for incident response, of events of any age."""
    t = Tables(spark, tables_dir)
    return trace(t.match_events, t.processing_log, t.delivery_attempts)


def store_trace(spark: SparkSession, name: str, path: str, rows: DataFrame, now: dt.datetime) -> int:
    """Add trace rows to the latency table ``name`` by day, each event and stage once, and hide
    rows older than 30 days. Returns the number added."""
    added = add_new(spark, path, rows.withColumn("day", F.to_date("occurred_at")), ["event_id", "stage"], "day")
    expire(spark, name, path, KEEP_DAYS, now, "day")
    return added


LATENCY_TRACE_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) * FROM match_events ORDER BY received_at),
r AS (SELECT event_id, 'received' AS stage, received_at AS reached FROM e UNION ALL SELECT event_id, 'published', published_at FROM e
  UNION ALL SELECT event_id, lower(stage), min(created_at) FROM processing_log WHERE status = 'SUCCESS' AND stage IN ('ENRICHED', 'NOTIFIED') GROUP BY ALL
  UNION ALL SELECT event_id, 'pushed', min(attempted_at) FROM delivery_attempts WHERE ok GROUP BY event_id),
b(stage, budget_ms) AS (VALUES {", ".join(f"('{s}', {ms})" for s, ms in BUDGET_MS.items())})
SELECT event_id, stage, match_id, event_type, source.stadium_gateway_id AS gateway_id, occurred_at, {Q.ms('reached', 'occurred_at')} AS latency_ms,
  budget_ms, {Q.ms('reached', 'occurred_at')} > budget_ms AS over_budget
FROM e JOIN r USING (event_id) JOIN b USING (stage) WHERE reached IS NOT NULL
"""
