"""Live-score socket jobs: who follows which match, how many clients each
published event reaches, and what a reconnecting client missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.feed import client_events
from pitchside.operators.sockets import intervals, missed_on_reconnect, recipients_per_event
from pitchside.sources.tables import Tables


def subscription_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals(Tables(spark, tables_dir).socket_log)


def _intervals_sql() -> str:
    return """
WITH l AS (SELECT DISTINCT * FROM socket_log),
r AS (SELECT *, CASE action WHEN 'connect' THEN 0 WHEN 'subscribe' THEN 1 WHEN 'unsubscribe' THEN 2 WHEN 'disconnect' THEN 3 END AS rk
      FROM l),
o AS (SELECT client_id, match_id, "at", rk, 1 AS op FROM r WHERE rk <= 1 AND match_id IS NOT NULL),
t AS (SELECT DISTINCT client_id, match_id FROM o),
c AS (SELECT client_id, match_id, "at", rk, 0 AS op FROM r WHERE rk = 2 AND match_id IS NOT NULL
      UNION ALL SELECT d.client_id, t.match_id, d.at, d.rk, 0 FROM (SELECT DISTINCT client_id, "at", rk FROM r WHERE rk = 3) d
      JOIN t USING (client_id)),
s AS (SELECT *, lag(op) OVER (PARTITION BY client_id, match_id ORDER BY "at", rk, op DESC) AS prev FROM (SELECT * FROM o UNION ALL SELECT * FROM c)),
m AS (SELECT *, sum(op) OVER (PARTITION BY client_id, match_id ORDER BY "at", rk, op DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
      FROM s WHERE (op = 1 AND coalesce(prev, 0) = 0) OR (op = 0 AND prev = 1))
SELECT a.client_id, a.match_id, a.at AS start_at, b.at AS end_at
FROM (SELECT * FROM m WHERE op = 1) a LEFT JOIN (SELECT * FROM m WHERE op = 0) b USING (client_id, match_id, n)
"""


SUBSCRIPTION_INTERVALS_SQL = _intervals_sql()


def fanout_counts(events: DataFrame, log: DataFrame) -> DataFrame:
    ev = events.filter(F.col("published_at").isNotNull()).dropDuplicates(["event_id"])
    out = recipients_per_event(ev, intervals(log))
    return out.filter(F.col("recipients") > 0).select("event_id", "match_id", "published_at", "recipients")


def subscription_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fanout_counts(t.match_events, t.socket_log)


SUBSCRIPTION_FANOUT_SQL = f"""
WITH i AS ({SUBSCRIPTION_INTERVALS_SQL}),
e AS (SELECT DISTINCT ON (event_id) event_id, match_id, published_at FROM match_events WHERE published_at IS NOT NULL)
SELECT e.event_id, e.match_id, e.published_at, count(DISTINCT i.client_id) AS recipients
FROM e JOIN i ON i.match_id = e.match_id AND i.start_at <= e.published_at AND (i.end_at IS NULL OR e.published_at < i.end_at)
GROUP BY ALL
"""


def replay_missed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return missed_on_reconnect(t.socket_log, t.match_events)


REPLAY_MISSED_SQL = """
WITH r AS (SELECT DISTINCT client_id, match_id, "at", last_sequence FROM (SELECT DISTINCT * FROM socket_log)
           WHERE action = 'connect' AND last_sequence IS NOT NULL AND match_id IS NOT NULL),
e AS (SELECT DISTINCT ON (event_id) event_id, match_id, sequence_number, published_at FROM match_events
      WHERE sequence_number IS NOT NULL AND published_at IS NOT NULL)
SELECT r.client_id, r.match_id, r.at, r.last_sequence, count(e.event_id) AS missed,
  min(e.sequence_number) AS first_seq, max(e.sequence_number) AS last_seq
FROM r LEFT JOIN e ON e.match_id = r.match_id AND e.sequence_number > r.last_sequence AND e.published_at <= r.at
GROUP BY ALL
"""


def socket_gateway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Socket job summary per match: subscription intervals and clients, events
    broadcast with their total deliveries, reconnects and events replayed."""
    t = Tables(spark, tables_dir)
    spans = intervals(t.socket_log)
    fan = fanout_counts(t.match_events, t.socket_log)
    replays = missed_on_reconnect(t.socket_log, t.match_events)
    a = spans.groupBy("match_id").agg(F.count(F.lit(1)).alias("intervals"),
                                      F.count_distinct("client_id").alias("clients"))
    b = fan.groupBy("match_id").agg(F.count(F.lit(1)).alias("events_broadcast"),
                                    F.sum("recipients").alias("deliveries"))
    c = replays.groupBy("match_id").agg(F.count(F.lit(1)).alias("reconnects"), F.sum("missed").alias("replayed"))
    return (a.join(b, "match_id", "full").join(c, "match_id", "full")
            .fillna(0, ["intervals", "clients", "events_broadcast", "deliveries", "reconnects", "replayed"]))


def client_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client and match, how many events it got live and after reconnecting, each event once.
    ``operators.feed.messages`` gives the messages themselves."""
    t = Tables(spark, tables_dir)
    return client_events(t.socket_log, t.match_events).groupBy("client_id", "match_id").agg(
        F.sum(F.when(F.col("replayed"), F.col("events")).otherwise(0)).alias("replayed"),
        F.sum(F.when(F.col("replayed"), 0).otherwise(F.col("events"))).alias("live"),
        F.min("first_sequence").alias("first_sequence"), F.max("last_sequence").alias("last_sequence"))


CLIENT_FEED_SQL = f"""
WITH i AS ({SUBSCRIPTION_INTERVALS_SQL}),
e AS (SELECT DISTINCT ON (event_id) event_id, match_id, sequence_number, published_at FROM match_events WHERE published_at IS NOT NULL),
r AS (SELECT DISTINCT client_id, match_id, "at", last_sequence FROM socket_log
      WHERE action = 'connect' AND last_sequence IS NOT NULL AND match_id IS NOT NULL),
s AS (SELECT i.client_id, e.*, 0 AS replayed FROM e JOIN i ON i.match_id = e.match_id AND i.start_at <= e.published_at
        AND (i.end_at IS NULL OR e.published_at < i.end_at)
      UNION ALL SELECT r.client_id, e.*, 1 FROM e JOIN r ON r.match_id = e.match_id AND e.sequence_number > r.last_sequence
        AND e.published_at <= r.at),
once AS (SELECT client_id, match_id, event_id, sequence_number, max(replayed) AS replayed FROM s GROUP BY ALL)
SELECT client_id, match_id, count(*) FILTER (WHERE replayed = 1) AS replayed, count(*) FILTER (WHERE replayed = 0) AS live,
  min(sequence_number) AS first_sequence, max(sequence_number) AS last_sequence FROM once GROUP BY ALL
"""
