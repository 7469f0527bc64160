"""Push delivery reports: final outcome per delivery, sent/failed statistics with
alert flags, invalid-token cleanup and pitch-to-phone latency."""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.quantiles import exact_percentiles
from pitchside.sources.published import replace
from pitchside.sources.tables import Tables

MAX_ATTEMPTS = 3
FAILURE_RATE_ALERT = 0.05
DELIVERY_RATE_ALERT = 0.99
INVALID_TOKEN_ERRORS = ("INVALID_TOKEN", "UNREGISTERED")


def outcomes(attempts: DataFrame) -> DataFrame:
    """Final outcome per (event, token): delivered if any attempt succeeded,
    dead-lettered once a failed attempt numbered 3 or more exists, else pending."""
    a = attempts.dropDuplicates()
    failed = ~F.col("ok")
    g = a.groupBy("event_id", "token").agg(
        F.count_distinct("attempt").alias("attempts"),
        F.max(F.col("ok").cast("int")).alias("_any_ok"),
        F.max(F.when(failed, F.col("attempt"))).alias("_max_failed"),
        F.min("attempted_at").alias("first_attempt_at"),
        F.min(F.when(F.col("ok"), F.col("attempted_at"))).alias("delivered_at"),
        F.max_by(F.col("error"), F.when(failed, F.struct("attempt", "attempted_at"))).alias("last_error"))
    outcome = (F.when(F.col("_any_ok") == 1, "delivered")
               .when(F.col("_max_failed") >= MAX_ATTEMPTS, "dead_letter").otherwise("pending"))
    return g.select("event_id", "token", "attempts", outcome.alias("outcome"), "first_attempt_at",
                    "delivered_at", "last_error")


def delivery_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes(Tables(spark, tables_dir).delivery_attempts)


DELIVERY_OUTCOMES_SQL = """
WITH a AS (SELECT DISTINCT * FROM delivery_attempts),
l AS (SELECT event_id, token, error, row_number() OVER (PARTITION BY event_id, token ORDER BY attempt DESC, attempted_at DESC) AS rn
      FROM a WHERE NOT ok)
SELECT a.event_id, a.token, count(DISTINCT attempt) AS attempts,
  CASE WHEN bool_or(ok) THEN 'delivered' WHEN max(CASE WHEN NOT ok THEN attempt END) >= 3 THEN 'dead_letter' ELSE 'pending' END AS outcome,
  min(attempted_at) AS first_attempt_at, min(CASE WHEN ok THEN attempted_at END) AS delivered_at,
  any_value(l.error) AS last_error
FROM a LEFT JOIN l ON l.event_id = a.event_id AND l.token = a.token AND l.rn = 1
GROUP BY a.event_id, a.token
"""


def dead_lettered(outcome_rows: DataFrame) -> DataFrame:
    """Deliveries given up after three failures, for the dead-letter table."""
    return outcome_rows.filter(F.col("outcome") == "dead_letter")


def statistics(attempts: DataFrame) -> DataFrame:
    """Sent and failed attempts by platform and event type, deliveries and dead
    letters per (event, token), and alert flags on the failure and delivery rates."""
    a = attempts.dropDuplicates().withColumn("platform", F.lower(F.trim(F.col("platform"))))
    pairs = (a.groupBy("platform", "event_type", "event_id", "token")
             .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("ok")).alias("_ok"),
                  F.count_if(~F.col("ok")).alias("_failed"),
                  F.max(F.when(~F.col("ok"), F.col("attempt"))).alias("_max_failed")))
    g = pairs.groupBy("platform", "event_type").agg(
        F.sum("_n").alias("attempts"), F.sum("_ok").alias("sent"), F.sum("_failed").alias("failed"),
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("_ok") > 0).alias("delivered"),
        F.count_if((F.col("_ok") == 0) & (F.col("_max_failed") >= MAX_ATTEMPTS)).alias("dead_letters"))
    g = (g.withColumn("failure_rate", F.col("failed") / F.col("attempts"))
         .withColumn("delivery_rate", F.col("delivered") / F.col("pairs")))
    return g.withColumn("alert", (F.col("failure_rate") > FAILURE_RATE_ALERT) | (F.col("delivery_rate") < DELIVERY_RATE_ALERT))


def delivery_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics(Tables(spark, tables_dir).delivery_attempts)


DELIVERY_STATS_SQL = """
WITH a AS (SELECT DISTINCT event_id, event_type, token, lower(trim(platform)) AS platform, attempt, ok, error, attempted_at
           FROM (SELECT DISTINCT * FROM delivery_attempts)),
p AS (SELECT platform, event_type, event_id, token, count(*) AS n, count(*) FILTER (WHERE ok) AS s,
             count(*) FILTER (WHERE NOT ok) AS f, max(CASE WHEN NOT ok THEN attempt END) AS mf FROM a GROUP BY ALL)
SELECT platform, event_type, sum(n) AS attempts, sum(s) AS sent, sum(f) AS failed, count(*) AS pairs,
  count(*) FILTER (WHERE s > 0) AS delivered, count(*) FILTER (WHERE s = 0 AND mf >= 3) AS dead_letters,
  sum(f) / sum(n) AS failure_rate, count(*) FILTER (WHERE s > 0) / count(*) AS delivery_rate,
  sum(f) / sum(n) > 0.05 OR count(*) FILTER (WHERE s > 0) / count(*) < 0.99 AS alert
FROM p GROUP BY ALL
"""


def valid_devices(devices: DataFrame, attempts: DataFrame) -> DataFrame:
    """Device registry without the tokens providers reported invalid."""
    bad = attempts.filter(F.col("error").isin(*INVALID_TOKEN_ERRORS)).select("token").distinct()
    return devices.dropDuplicates().join(bad, "token", "left_anti").select(
        "user_id", "token", "platform", "is_valid", "registered_at")


def token_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return valid_devices(t.devices, t.delivery_attempts)


TOKEN_CLEANUP_SQL = """
SELECT DISTINCT user_id, token, platform, is_valid, registered_at FROM devices
WHERE token NOT IN (SELECT token FROM delivery_attempts WHERE error IN ('INVALID_TOKEN', 'UNREGISTERED'))
"""


def apply_token_cleanup(spark: SparkSession, name: str, attempts: DataFrame, folder: str) -> int:
    """Delete invalid tokens from the stored device table ``name`` (see ``sources.published``).

    The cleaned registry becomes the table's new version in ``folder``. Returns the number of
    rows deleted; without any, as in a rerun, the table stays as it is."""
    devices = spark.table(name)
    cleaned = valid_devices(devices, attempts)
    deleted = devices.count() - cleaned.count()
    if deleted:
        replace(spark, name, cleaned, folder)
    return deleted


# ---------------------------------------------------------------- pushes by local hour
DEFAULT_TIMEZONE = "Europe/Paris"
TIMEZONES = sorted(available_timezones() - {"Factory", "localtime"})


def local_hours(attempts: DataFrame, devices: DataFrame, users: DataFrame) -> DataFrame:
    """Delivered pushes and users reached per time zone and hour of the user's own clock.

    A push went to whoever had registered its token last by then (ties: the smallest user id).
    Pushes to tokens that nobody had registered are left out. Users without a known zone are
    taken to be in ``DEFAULT_TIMEZONE``."""
    registered = devices.select("token", F.col("registered_at").alias("at"), "user_id", F.lit(None).cast("timestamp").alias("attempted_at")).distinct()
    pushed = attempts.filter("ok").dropDuplicates().select("token", F.col("attempted_at").alias("at"), F.lit(None).cast("string").alias("user_id"), "attempted_at")
    by_time = Window.partitionBy("token").orderBy("at", F.col("attempted_at").asc_nulls_first(), F.col("user_id").desc())
    owner = F.last("user_id", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    received = (registered.union(pushed).withColumn("owner", owner).filter("attempted_at IS NOT NULL AND owner IS NOT NULL")
                .select(F.col("owner").alias("user_id"), "attempted_at"))
    zone = F.when(F.col("timezone").isin(*TIMEZONES), F.col("timezone"))
    placed = received.join(users.select("user_id", zone.alias("timezone")), "user_id", "left").select(
        "user_id", F.coalesce("timezone", F.lit(DEFAULT_TIMEZONE)).alias("timezone"), "attempted_at")
    return placed.groupBy("timezone", F.hour(F.from_utc_timestamp("attempted_at", F.col("timezone"))).alias("local_hour")).agg(
        F.count("*").alias("pushes"), F.count_distinct("user_id").alias("users"))


def pushes_by_local_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return local_hours(t.delivery_attempts, t.devices, t.user_preferences)


PUSHES_BY_LOCAL_HOUR_SQL = """
WITH a AS (SELECT DISTINCT * FROM delivery_attempts WHERE ok),
n AS (SELECT row_number() OVER () AS id, token, attempted_at FROM a),
o AS (SELECT n.id, n.attempted_at, arg_max(d.user_id, d.registered_at) AS any_user, max(d.registered_at) AS at, n.token
      FROM n JOIN devices d ON d.token = n.token AND d.registered_at <= n.attempted_at GROUP BY ALL),
u AS (SELECT o.id, o.attempted_at, min(d.user_id) AS user_id FROM o JOIN devices d ON d.token = o.token AND d.registered_at = o.at GROUP BY ALL),
z AS (SELECT u.*, coalesce(t.name, 'Europe/Paris') AS timezone FROM u LEFT JOIN user_preferences p USING (user_id)
      LEFT JOIN (SELECT DISTINCT name FROM pg_timezone_names()) t ON t.name = p.timezone)
SELECT timezone, CAST(hour(timezone(timezone, CAST(attempted_at AS TIMESTAMPTZ))) AS INTEGER) AS local_hour, count(*) AS pushes,
  count(DISTINCT user_id) AS users FROM z GROUP BY ALL
"""


def pitch_to_phone(events: DataFrame, attempts: DataFrame) -> DataFrame:
    """Latency from the moment on the pitch to the first successful push on each
    device, by event type (exact percentiles)."""
    deliveries = (attempts.dropDuplicates().filter(F.col("ok"))
                  .groupBy("event_id", "token").agg(F.min("attempted_at").alias("_at")))
    ev = events.select("event_id", "event_type", "occurred_at").dropDuplicates(["event_id"])
    lat = (deliveries.join(ev, "event_id")
           .withColumn("_ms", (F.unix_micros("_at") - F.unix_micros("occurred_at")) / F.lit(1000.0)))
    counts = lat.groupBy("event_type").agg(F.count(F.lit(1)).alias("deliveries"))
    q = exact_percentiles(lat, ["event_type"], "_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}).drop("_n")
    return counts.join(q, "event_type", "left").select("event_type", "deliveries", "p50_ms", "p95_ms", "p99_ms")


def pitch_to_phone_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pitch_to_phone(t.match_events, t.delivery_attempts)


PITCH_TO_PHONE_LATENCY_SQL = """
WITH d AS (SELECT event_id, token, min(attempted_at) AS at FROM (SELECT DISTINCT * FROM delivery_attempts) WHERE ok GROUP BY ALL),
e AS (SELECT DISTINCT ON (event_id) event_id, event_type, occurred_at FROM match_events),
l AS (SELECT e.event_type, (epoch_us(d.at) - epoch_us(e.occurred_at)) / 1000.0 AS ms FROM d JOIN e USING (event_id))
SELECT event_type, count(*) AS deliveries, quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.95) AS p95_ms,
  quantile_cont(ms, 0.99) AS p99_ms FROM l GROUP BY ALL
"""
