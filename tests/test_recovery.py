"""After outages: events are published again once, dead letters and traces are stored once."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pitchside.plans import recovery
from pitchside.plans.delivery import delivery_outcomes, local_hours
from pitchside.plans.notifications import render_notifications
from pitchside.sources.schemas import DELIVERY_ATTEMPTS, DEVICES, USER_PREFERENCES
from pitchside.sources.tables import Tables

NOW = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _name(scratch_dir, table):
    return f"{table}_{os.path.basename(scratch_dir).replace('-', '_')}"


def test_dead_letters_are_stored_once(spark, tiny_dir, scratch_dir):
    t, path, name = Tables(spark, tiny_dir), f"{scratch_dir}/letters", _name(scratch_dir, "letters")
    letters = recovery.dead_letters(t.match_events, t.matches, t.outbox_lines, t.delivery_attempts)
    assert recovery.store_dead_letters(spark, name, path, letters, NOW) == letters.count()
    assert recovery.store_dead_letters(spark, name, path, letters, NOW + dt.timedelta(days=1)) == 0
    recent = letters.filter((F.col("at").isNull()) | (F.to_date("at") > F.lit(dt.date(2026, 1, 3))))
    assert spark.table(name).count() == recent.count()


def test_latency_trace_is_stored_once_and_expires(spark, tiny_dir, scratch_dir):
    path, name = f"{scratch_dir}/trace", _name(scratch_dir, "trace")
    rows = recovery.latency_trace(spark, tiny_dir)
    first = recovery.store_trace(spark, name, path, rows.filter("stage <> 'pushed'"), NOW)
    assert first + recovery.store_trace(spark, name, path, rows, NOW) == rows.count()
    assert recovery.store_trace(spark, name, path, rows, NOW) == 0
    assert spark.table(name).count() == rows.filter(F.to_date("occurred_at") > F.lit(dt.date(2026, 1, 2))).count()


def test_local_hour_follows_summer_time_and_the_last_owner(spark):
    """Made-up pushes around the end of summer time in Paris (26 October 2025, 01:00 UTC)."""
    def at(hour, minute=0):
        return dt.datetime(2025, 10, 26, hour, minute, tzinfo=dt.timezone.utc)
    pushes = spark.createDataFrame([("e", "GOAL_SCORED", "t", "fcm", 1, True, None, when) for when in (at(0, 30), at(1, 30), at(3), at(3))]
                                   + [("e", "GOAL_SCORED", "nobody", "fcm", 1, True, None, at(3))], DELIVERY_ATTEMPTS)
    devices = spark.createDataFrame([("b", "t", "fcm", True, at(0)), ("a", "t", "fcm", None, at(0)), ("c", "t", "fcm", True, at(3))], DEVICES)
    users = spark.createDataFrame([("a", None, None, None, None, None, "Nowhere/Land"), ("c", None, None, None, None, None, "Asia/Dubai")], USER_PREFERENCES)
    got = sorted(map(tuple, local_hours(pushes, devices, users).collect()))
    assert got == [("Asia/Dubai", 7, 1, 1), ("Europe/Paris", 2, 2, 1)]
