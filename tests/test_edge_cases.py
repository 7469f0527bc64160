"""Hand-built rows for the thresholds and rules of individual operators."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.functions.quantiles import exact_percentiles
from pitchside.operators.events import first_copy, running_match_state
from pitchside.operators.notify import batch_summary, device_requests
from pitchside.operators.sockets import missed_on_reconnect
from pitchside.operators.windows import window_start
from pitchside.plans.analytics import merge_summaries
from pitchside.plans.serving import pages
from pitchside.sources.schemas import MATCH_EVENT

T0 = dt.datetime(2025, 10, 18, 19, 0, tzinfo=dt.timezone.utc)


def _event(i, etype, data, seq=None, version=1, system="OPTA", conf=0.9, t=0):
    ts = T0 + dt.timedelta(seconds=t)
    return (f"e{i}", etype, version, "M1", None, ts, ts, ts, seq if seq is not None else i,
            (system, None, conf, None, None), data if data is None or isinstance(data, str) else json.dumps(data),
            (None, None, None, 300))


GOAL = {"scorer": {"player_id": "P1"}, "team": {"side": "HOME"}, "match_minute": 37,
        "score_after": {"home": 1, "away": 0}}


def test_duplicate_goal_counts_once(spark):
    goal = _event(1, "GOAL_SCORED", GOAL)
    df = spark.createDataFrame([goal, goal], MATCH_EVENT)
    out = running_match_state(first_copy(df)).collect()
    assert len(out) == 1 and out[0].home_score == 1


def test_periods_follow_state_events(spark):
    rows = [_event(1, "CORNER_KICK", {}), _event(2, "KICK_OFF", {"match_minute": 0}),
            _event(3, "HALF_TIME", {"match_minute": 45}), _event(4, "KICK_OFF", {"match_minute": 46})]
    out = running_match_state(spark.createDataFrame(rows, MATCH_EVENT)).orderBy("sequence_number").collect()
    assert [r.period for r in out] == ["PRE_MATCH", "FIRST_HALF", "HALF_TIME_BREAK", "FIRST_HALF"]
    assert [r.match_minute for r in out] == [0, 0, 45, 46]


def test_window_boundary_opens_next_window(spark):
    t = dt.datetime(2025, 10, 18, 20, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(t,)], "ts timestamp")
    assert df.select(window_start(F.col("ts"), 60).alias("w")).collect()[0].w.replace(tzinfo=None) == t.replace(tzinfo=None)


def test_fcm_batches_of_500(spark):
    devices = spark.createDataFrame([("u1", f"tok{i:05d}", "fcm", True, T0) for i in range(1001)],
                                    "user_id string, token string, platform string, is_valid boolean, registered_at timestamp")
    users = spark.createDataFrame([("u1",)], "user_id string")
    got = sorted((r.batch_no, r.token_count) for r in batch_summary(device_requests(users, devices)).collect())
    assert got == [(0, 500), (1, 500), (2, 1)]


@pytest.mark.parametrize("limit", [0, 201])
def test_page_limit_is_checked(spark, limit):
    df = spark.createDataFrame([_event(1, "GOAL_SCORED", GOAL)], MATCH_EVENT)
    with pytest.raises(ValueError):
        pages(df, limit=limit)


def test_exact_percentiles_with_hot_group(spark):
    rng = np.random.default_rng(3)
    vals = [("hot", float(x)) for x in np.round(rng.gamma(2, 300, 3000), 3)]
    vals += [("cold", float(x)) for x in np.round(rng.normal(500, 50, 40), 3)] + [("one", 7.0)]
    df = spark.createDataFrame(vals, "g string, v double")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p99": 0.99}).collect()}
    for g in ("hot", "cold", "one"):
        arr = np.array([v for k, v in vals if k == g])
        assert got[g].p50 == pytest.approx(np.percentile(arr, 50), abs=1e-9)
        assert got[g].p99 == pytest.approx(np.percentile(arr, 99), abs=1e-9)


def test_replay_with_out_of_order_publication(spark):
    pub = {1: 10, 2: 20, 3: 95, 4: 30, 5: 40, 6: 200}  # event 3 published late; 6 after every reconnect
    rows = [_event(i, "CORNER_KICK", {}, seq=i, t=0) for i in pub]
    ev = spark.createDataFrame(rows, MATCH_EVENT).withColumn(
        "published_at", F.timestamp_seconds(F.lit(int(T0.timestamp())) + F.element_at(
            F.create_map(*[F.lit(x) for kv in pub.items() for x in kv]), F.col("sequence_number"))))
    reconnects = [("c1", 1, 50), ("c2", 3, 50), ("c3", 2, 100), ("c4", 6, 300), ("c5", 0, 5)]
    log = spark.createDataFrame([(c, "M1", "connect", T0 + dt.timedelta(seconds=at), last) for c, last, at in reconnects],
                                "client_id string, match_id string, action string, at timestamp, last_sequence int")
    got = {r.client_id: (r.missed, r.first_seq, r.last_seq) for r in missed_on_reconnect(log, ev).collect()}
    for c, last, at in reconnects:
        hit = [s for s, p in pub.items() if s > last and p <= at]
        assert got[c] == (len(hit), min(hit) if hit else None, max(hit) if hit else None), c


def test_newer_summary_replaces_older(spark):
    old = spark.createDataFrame([("m1", 5, T0), ("m2", 3, T0)], "match_id string, total_events long, last_updated timestamp")
    new = spark.createDataFrame([("m1", 7, T0 + dt.timedelta(minutes=5)), ("m2", 9, T0 - dt.timedelta(minutes=5))],
                                "match_id string, total_events long, last_updated timestamp")
    got = {r.match_id: r.total_events for r in merge_summaries(old, new).collect()}
    assert got == {"m1": 7, "m2": 3}
