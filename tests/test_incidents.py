"""Incidents: chains, circles and one very large incident of events; fused signals against a direct loop."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from compare import check_against_sql
from pitchside.operators.incidents import connected
from pitchside.plans import incidents
from pitchside.sources.schemas import FEED_SIGNAL, MATCH_EVENT
from pitchside.streaming.fusion import fusion_stream

T0 = dt.datetime(2025, 10, 18, 19, 0, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_chains_match_reference(spark, tiny_dir, odd_dir, which):
    d = tiny_dir if which == "tiny" else odd_dir
    assert len(check_against_sql(incidents.incident_chains(spark, d), d, incidents.INCIDENT_CHAINS_SQL)) > 0


def test_connected_ids(spark):
    rng = random.Random(1)
    chain = [f"c{i:03}" for i in range(200)]
    links = list(zip(chain, chain[1:])) + [("x1", "x2"), ("x2", "x3"), ("x3", "x1"), ("é", "x3")]
    links += [(f"h{i}", "hub") for i in range(500)] + [("b", "a"), ("a", "b")]
    rng.shuffle(links)
    roots = dict(connected(spark.createDataFrame(links, "a string, b string")).collect())
    assert {roots[c] for c in chain} == {"c000"} and {roots[x] for x in ("x1", "x2", "x3", "é")} == {"x1"}
    assert {roots[f"h{i}"] for i in range(500)} == {"h0"} == {roots["hub"]} and roots["a"] == roots["b"] == "a"


def test_references_of_odd_payloads(spark, tmp_path):
    """Made-up events: mistyped, unknown, null and own ids are no references."""
    def event(event_id, data, cause=None):
        return (event_id, "VAR_DECISION", 1, "m", None, T0, T0, None, None, None, data, (None, None, cause, None))
    rows = [event("a", None), event("b", '{"original_event_id": "a"}'), event("c", '{"original_event_id": 7}', "c"),
            event("7", "[]"), event("d", '{"original_goal_event_id": null}', "nobody"), event("e", "{cut", "b"), event("e", "{cut", "b")]
    spark.createDataFrame(rows, MATCH_EVENT).write.parquet(str(tmp_path / "match_events.parquet"))
    got = {(r.event_id, r.incident_id, r.incident_events) for r in incidents.incident_chains(spark, str(tmp_path)).collect()}
    assert got == {("a", "a", 3), ("b", "a", 3), ("e", "a", 3)}


def _loop(rows):
    """Groups by walking each key's signals in order of arrival."""
    keys, out = {}, {}
    for r in rows:
        keys.setdefault((r.match_id, r.category, r.minute), []).append(r)
    for signals in keys.values():
        group = None
        for s in sorted(signals, key=lambda s: (s.arr, s.signal_id)):
            if group is None or s.arr > group[0].ts_us + 5_000_000:
                group = out.setdefault(s.signal_id, [])
            group.append(s)
    return {first: (len(g), min(s.ts_us for s in g), max(1.0 if s.confidence is None else s.confidence for s in g),
                    ",".join(sorted({s.source for s in g}))) for first, g in out.items()}


def _check(keyed, fused):
    expected = _loop(keyed.withColumns({"arr": F.unix_micros("arrived_at"), "ts_us": F.unix_micros("ts")}).collect())
    rows = fused.withColumn("us", F.unix_micros("occurred_at")).collect()
    assert len(rows) == len(expected)
    assert {r.first_signal_id: (r.signal_count, r.us, r.confidence, r.sources) for r in rows} == expected


def _signals(spark, seconds):
    """Made-up signals of one incident: (arrival, delay since it happened, source) in seconds."""
    rows = [(i, source, "GOAL_DETECTED", T0 + dt.timedelta(seconds=arrived - delay), T0 + dt.timedelta(seconds=arrived), 0.9, None,
             json.dumps({"match_id": "m", "match_minute": 3, "data": {"scorer": {"player_id": f"p-{source}"}}}), None)
            for i, (arrived, delay, source) in enumerate(seconds)]
    return spark.createDataFrame(rows, FEED_SIGNAL)


def test_stream_holds_groups_and_emits_by_timer(spark, scratch_dir):
    """A group stays open over a restart, and leaves when its window has passed in the other key's time."""
    parts = [[(0.5, 0.4, "HAWK_EYE")], [(3, 2.5, "OPTA"), (0.5, 0.4, "HAWK_EYE")], [(9, 1, "VAR")]]
    everything = _signals(spark, [s for p in parts for s in p])
    for k, ids in enumerate([[0], [1, 0], [3]]):
        everything.filter(F.col("signal_id").isin(ids)).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
        if k == 2:  # another match's signal moves the time on
            late = _signals(spark, [(60, 0, "OPTA")]).withColumns({"signal_id": F.lit(99).cast("long"), "payload": F.lit('{"match_id": "n"}')})
            late.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
        stream = fusion_stream(spark.readStream.schema(FEED_SIGNAL).parquet(f"{scratch_dir}/feed"))
        query = (stream.writeStream.format("parquet").option("path", f"{scratch_dir}/out")
                 .option("checkpointLocation", f"{scratch_dir}/state").trigger(availableNow=True).start())
        query.awaitTermination()
    rows = {r.first_signal_id: r for r in spark.read.parquet(f"{scratch_dir}/out").collect()}
    assert set(rows) == {0, 3} and rows[0].signal_count == 2 and rows[0].sources == "HAWK_EYE,OPTA"
    assert rows[0].primary_signal_id == 1 and rows[0].player_id == "p-OPTA" and rows[3].sources == "VAR"
