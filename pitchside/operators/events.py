"""Basic operators over canonical match events: copies, match order, payload fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions import json as J
from pitchside.functions import rules as R
from pitchside.operators.running import Scan, match_order_chunk, prefix_scan


def distinct_events(events: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per event: rows equal in ``key`` are redelivered copies of one event."""
    return events.dropDuplicates([key])


STATE_FIELDS = ("event_type", "occurred_at", "sequence_number", "data")


def first_copy(events: DataFrame, fields=STATE_FIELDS, types=None) -> DataFrame:
    """Per match and event id, keep the earliest-received row (ties: smallest
    published_at, rows without published_at last), with its ``fields`` only.

    Copies of an event share its type, so a choice of ``types`` filters the scan
    itself. Copies are combined before the shuffle, which carries no other column.
    """
    if types is not None:
        events = events.filter(F.col("event_type").isin(*types))
    order = F.struct(F.col("received_at"), F.col("published_at").isNull(), F.col("published_at"))
    return (events.groupBy("match_id", "event_id")
            .agg(F.min_by(F.struct(*fields), order).alias("_r"))
            .select("match_id", "event_id", *[F.col(f"_r.{c}").alias(c) for c in fields]))


def match_order() -> list[Column]:
    """Total order of events within a match: sequence number (nulls last), time, id."""
    return [F.col("sequence_number").asc_nulls_last(), F.col("occurred_at").asc(), F.col("event_id").asc()]


def match_chunk() -> Column:
    return match_order_chunk(F.col("sequence_number"), F.col("occurred_at"))


def with_side(events: DataFrame, v: Column | None = None) -> DataFrame:
    v = J.parse("data") if v is None else v
    return events.withColumn("side", J.side(v))


def goal_deltas(event_type: Column, side: Column) -> tuple[Column, Column]:
    """Score change of a row for home and away: a goal adds one to its side, a
    disallowed goal takes one away; rows without a side change nothing."""
    delta = (F.when(event_type == "GOAL_SCORED", F.lit(1))
             .when(event_type == "GOAL_DISALLOWED", F.lit(-1)).otherwise(F.lit(0)))
    home = F.when(side == "HOME", delta).otherwise(F.lit(0))
    away = F.when(side == "AWAY", delta).otherwise(F.lit(0))
    return home, away


def running_match_state(events: DataFrame, extra: Scan | None = None) -> DataFrame:
    """Add the state of the match after each row, in match order.

    ``home_score`` / ``away_score``: goals minus disallowed goals per side, never
    below zero; ``period``: PRE_MATCH until a KICK_OFF, HALF_TIME or FULL_TIME
    sets it; ``match_minute``: last integer ``data.match_minute`` so far, else 0.
    Expects one row per event (see ``first_copy``) and adds ``side``.
    ``extra`` adds more running values to the same scan.
    """
    parsed, v = J.with_parsed(events, "data", "_ms_payload")
    ev = (parsed.withColumn("side", J.side(v)).withColumn("_minute_in", J.integer(v, "$.match_minute"))
          .drop("_ms_payload"))
    home, away = goal_deltas(F.col("event_type"), F.col("side"))
    scan = Scan(floored={"home_score": home, "away_score": away},
                lasts={"period": R.period_after(F.col("event_type")), "match_minute": F.col("_minute_in")})
    if extra is not None:
        scan.sums.update(extra.sums)
        scan.floored.update(extra.floored)
        scan.lasts.update(extra.lasts)
        scan.row_number = extra.row_number
    out = prefix_scan(ev, ["match_id"], match_order(), match_chunk(), scan)
    return (out.withColumn("home_score", F.col("home_score").cast("int"))
            .withColumn("away_score", F.col("away_score").cast("int"))
            .withColumn("period", F.coalesce(F.col("period"), F.lit(R.INITIAL_PERIOD)))
            .withColumn("match_minute", F.coalesce(F.col("match_minute"), F.lit(0)).cast("int")))
