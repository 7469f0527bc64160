"""Events that belong to one incident: references between events, followed as far as they lead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions import json as J
from pitchside.session import cut_lineage

# Payload fields that name an earlier event.
REFERENCES = ("$.original_goal_event_id", "$.original_event_id")


def references(events: DataFrame) -> DataFrame:
    """Distinct (event_id, refers_to) of all events: the goal a decision is about, the event a
    review looks at, and the cause in the metadata. Whether the other event exists is not checked."""
    parsed, v = J.with_parsed(events.select("event_id", "data", "metadata.causation_id"), "data", "_payload")
    named = F.array_compact(F.array(*[J.string(v, path) for path in REFERENCES], F.col("causation_id")))
    return (parsed.select("event_id", F.explode(named).alias("refers_to"))
            .filter(F.col("event_id") != F.col("refers_to")).distinct())


def connected(links: DataFrame) -> DataFrame:
    """(id, root) for every id in ``links`` (a, b): the smallest id it is connected with.

    Every id points to the smallest root that it or a neighbour knows, and then to that root's
    own root, so pointers reach twice as far each time. A round joins and aggregates links, so
    no group is gathered in one task, however large it is. Circles do no harm.
    """
    ways = cut_lineage(links.select("a", "b").union(links.select("b", "a")).toDF("id", "other").distinct(), required=True)
    roots = cut_lineage(ways.groupBy("id").agg(F.min("other").alias("other"))
                        .select("id", F.least("id", "other").alias("root")), required=True)
    while True:
        known = roots.select(F.col("id").alias("other"), F.col("root").alias("near"))
        nearest = ways.join(known, "other").groupBy("id").agg(F.min("near").alias("near"))
        # A root that hears of a smaller one takes it over; those below it follow by the jump.
        told = (roots.join(nearest, "id").select(F.col("root").alias("id"), F.least("root", "near").alias("low"))
                .groupBy("id").agg(F.min("low").alias("low")))
        hooked = roots.join(nearest, "id").join(told, "id", "left").select(
            "id", "root", F.least("root", "near", F.coalesce("low", "root")).alias("next"))
        hooked = cut_lineage(hooked, required=True)
        above = hooked.select(F.col("id").alias("next"), F.col("next").alias("top"))
        moved = cut_lineage(hooked.join(above, "next").select("id", F.col("top").alias("root"), (F.col("top") != F.col("root")).alias("moved")), required=True)
        roots = moved.select("id", "root")
        if moved.filter("moved").isEmpty():
            return roots


def incidents(events: DataFrame) -> DataFrame:
    """Every event that refers to another or is referred to, with its incident: the events that
    a chain of references joins, in whichever direction. An incident is named by its smallest event id."""
    known = events.groupBy("event_id").agg(F.min(F.struct("match_id", "event_type")).alias("e"))
    ids = known.select(F.col("event_id").alias("refers_to"))
    links = references(events).join(ids, "refers_to", "left_semi").select(F.col("event_id").alias("a"), F.col("refers_to").alias("b"))
    roots = connected(links)
    sizes = roots.groupBy("root").agg(F.count("*").alias("incident_events"))
    return (roots.join(sizes, "root").join(known, roots["id"] == known["event_id"])
            .select("event_id", "e.match_id", "e.event_type", F.col("root").alias("incident_id"), "incident_events"))
