"""After a network outage: how far a gateway's log was behind, and what to publish again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions import json as J
from pitchside.operators.outbox import entries
from pitchside.operators.running import SEQUENCE_CHUNK, Scan, prefix_scan


def logged_events(lines: DataFrame, events: DataFrame) -> DataFrame:
    """(gateway_id, event_id, opened, closed, on_topic) per logged event: its first PENDING and
    ACKNOWLEDGED line, and whether the topic has it."""
    def first(status: str):
        return F.min(F.when(F.col("status") == status, F.col("line_no")))

    log = entries(lines).groupBy("gateway_id", "event_id").agg(first("PENDING").alias("opened"), first("ACKNOWLEDGED").alias("closed"))
    published = events.filter("published_at IS NOT NULL").select("event_id", F.lit(True).alias("on_topic")).distinct()
    return log.filter("opened IS NOT NULL").join(published, "event_id", "left").withColumn("on_topic", F.coalesce("on_topic", F.lit(False)))


def backlog(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Per gateway: events logged, still pending, of those already on the topic and to publish
    again, and the most events that were open at once. The peak is a running count of openings
    and closings in line order, cut into chunks."""
    log = logged_events(lines, events)
    pending = F.col("closed").isNull()
    counts = log.groupBy("gateway_id").agg(
        F.count("*").alias("logged"), F.count_if(pending).alias("pending"), F.count_if(pending & F.col("on_topic")).alias("on_topic"),
        F.count_if(pending & ~F.col("on_topic")).alias("to_republish"))
    # An event acknowledged before its entry never opens.
    steps = log.filter("closed IS NULL OR closed > opened").select("gateway_id", F.explode(F.array(
        F.struct(F.col("opened").alias("line_no"), F.lit(1).alias("step")), F.struct(F.col("closed").alias("line_no"), F.lit(-1).alias("step")))).alias("s"))
    steps = steps.select("gateway_id", "s.*").filter("line_no IS NOT NULL")
    open_now = prefix_scan(steps, ["gateway_id"], [F.col("line_no")], F.floor(F.col("line_no") / SEQUENCE_CHUNK), Scan(sums={"open": F.col("step")}))
    peak = open_now.groupBy("gateway_id").agg(F.max("open").alias("peak_backlog"))
    return (lines.select("gateway_id").distinct().join(counts, "gateway_id", "left").join(peak, "gateway_id", "left").fillna(0)
            .select("gateway_id", "logged", "pending", "on_topic", "to_republish", F.col("peak_backlog").cast("long").alias("peak_backlog")))


def republish(spark: SparkSession, log: str, events: DataFrame, topic: str) -> int:
    """Publish what the stored log at ``log`` holds unacknowledged and the topic lacks, each
    match's events in log order, then acknowledge it in the log. Returns the number of events.

    A second run finds nothing to do. Stopped between the two steps, it publishes the same
    event ids once more, which consumers take as copies.
    """
    lines = spark.read.parquet(log)
    open_events = logged_events(lines, events).filter("closed IS NULL AND NOT on_topic").select(
        "gateway_id", F.col("opened").alias("line_no"), "event_id")
    due = open_events.join(lines, ["gateway_id", "line_no"])
    parsed, v = J.with_parsed(due, "line", "_entry")
    records = parsed.select(F.coalesce(J.string(v, "$.event.match_id"), F.lit("unknown")).alias("record_key"), "event_id",
                            F.to_json(F.try_variant_get(v, "$.event", "variant")).alias("record_value"), "line_no")
    count = records.count()
    if count:
        (records.repartition("record_key").sortWithinPartitions("record_key", "line_no").drop("line_no").write.mode("append").json(topic))
        last = lines.agg(F.max("line_no")).first()[0]
        note = F.to_json(F.struct(F.lit("ACKNOWLEDGED").alias("status"), F.current_timestamp().alias("timestamp"), "event_id"))
        due.select((F.col("line_no") + last + 1).alias("line_no"), "gateway_id", note.alias("line")).write.mode("append").parquet(log)
    return count
