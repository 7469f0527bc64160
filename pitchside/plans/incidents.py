"""Jobs on incidents: all events about one goal, penalty or review, and all signals about one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions import json as J
from pitchside.functions import sqlref as Q
from pitchside.operators.fusion import fuse
from pitchside.operators.incidents import incidents
from pitchside.operators.signals import distinct_signals, with_incident_key
from pitchside.sources.tables import Tables


def incident_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that refer to each other, directly or through others, grouped into incidents."""
    return incidents(Tables(spark, tables_dir).match_events)


INCIDENT_CHAINS_SQL = f"""
WITH RECURSIVE e AS (SELECT event_id, min(match_id) AS match_id, min(event_type) AS event_type FROM match_events GROUP BY 1),
named AS (SELECT event_id, unnest([{Q.jstr('data', '$.original_goal_event_id')}, {Q.jstr('data', '$.original_event_id')},
                                   metadata.causation_id]) AS other FROM match_events),
links AS (SELECT DISTINCT event_id AS a, other AS b FROM named WHERE event_id <> other AND other IN (SELECT event_id FROM e)),
ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (SELECT a, b FROM ways UNION SELECT reach.a, ways.b FROM reach JOIN ways ON reach.b = ways.a),
roots AS (SELECT a AS event_id, least(a, min(b)) AS incident_id FROM reach GROUP BY a)
SELECT event_id, match_id, event_type, incident_id, count(*) OVER (PARTITION BY incident_id) AS incident_events
FROM roots JOIN e USING (event_id)
"""


def incident_fusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event per incident from all signals that arrive within its correlation window."""
    return fuse(with_incident_key(distinct_signals(Tables(spark, tables_dir).feed_signals)))
