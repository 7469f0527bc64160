"""pitchside: live football match-event processing on Apache Spark.

Stadium feed signals are fused into canonical match events, deduplicated,
validated, enriched with player data and the running score, and turned into
match statistics, betting-market triggers, notification fan-out and pipeline
health reports. Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst plans and distributes the work; the
``plans`` package wires them into named jobs over stored tables, and the
``streaming`` package runs the stateful ones as Structured Streaming queries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
