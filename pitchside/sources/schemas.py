"""Declared schemas of every stored table and topic record.

Schemas are declared, never inferred: batch and stream readers use the same
definitions so a streaming job and its batch twin see identical types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _B, _TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                           T.BooleanType(), T.TimestampType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COMPETITION = _struct(("id", _S), ("name", _S), ("matchday", _I))
SOURCE = _struct(("system", _S), ("operator_id", _S), ("confidence", _D),
                 ("stadium_gateway_id", _S), ("corroborating_sources", T.ArrayType(_S)))
METADATA = _struct(("idempotency_key", _S), ("correlation_id", _S), ("causation_id", _S),
                   ("ttl_seconds", _I))

# Canonical match event as carried on the raw topic; `data` is the JSON payload text.
MATCH_EVENT = _struct(
    ("event_id", _S), ("event_type", _S), ("event_version", _I), ("match_id", _S),
    ("competition", COMPETITION), ("occurred_at", _TS), ("received_at", _TS),
    ("published_at", _TS), ("sequence_number", _I), ("source", SOURCE), ("data", _S),
    ("metadata", METADATA),
)

# Raw observation from one stadium feed.
FEED_SIGNAL = _struct(
    ("signal_id", _L), ("source", _S), ("signal_type", _S), ("ts", _TS), ("arrived_at", _TS),
    ("confidence", _D), ("operator_id", _S), ("payload", _S), ("raw_bytes", T.BinaryType()),
)

TEAMS = _struct(("team_id", _S), ("name", _S), ("short_name", _S), ("logo_url", _S),
                ("primary_color", _S), ("secondary_color", _S), ("competition_id", _S),
                ("competition_name", _S))
PLAYERS = _struct(("player_id", _S), ("name", _S), ("team_id", _S), ("jersey_number", _I),
                  ("position", _S), ("nationality", _S), ("photo_url", _S))
MATCHES = _struct(("match_id", _S), ("competition_id", _S), ("competition_name", _S),
                  ("home_team_id", _S), ("home_team_name", _S), ("away_team_id", _S),
                  ("away_team_name", _S), ("scheduled_at", _TS), ("status", _S),
                  ("home_score", _I), ("away_score", _I), ("matchday", _I), ("venue", _S))
USER_PREFERENCES = _struct(("user_id", _S), ("followed_teams", T.ArrayType(_S)),
                           ("followed_players", T.ArrayType(_S)),
                           ("followed_competitions", T.ArrayType(_S)),
                           ("notification_level", _S), ("language", _S), ("timezone", _S))
DEVICES = _struct(("user_id", _S), ("token", _S), ("platform", _S), ("is_valid", _B),
                  ("registered_at", _TS))
DELIVERY_ATTEMPTS = _struct(("event_id", _S), ("event_type", _S), ("token", _S), ("platform", _S),
                            ("attempt", _I), ("ok", _B), ("error", _S), ("attempted_at", _TS))
SOCKET_LOG = _struct(("client_id", _S), ("match_id", _S), ("action", _S), ("at", _TS),
                     ("last_sequence", _I))
PROCESSING_LOG = _struct(("id", _L), ("event_id", _S), ("stage", _S), ("status", _S),
                         ("processing_time_ms", _I), ("error_message", _S), ("created_at", _TS))
OUTBOX_LINES = _struct(("line_no", _L), ("gateway_id", _S), ("line", _S))
# What a streaming job has read after each micro-batch, and a past shot with its outcome.
JOB_PROGRESS = _struct(("progress_id", _L), ("consumer", _S), ("batch_id", _L), ("read_to", _TS), ("committed_at", _TS))
SHOT_HISTORY = _struct(("shot_id", _L), ("taken_at", _TS), ("x", _D), ("y", _D), ("body_part", _S), ("goal_type", _S),
                       ("outcome", _S))

TABLES: dict[str, T.StructType] = {
    "match_events": MATCH_EVENT,
    "feed_signals": FEED_SIGNAL,
    "teams": TEAMS,
    "players": PLAYERS,
    "matches": MATCHES,
    "user_preferences": USER_PREFERENCES,
    "devices": DEVICES,
    "delivery_attempts": DELIVERY_ATTEMPTS,
    "socket_log": SOCKET_LOG,
    "processing_log": PROCESSING_LOG,
    "outbox_lines": OUTBOX_LINES,
    "job_progress": JOB_PROGRESS,
    "shot_history": SHOT_HISTORY,
}
