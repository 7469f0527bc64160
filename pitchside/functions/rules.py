"""Rule tables of the match-event domain, stated as data.

Each table is turned into Column expressions (``when`` chains, ``isin``) on the
driver once, so rules are evaluated inside generated code, never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seventeen canonical event types.
EVENT_TYPES = (
    "GOAL_SCORED", "GOAL_DISALLOWED", "PENALTY_AWARDED", "PENALTY_MISSED",
    "YELLOW_CARD", "RED_CARD", "SUBSTITUTION", "VAR_REVIEW_STARTED", "VAR_DECISION",
    "KICK_OFF", "HALF_TIME", "FULL_TIME", "INJURY_STOPPAGE", "MATCH_ABANDONED",
    "CORNER_KICK", "FREE_KICK", "OFFSIDE",
)

# Stadium feeds; GPS_SENSORS is a feed but never a valid event source.
SOURCES = ("HAWK_EYE", "OPTA", "REFEREE_COMMS", "MANUAL_OPERATOR", "VAR", "GPS_SENSORS")
EVENT_SOURCES = ("HAWK_EYE", "OPTA", "REFEREE_COMMS", "MANUAL_OPERATOR", "VAR")

# Signal types folded into one incident category; any other type is its own category.
SIGNAL_CATEGORIES = {
    "GOAL_LINE_CROSSED": "GOAL", "GOAL_SCORED": "GOAL", "GOAL_DETECTED": "GOAL",
    "GOAL_CONFIRMED": "GOAL",
    "PENALTY_AWARDED": "PENALTY", "PENALTY_SIGNAL": "PENALTY",
    "CARD_SHOWN": "CARD", "YELLOW_CARD": "CARD", "RED_CARD": "CARD",
    "SUBSTITUTION": "SUBSTITUTION",
    "VAR_REVIEW": "VAR",
}

# Event type produced by each category; CARD takes the primary signal's card_type.
CATEGORY_EVENT_TYPES = {
    "GOAL": "GOAL_SCORED",
    "PENALTY": "PENALTY_AWARDED",
    "SUBSTITUTION": "SUBSTITUTION",
    "VAR": "VAR_REVIEW_STARTED",
}
DEFAULT_CARD_TYPE = "YELLOW_CARD"

# Primary-source rank when merging signals of one incident (lower wins).
SOURCE_RANK = {"OPTA": 0, "VAR": 0, "MANUAL_OPERATOR": 1, "REFEREE_COMMS": 2, "HAWK_EYE": 3}
OTHER_SOURCE_RANK = 99

# Correlation thresholds: emit a signal group once confident, corroborated or old.
EMIT_CONFIDENCE = 0.8
EMIT_SOURCES = 2
GROUP_WINDOW_MS = 5000
POLL_TICK_MS = 100

# Canonical envelope defaults.
EVENT_VERSION = 1
EVENT_TTL_SECONDS = 300
DEDUP_TTL_SECONDS = 600

# Push priority of each notifiable type.
PUSH_PRIORITY = {
    "GOAL_SCORED": "critical", "RED_CARD": "critical", "GOAL_DISALLOWED": "critical",
    "PENALTY_AWARDED": "high", "VAR_DECISION": "high",
    "FULL_TIME": "normal", "HALF_TIME": "normal",
    "SUBSTITUTION": "low",
}
NOTIFIABLE_TYPES = ("GOAL_SCORED", "RED_CARD", "GOAL_DISALLOWED", "PENALTY_AWARDED",
                    "VAR_DECISION", "FULL_TIME", "HALF_TIME")
CRITICAL_TYPES = ("GOAL_SCORED", "RED_CARD", "GOAL_DISALLOWED")
GOAL_TYPES = ("GOAL_SCORED", "GOAL_DISALLOWED")
NOTIFICATION_LEVELS = ("ALL", "GOALS_ONLY", "CRITICAL_ONLY", "NONE")
# Event types each notification level lets through (None: every notifiable type).
LEVEL_ADMITS = {"ALL": None, "GOALS_ONLY": GOAL_TYPES, "CRITICAL_ONLY": CRITICAL_TYPES, "NONE": ()}
NOTIFICATIONS_PER_USER_MATCH = 10
SUPPORTED_LANGUAGES = ("fr", "en", "ar")
DEFAULT_LANGUAGE = "fr"
FALLBACK_LANGUAGE = "en"
FCM_BATCH_SIZE = 500

# Betting triggers: priority, suspend flag and affected markets per odds-relevant type.
ODDS_RULES = {
    "GOAL_SCORED": (1, True, ("MATCH_RESULT", "OVER_UNDER", "CORRECT_SCORE", "NEXT_GOAL_SCORER",
                              "BOTH_TEAMS_SCORE", "HANDICAP")),
    "RED_CARD": (1, True, ("MATCH_RESULT", "TOTAL_CARDS", "HANDICAP")),
    "PENALTY_AWARDED": (1, True, ("MATCH_RESULT", "NEXT_GOAL_SCORER", "CORRECT_SCORE")),
    "GOAL_DISALLOWED": (2, False, ("MATCH_RESULT",)),
    "VAR_DECISION": (2, False, ("MATCH_RESULT",)),
    "PENALTY_MISSED": (3, False, ("MATCH_RESULT",)),
    "FULL_TIME": (3, False, ("ALL_MARKETS",)),
    "HALF_TIME": (4, False, ("MATCH_RESULT",)),
    "SUBSTITUTION": (5, False, ("MATCH_RESULT",)),
}

# Match period set by state events; a match starts PRE_MATCH.
PERIOD_AFTER = {"KICK_OFF": "FIRST_HALF", "HALF_TIME": "HALF_TIME_BREAK", "FULL_TIME": "POST_MATCH"}
INITIAL_PERIOD = "PRE_MATCH"

# Required payload fields per event type; types not listed need nothing.
REQUIRED_FIELDS = {
    "GOAL_SCORED": ("scorer", "team", "match_minute", "score_after"),
    "GOAL_DISALLOWED": ("original_goal_event_id", "reason", "team"),
    "PENALTY_AWARDED": ("fouled_player", "team_awarded", "match_minute", "reason"),
    "YELLOW_CARD": ("player", "team", "match_minute", "reason"),
    "RED_CARD": ("player", "team", "match_minute", "reason", "card_type"),
    "SUBSTITUTION": ("player_in", "player_out", "team", "match_minute"),
    "VAR_REVIEW_STARTED": ("review_type", "match_minute"),
    "KICK_OFF": ("match_minute",),
}

# Latency thresholds (ms): slow event, colour bands, alert on p99.
SLOW_EVENT_MS = 2000
GREEN_BELOW_MS = 1000
YELLOW_BELOW_MS = 3000
ALERT_P99_MS = 3000

# Event-time disorder each consumer tolerates (ms).
WATERMARK_MS = {"odds": 1000, "notify": 2000, "enrich": 3000, "analytics": 5000}

# Histogram bucket upper bounds (seconds) of gateway processing time; +Inf is implied.
LATENCY_BUCKETS_S = (0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0)

# Retention of stored tiers, in days.
RETENTION_DAYS = {"warehouse": 365, "warm": 90, "latency": 30}

# Outbox backlog bands.
BACKLOG_WARN = 100
BACKLOG_CRITICAL = 1000


def mapping(col: Column, table: dict, default: Column | None = None) -> Column:
    """``when`` chain for a small lookup table; ``default`` when no key matches."""
    expr = None
    for k, v in table.items():
        expr = F.when(col == F.lit(k), F.lit(v)) if expr is None else expr.when(col == F.lit(k), F.lit(v))
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr


def category(signal_type: Column) -> Column:
    return mapping(signal_type, SIGNAL_CATEGORIES, signal_type)


def event_type_for(category_col: Column, signal_type: Column, card_type: Column) -> Column:
    """Event type of a category: CARD takes ``card_type`` (else YELLOW_CARD), listed
    categories map by table, any other category gives the signal type itself."""
    return (F.when(category_col == "CARD", F.coalesce(card_type, F.lit(DEFAULT_CARD_TYPE)))
            .otherwise(mapping(category_col, CATEGORY_EVENT_TYPES, signal_type)))


def source_rank(source: Column) -> Column:
    return mapping(source, SOURCE_RANK, F.lit(OTHER_SOURCE_RANK))


def period_after(event_type: Column) -> Column:
    return mapping(event_type, PERIOD_AFTER)


def push_priority(event_type: Column) -> Column:
    return mapping(event_type, PUSH_PRIORITY)


def admitted_by_level(level: Column, event_type: Column) -> Column:
    """Whether a user's notification level (null means ALL) lets an event type through."""
    lvl = F.coalesce(level, F.lit("ALL"))
    return (F.when(lvl == "NONE", F.lit(False))
            .when(lvl == "GOALS_ONLY", event_type.isin(*GOAL_TYPES))
            .when(lvl == "CRITICAL_ONLY", event_type.isin(*CRITICAL_TYPES))
            .otherwise(F.lit(True)))
