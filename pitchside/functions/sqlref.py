"""Fragments for the DuckDB reference queries that state what each job returns.

The reference queries are plain SQL over the stored tables, registered as views
under their table names. They serve as an independent statement of each job's
result: tests run them and compare with the Spark job. These helpers spell out
the typed JSON reads once so every reference query reads payloads the same way.
"""

from __future__ import annotations


def j(text: str) -> str:
    """JSON value of a text column; NULL when it is not valid JSON."""
    return f"try_cast({text} AS JSON)"


def jtype(text: str, path: str) -> str:
    return f"json_type({j(text)}, '{path}')"


def jstr(text: str, path: str) -> str:
    return f"(CASE WHEN {jtype(text, path)} = 'VARCHAR' THEN {j(text)} ->> '{path}' END)"


def jint(text: str, path: str) -> str:
    return (f"(CASE WHEN {jtype(text, path)} IN ('BIGINT', 'UBIGINT') "
            f"THEN try_cast({j(text)} ->> '{path}' AS INTEGER) END)")


def jnum(text: str, path: str) -> str:
    return (f"(CASE WHEN {jtype(text, path)} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN try_cast({j(text)} ->> '{path}' AS DOUBLE) END)")


def jbool(text: str, path: str) -> str:
    return f"(CASE WHEN {jtype(text, path)} = 'BOOLEAN' THEN try_cast({j(text)} ->> '{path}' AS BOOLEAN) END)"


def jpresent(text: str, path: str) -> str:
    return f"coalesce({jtype(text, path)} NOT IN ('NULL'), false)"


def side(text: str = "data") -> str:
    a, b = jstr(text, "$.team.side"), jstr(text, "$.team_awarded.side")
    return (f"coalesce(CASE WHEN {a} IN ('HOME', 'AWAY') THEN {a} END, "
            f"CASE WHEN {b} IN ('HOME', 'AWAY') THEN {b} END)")


def player(text: str = "data", paths=("scorer", "player", "player_out", "fouled_player")) -> str:
    return "coalesce(" + ", ".join(jstr(text, f"$.{p}.player_id") for p in paths) + ")"


def first_copy(table: str = "match_events") -> str:
    """Earliest-received row per (match_id, event_id), ties by published_at nulls last."""
    return (f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY match_id, event_id "
            f"ORDER BY received_at, published_at NULLS LAST) AS _rn FROM {table}) WHERE _rn = 1)")


def distinct_events(table: str = "match_events") -> str:
    """One row per event_id (copies are identical)."""
    return (f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id "
            f"ORDER BY received_at) AS _rn FROM {table}) WHERE _rn = 1)")


MATCH_ORDER = "sequence_number ASC NULLS LAST, occurred_at, event_id"


def ms(later: str, earlier: str) -> str:
    """Difference of two timestamps in fractional milliseconds."""
    return f"((epoch_us({later}) - epoch_us({earlier})) / 1000.0)"
