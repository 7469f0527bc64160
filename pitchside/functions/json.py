"""Typed access to JSON payload text through Spark's Variant type.

Payloads arrive as JSON text and are untrusted: they may be cut short, carry
numbers written as text, or explicit nulls. ``try_parse_json`` turns the text
into a Variant once per row; the helpers below then read a path only when the
JSON value there has the expected JSON type, so ``"37"`` is not an integer and
an explicit ``null`` reads as null. All of it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON number kinds as reported by schema_of_variant for values parsed from text.
_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: Column | str) -> Column:
    """JSON text to Variant; null when the text is null or not valid JSON."""
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def with_parsed(df, text: str, name: str = "_payload"):
    """Add the parsed Variant of ``text`` as a column and return (df, column).

    A projected Variant is computed once per row; an inline ``parse`` can be
    evaluated again by every path read that uses it. Drop the column before any
    shuffle so Variants are never exchanged.
    """
    return df.withColumn(name, parse(text)), F.col(name)


def once(df, name: str, value: Column):
    """Add ``value`` as a column that is computed once per row.

    It comes out of a one-element generator: a filter on a generated column stays
    above it, so the optimizer cannot push the filter down and compute the value
    again for the filter and for every later read.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def extract(df, text: str, fields: dict):
    """Add typed payload fields ``{name: builder(v)}`` read from one parse of ``text``.

    The fields come out of a one-element generator, so a later filter on them
    stays above it: the optimizer cannot push the filter down and inline the
    parse into every path read.
    """
    parsed, v = with_parsed(df, text, "_extract_payload")
    row = F.struct(*[build(v).alias(name) for name, build in fields.items()])
    return parsed.select(*df.columns, F.explode(F.array(row)).alias("_fields")).select(*df.columns, "_fields.*")


def _at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def kind(v: Column, path: str = "$") -> Column:
    """JSON kind of the value at ``path``: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>; null when absent."""
    return F.schema_of_variant(v if path == "$" else _at(v, path))


def is_object(v: Column, path: str = "$") -> Column:
    return F.try_variant_get(v, path, "map<string,variant>").isNotNull()


def is_present(v: Column, path: str) -> Column:
    """The key exists and its value is not JSON null. Any other value has a text."""
    return F.try_variant_get(v, path, "string").isNotNull()


def string(v: Column, path: str) -> Column:
    """Value at ``path`` when it is a JSON string, else null."""
    return F.when(kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def integer(v: Column, path: str) -> Column:
    """Value at ``path`` when it is a JSON integer that fits an int, else null."""
    return F.when(kind(v, path).isin(*_INTEGER_KINDS), F.try_variant_get(v, path, "int"))


def is_integer(v: Column, path: str) -> Column:
    return F.coalesce(kind(v, path).isin(*_INTEGER_KINDS), F.lit(False))


def number(v: Column, path: str) -> Column:
    """Value at ``path`` as a double when it is any JSON number, else null."""
    k = kind(v, path)
    is_num = k.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    return F.when(is_num, F.try_variant_get(v, path, "double"))


def boolean(v: Column, path: str) -> Column:
    return F.when(kind(v, path) == "BOOLEAN", F.try_variant_get(v, path, "boolean"))


def first_string(v: Column, paths) -> Column:
    """First non-null JSON string among ``paths``."""
    return F.coalesce(*[string(v, p) for p in paths])


def side(v: Column) -> Column:
    """The team side an event belongs to: data.team.side, else data.team_awarded.side,
    accepted only when it is exactly HOME or AWAY."""
    def ok(p):
        s = string(v, p)
        return F.when(s.isin("HOME", "AWAY"), s)
    return F.coalesce(ok("$.team.side"), ok("$.team_awarded.side"))


# Payload paths that name the player an event is about, in lookup order.
PLAYER_PATHS = ("$.scorer.player_id", "$.player.player_id", "$.player_out.player_id",
                "$.fouled_player.player_id")


def player_id(v: Column, paths=PLAYER_PATHS) -> Column:
    return first_string(v, paths)
