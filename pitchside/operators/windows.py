"""Event-time tumbling windows and window-over-window trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the tumbling window of ``seconds`` that holds ``ts``, aligned to
    the epoch (so to whole UTC minutes); a row exactly on a boundary opens the
    next window."""
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros) * micros)


def sliding_starts(ts: Column, width_s: int, slide_s: int) -> Column:
    """Array of the starts of every window [start, start + width) that holds ``ts``,
    starts on multiples of ``slide_s``."""
    us = F.unix_micros(ts)
    slide = F.lit(slide_s * 1_000_000)
    last = F.floor(us / slide) * slide
    first = F.floor((us - F.lit(width_s * 1_000_000)) / slide) * slide + slide
    return F.transform(F.sequence(first, last, slide), lambda s: F.timestamp_micros(s))


def share(part: Column, other: Column) -> Column:
    total = part + other
    return F.when(total > 0, part / total)


def shift_since_previous(df: DataFrame, keys: list[str], order: str, value: str) -> Column:
    """``value`` minus the latest earlier non-null ``value`` of the same key; null
    when there is none or ``value`` is null. Runs over window rows, one per
    (key, window), which stay few per key."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.col(value), ignorenulls=True).over(w)
    return F.col(value) - prev


# Rows of a key are cut apart at the borders of so many microseconds.
SEGMENT_US = 60_000_000


def quiet_segments(df: DataFrame, keys: list[str], time: str, reach: Column) -> DataFrame:
    """Add ``segment``: parts of a key that an ordered fold can take separately.

    ``time`` orders the rows and ``reach`` is the latest time that a row can have an effect
    on, both in microseconds. A new segment starts with every minute whose first row no
    earlier row reaches. Keys must not be null. Only one row per key and minute is ordered
    by key, so the rows of a busy key stay spread out.
    """
    rows = df.withColumn("_minute", F.floor(F.col(time) / F.lit(SEGMENT_US))).withColumn("_reach", reach)
    minutes = rows.groupBy(*keys, "_minute").agg(F.min(time).alias("_first"), F.max("_reach").alias("_last"))
    order = Window.partitionBy(*keys).orderBy("_minute")
    before = F.max("_last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    minutes = minutes.withColumn("_quiet", F.coalesce(F.col("_first") > before, F.lit(True)).cast("long"))
    segments = minutes.select(*keys, "_minute", F.sum("_quiet").over(order).alias("segment"))
    return rows.join(segments, [*keys, "_minute"]).drop("_minute", "_reach")
