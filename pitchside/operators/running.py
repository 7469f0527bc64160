"""Running (prefix) computations over an ordered key without one task per key.

A window ``partitionBy(match_id).orderBy(...)`` puts a whole match into one
task, and one heavily covered match can hold a large share of all rows. This
module computes the same running values in two levels instead:

1. rows are cut into chunks of a bounded number of consecutive positions
   (``chunk`` must be non-decreasing in the sort order within a key); each
   chunk gets local running values from a window over ``(key, chunk)``;
2. a per-chunk summary (a few numbers per chunk) is scanned with a window over
   the key alone, which is small, giving each chunk the values carried in from
   all earlier chunks;
3. the carried values are joined back to the rows by ``(key, chunk)`` and
   combined with the local ones.

Supported running values: sums (also counts), sums floored at zero (a score that
never drops below 0, computed as ``s - least(0, min prefix s)``), maxima, the
last non-null value so far, and the previous row's value.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Positions per chunk for integer order keys (sequence numbers).
SEQUENCE_CHUNK = 1 << 16
# Seconds per chunk for time order keys.
TIME_CHUNK_SECONDS = 600
# Chunks for rows without a sequence number sort after every numbered chunk.
NULL_SEQUENCE_CHUNK_BASE = 1 << 40


def match_order_chunk(seq: Column, ts: Column) -> Column:
    """Chunk id consistent with the order (sequence nulls last, then time)."""
    return (F.when(seq.isNotNull(), F.floor(seq / F.lit(SEQUENCE_CHUNK)))
            .otherwise(F.lit(NULL_SEQUENCE_CHUNK_BASE)
                       + F.floor(F.unix_micros(ts) / F.lit(TIME_CHUNK_SECONDS * 1_000_000))))


def time_order_chunk(ts: Column) -> Column:
    """Chunk id for an order that starts with a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(TIME_CHUNK_SECONDS * 1_000_000))


@dataclass
class Scan:
    """Running values to compute: ``{output_name: input Column}`` per kind."""
    sums: dict = field(default_factory=dict)
    floored: dict = field(default_factory=dict)
    lasts: dict = field(default_factory=dict)
    maxes: dict = field(default_factory=dict)
    previous: dict = field(default_factory=dict)
    row_number: str | None = None


def prefix_scan(df: DataFrame, keys: list[str], order: list[Column], chunk: Column, scan: Scan) -> DataFrame:
    """Add the running values of ``scan`` to every row of ``df``.

    ``order`` is the total order within a key; ``chunk`` a chunk id that never
    decreases along it. Running values include the current row.
    """
    before_cols = set(df.columns)
    d = df.withColumn("_chunk", chunk).repartition(*keys, "_chunk")
    sums = dict(scan.sums)
    if scan.row_number:
        sums[scan.row_number] = F.lit(1)
    inputs = {}
    every = (list(sums.items()) + list(scan.floored.items()) + list(scan.lasts.items()) + list(scan.maxes.items())
             + list(scan.previous.items()))
    for i, (name, c) in enumerate(every):
        inputs[name] = f"_in{i}"
        d = d.withColumn(f"_in{i}", c)

    local = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_lrn", F.row_number().over(local))
    for name in list(sums) + list(scan.floored):
        d = d.withColumn(f"_ls_{inputs[name]}", F.sum(inputs[name]).over(upto))
    for name in scan.floored:
        d = d.withColumn(f"_lm_{inputs[name]}", F.min(f"_ls_{inputs[name]}").over(upto))
    for name in scan.lasts:
        d = d.withColumn(f"_ll_{inputs[name]}", F.last(inputs[name], ignorenulls=True).over(upto))
    for name in scan.maxes:
        d = d.withColumn(f"_lx_{inputs[name]}", F.max(inputs[name]).over(upto))
    for name in scan.previous:
        d = d.withColumn(f"_lp_{inputs[name]}", F.lag(inputs[name], 1).over(local))

    # One summary row per chunk.
    aggs = []
    for name in list(sums) + list(scan.floored):
        aggs.append(F.sum(inputs[name]).alias(f"_tot_{inputs[name]}"))
    for name in scan.floored:
        aggs.append(F.min(f"_ls_{inputs[name]}").alias(f"_mn_{inputs[name]}"))
    for name in scan.lasts:
        c = inputs[name]
        aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_lrn"))).alias(f"_cl_{c}"))
    for name in scan.maxes:
        aggs.append(F.max(inputs[name]).alias(f"_cx_{inputs[name]}"))
    for name in scan.previous:
        aggs.append(F.max_by(F.col(inputs[name]), F.col("_lrn")).alias(f"_ce_{inputs[name]}"))
    summary = d.groupBy(*keys, "_chunk").agg(*aggs)

    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    for name in list(sums) + list(scan.floored):
        c = inputs[name]
        summary = summary.withColumn(f"_off_{c}", F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)))
    for name in scan.floored:
        c = inputs[name]
        summary = summary.withColumn(f"_pm_{c}", F.min(F.col(f"_off_{c}") + F.col(f"_mn_{c}")).over(before))
    for name in scan.lasts:
        c = inputs[name]
        summary = summary.withColumn(f"_pl_{c}", F.last(f"_cl_{c}", ignorenulls=True).over(before))
    for name in scan.maxes:
        c = inputs[name]
        summary = summary.withColumn(f"_px_{c}", F.max(f"_cx_{c}").over(before))
    for name in scan.previous:
        c = inputs[name]
        summary = summary.withColumn(f"_pe_{c}", F.last(f"_ce_{c}").over(before))
    carried = [f"_off_{inputs[n]}" for n in list(sums) + list(scan.floored)]
    carried += [f"_pm_{inputs[n]}" for n in scan.floored] + [f"_pl_{inputs[n]}" for n in scan.lasts]
    carried += [f"_px_{inputs[n]}" for n in scan.maxes] + [f"_pe_{inputs[n]}" for n in scan.previous]
    summary = summary.select(*keys, "_chunk", *carried)

    out = d.join(summary, on=[*keys, "_chunk"], how="inner")
    for name in sums:
        c = inputs[name]
        out = out.withColumn(name, F.col(f"_off_{c}") + F.col(f"_ls_{c}"))
    for name in scan.floored:
        c = inputs[name]
        s = F.col(f"_off_{c}") + F.col(f"_ls_{c}")
        low = F.least(F.coalesce(F.col(f"_pm_{c}"), F.lit(0)), F.col(f"_off_{c}") + F.col(f"_lm_{c}"), F.lit(0))
        out = out.withColumn(name, s - low)
    for name in scan.lasts:
        c = inputs[name]
        out = out.withColumn(name, F.coalesce(F.col(f"_ll_{c}"), F.col(f"_pl_{c}")))
    for name in scan.maxes:
        c = inputs[name]
        out = out.withColumn(name, F.greatest(F.col(f"_lx_{c}"), F.col(f"_px_{c}")))
    for name in scan.previous:
        c = inputs[name]
        out = out.withColumn(name, F.when(F.col("_lrn") == 1, F.col(f"_pe_{c}")).otherwise(F.col(f"_lp_{c}")))
    outputs = set(sums) | set(scan.floored) | set(scan.lasts) | set(scan.maxes) | set(scan.previous)
    return out.drop(*[c for c in out.columns if c not in before_cols and c not in outputs])
