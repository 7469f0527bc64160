"""Distributed quantiles.

``exact_percentiles`` returns the same values as ``percentile`` (linear
interpolation between closest ranks: the p-th value sits at rank 1 + p*(n-1) of
the ascending list) without gathering a group's values in one buffer. It works
in two refinement levels:

1. a histogram of fixed-width buckets per group (a combinable count, so each
   task pre-aggregates before the shuffle), scanned per group to find the
   bucket that holds each needed rank;
2. only the rows in those buckets are opened again and counted per distinct
   value; the values are microsecond-derived milliseconds, so a 1 ms bucket
   holds at most a thousand distinct values and the final scan is small.

Memory per task stays bounded however large a group grows, which matters when
one event type or one match carries a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, groups: list[str], value: Column | str, probs: dict[str, float],
                      bucket_width: float = 1.0) -> DataFrame:
    """One row per group with a column per entry of ``probs`` and ``_n`` (values counted).

    Null values are ignored; groups with no value are absent.
    """
    val = F.col(value) if isinstance(value, str) else value
    v = df.select(*groups, val.cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    v = v.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)))

    # Level 1: bucket counts, running counts per group, and the buckets that hold
    # a needed rank (floor and ceiling of 1 + p (n - 1) for each p).
    by_bucket = Window.partitionBy(*groups).orderBy("_b")
    hist = (v.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_c"))
            .withColumn("_before", F.coalesce(F.sum("_c").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                                              F.lit(0)))
            .withColumn("_n", F.sum("_c").over(Window.partitionBy(*groups))))

    def ranks(p):
        h = F.lit(1.0) + F.lit(float(p)) * (F.col("_n") - F.lit(1))
        return F.floor(h), F.ceil(h), h - F.floor(h)

    def holds(lo, hi):
        return lambda r: (r > lo) & (r <= hi)

    needed = F.lit(False)
    for p in probs.values():
        lo, hi, _ = ranks(p)
        inside = holds(F.col("_before"), F.col("_before") + F.col("_c"))
        needed = needed | inside(lo) | inside(hi)
    located = hist.filter(needed).select(*groups, "_b", "_before", "_n")

    # Level 2: distinct values and their counts inside the located buckets only.
    opened = v.join(located.select(*groups, "_b"), on=[*groups, "_b"], how="left_semi")
    counts = (opened.groupBy(*groups, "_b", "_v").agg(F.count(F.lit(1)).alias("_c2"))
              .join(located, on=[*groups, "_b"]))
    by_value = Window.partitionBy(*groups, "_b").orderBy("_v")
    counts = (counts.withColumn("_lo_rank", F.col("_before") + F.coalesce(
        F.sum("_c2").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_hi_rank", F.col("_lo_rank") + F.col("_c2")))

    # Each value covers ranks (_lo_rank, _hi_rank]; read the needed ranks per group.
    aggs = [F.first("_n").alias("_n")]
    for name, p in probs.items():
        lo, hi, frac = ranks(p)
        cover = holds(F.col("_lo_rank"), F.col("_hi_rank"))
        aggs += [F.max(F.when(cover(lo), F.col("_v"))).alias(f"{name}_lo"),
                 F.max(F.when(cover(hi), F.col("_v"))).alias(f"{name}_hi"),
                 F.first(frac).alias(f"{name}_frac")]
    res = counts.groupBy(*groups).agg(*aggs)
    return res.select(*groups, *[(F.col(f"{n}_lo") + F.col(f"{n}_frac") * (F.col(f"{n}_hi") - F.col(f"{n}_lo"))).alias(n)
                                 for n in probs], "_n")


def histogram_quantile(bucket_counts: DataFrame, groups: list[str], bounds: tuple[float, ...],
                       probs: dict[str, float], inf_value: float) -> DataFrame:
    """Quantiles interpolated inside cumulative histogram buckets.

    ``bucket_counts`` has ``groups``, ``_bucket`` (index into ``bounds``; the
    index ``len(bounds)`` is +Inf) and ``_c``. For quantile q the rank is q*total;
    the first bucket whose cumulative count reaches it is chosen; the +Inf bucket
    gives ``inf_value``; otherwise lower + (upper - lower) * (rank - below) / count.
    """
    upper = F.element_at(F.array(*[F.lit(float(b)) for b in bounds]), F.col("_bucket") + 1)
    lower = F.when(F.col("_bucket") == 0, F.lit(0.0)).otherwise(
        F.element_at(F.array(*[F.lit(float(b)) for b in bounds]), F.greatest(F.col("_bucket"), F.lit(1))))
    w = Window.partitionBy(*groups).orderBy("_bucket")
    h = (bucket_counts
         .withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("_below", F.col("_cum") - F.col("_c"))
         .withColumn("_total", F.sum("_c").over(Window.partitionBy(*groups)))
         .withColumn("_upper", F.when(F.col("_bucket") < len(bounds), upper))
         .withColumn("_lower", lower))
    aggs = []
    for name, q in probs.items():
        rank = F.lit(float(q)) * F.col("_total")
        est = F.when(F.col("_upper").isNull(), F.lit(float(inf_value))).otherwise(
            F.col("_lower") + (F.col("_upper") - F.col("_lower")) * (rank - F.col("_below")) / F.col("_c"))
        # First bucket (smallest index) whose cumulative count reaches the rank.
        aggs.append(F.min_by(est, F.when(F.col("_cum") >= rank, F.col("_bucket"))).alias(name))
    return h.groupBy(*groups).agg(F.first("_total").alias("total"), *aggs)
