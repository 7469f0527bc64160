"""Mix sources to target weights.

Each source has a quota of words. A source below its quota repeats whole passes
over its documents; the rest of the quota is a partial pass. For it, the source's
documents stand in a seeded random order cut into blocks, so a run of blocks is a
random sample, and any two runs are disjoint.

A splitting tree deals the drawn blocks of all sources to the output shards: each
node splits its counts per source between its two halves by one multivariate
hypergeometric draw, as if all blocks had been shuffled and cut in two. Every
shard gets its exact count, the expected blend of sources, and blocks no other
shard has. Rows are then shuffled inside their shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.corpus import materialise, numbered, table, word_count

OUTPUT_SHARDS = 16
BLOCK_ROWS = 256
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_PASSES = 2.0


def quotas(sizes: list[int], weights: list[float], total: float, most: float = MOST_PASSES) -> list[float]:
    """Split ``total`` by weight; no source gets more than ``most`` times its size,
    and what it can't take goes to the others by weight."""
    result, open_, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0], total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        if not full:
            for i in open_:
                result[i] = weights[i] * unit
            break
        for i in full:
            result[i] = most * sizes[i]
            left -= result[i]
        open_ = [i for i in open_ if i not in full]
    return result


def split_blocks(counts: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Deal ``counts`` blocks per source to shards: one row of counts for each shard."""
    if shards == 1:
        return counts[None, :]
    low = shards // 2
    drawn = np.zeros_like(counts)
    left_draws, left_blocks = int(counts.sum()) * low // shards, int(counts.sum())
    for i, n in enumerate(counts.tolist()):
        others = left_blocks - n
        if n and left_draws:
            # The generator takes populations below 10^9; beyond, the normal limit is exact to rounding.
            if left_blocks < 10**9:
                drawn[i] = random.hypergeometric(n, others, left_draws)
            else:
                p = left_draws / left_blocks
                spread = np.sqrt(n * p * (1 - p) * others / left_blocks)
                drawn[i] = min(n, left_draws, max(0, left_draws - others, round(random.normal(n * p, spread))))
        left_draws -= int(drawn[i])
        left_blocks = others
    return np.vstack([split_blocks(drawn, low, random), split_blocks(counts - drawn, shards - low, random)])


def mix_sources(df: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size",
                weights: tuple = WEIGHTS, share: float = SHARE, shards: int = OUTPUT_SHARDS,
                seed: int = 23) -> DataFrame:
    """One row for each copy the mix takes: the input's columns with ``pass``, ``shard``
    and ``slot_key`` (rows sorted by it are shuffled within their shard), and each
    source's ``source_size`` and ``target``.

    Sources take ``weights`` in turn, in code point order with null last, and share
    ``share`` times all sizes. Documents of size 0 count towards nothing: they are in
    each whole pass and in the partial pass where their block is. Sources (not rows)
    pass the driver: one row of counts each, as many as there are weights to set.
    Reruns give the same mix; rows equal in key and size are interchangeable.
    """
    draw = F.xxhash64(F.lit(seed), F.col(key), F.col(size))
    slim = df.select(F.col(key).alias("_key"), F.col(source).alias("_source"), F.col(size).alias("_size"),
                     draw.alias("_draw"))
    rows = numbered(slim, F.col("_source").asc_nulls_last(), F.col("_draw"), F.col("_key"), F.col("_size"))
    found = rows.groupBy("_source").agg(F.sum("_size").alias("size"), F.min("row_no").alias("first"),
                                        F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r["_source"] is None, (r["_source"] or "").encode()))
    sizes = [int(r["size"] or 0) for r in found]
    targets = quotas(sizes, [weights[i % len(weights)] for i in range(len(found))], share * sum(sizes))
    whole = [int(t // s) if s else 0 for t, s in zip(targets, sizes)]
    facts = df.sparkSession.createDataFrame(
        [(r["_source"], r["first"], s, float(t), w, float(t - w * s))
         for r, s, t, w in zip(found, sizes, targets, whole)],
        "_of string, first long, source_size long, target double, whole int, rest double")
    placed = (rows.join(F.broadcast(facts), F.col("_source").eqNullSafe(F.col("_of")))
              .withColumn("_block", F.floor((F.col("row_no") - F.col("first")) / BLOCK_ROWS)))

    # The partial pass takes a source's blocks in order until its rest is reached; in
    # the last block, the documents before that point.
    blocks = placed.groupBy("_source", "_block", "rest").agg(F.sum("_size").alias("words"))
    before = F.coalesce(F.sum("words").over(Window.partitionBy("_source").orderBy("_block")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = materialise(blocks.withColumn("before", before).filter(F.col("before") < F.col("rest"))
                         .select(F.col("_source").alias("_block_of"), F.col("_block").alias("_taken_block"), "before"))
    drawn = {r["_block_of"]: r["n"] for r in blocks.groupBy("_block_of").agg(F.count("*").alias("n")).collect()}
    random = np.random.default_rng(seed)

    def dealt(counts: list[int]) -> list[list[int]]:
        """Per source, the first block of each shard's run, and the end of the last."""
        table_ = split_blocks(np.array(counts, np.int64), shards, random)
        return np.vstack([np.zeros(len(counts), np.int64), np.cumsum(table_, axis=0)]).T.tolist()

    part_runs = dealt([drawn.get(r["_source"], 0) for r in found]) if found else []
    full_runs = dealt([-(-r["n"] // BLOCK_ROWS) for r in found]) if found else []
    runs = df.sparkSession.createDataFrame([(r["_source"], a, b) for r, a, b in zip(found, part_runs, full_runs)],
                                           "_run_of string, part_runs array<long>, full_runs array<long>")

    def shard_of(runs_: str):
        return F.size(F.filter(runs_, lambda end: end <= F.col("_block"))) - 1

    inner = F.coalesce(F.sum("_size").over(Window.partitionBy("_source", "_block").orderBy("row_no")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = (placed.withColumn("_inner", inner)
              .join(blocks, F.col("_source").eqNullSafe(F.col("_block_of")) & (F.col("_block") == F.col("_taken_block")), "left")
              .join(F.broadcast(runs), F.col("_source").eqNullSafe(F.col("_run_of")))
              .withColumn("_part", F.coalesce(F.col("before") + F.col("_inner") + F.col("_size") / 2 < F.col("rest"),
                                              F.lit(False))))
    passes = F.concat(F.when(F.col("whole") > 0, F.sequence(F.lit(1), "whole")).otherwise(F.array().cast("array<int>")),
                      F.when(F.col("_part"), F.array(F.lit(0))).otherwise(F.array().cast("array<int>")))
    return (placed.withColumn("pass", F.explode_outer(passes))
            .withColumn("shard", F.when(F.col("pass") == 0, shard_of("part_runs"))
                        .when(F.col("pass") > 0, (shard_of("full_runs") + F.col("pass") - 1) % shards).cast("int"))
            .withColumn("slot_key", F.xxhash64(F.lit(seed), F.col("pass"), F.col("row_no")))
            .select(F.col("_key").alias(key), F.col("_source").alias(source), F.col("_size").alias(size), "row_no",
                    "source_size", "target", "pass", "shard", "slot_key"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document, in words with repeats, beside its source's
    size and target. ``shards`` lists where its copies go."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return (mix_sources(documents).groupBy("row_no")
            .agg(F.first("doc_id").alias("doc_id"), F.first("size").alias("size"),
                 F.first("source_size").alias("source_size"), F.first("target").alias("target"),
                 (F.count("pass") * F.first("size")).alias("taken"), F.sort_array(F.collect_list("shard")).alias("shards"))
            .drop("row_no"))
