"""Reading the corpus tables and materialising intermediate results."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it below ``spark.checkpoint.dir``.

    Later readers see the same rows even if executors are lost. Only a session
    that names no checkpoint folder (a local run) gets a temporary one. The shuffle
    files behind the result are freed at once, since nobody reads them again.
    """
    settings, context = df.sparkSession.conf, df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        root = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="pitchside-checkpoints-"))
    before = settings.get(FREE_SHUFFLES, "false")
    settings.set(FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # the new plan takes up the setting
    finally:
        settings.set(FREE_SHUFFLES, before)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def word_count(text: Column) -> Column:
    """Number of words between blanks (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``row_no``, 0 to n - 1 in the given order, without a single-task window.

    Rows are range-partitioned and sorted; a row's number is its place in its
    partition plus the sizes of the partitions before. The result is materialised
    since the partition bounds come from a sample. One row per partition
    (never more than ``spark.sql.shuffle.partitions``) passes the driver.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = materialise(df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                         .withColumn("_place", F.monotonically_increasing_id()))
    part, place = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()
    counts = {r["part"]: r["n"] for r in sizes}
    starts, before = [], 0
    for p in range(max(counts, default=0) + 1):
        starts.append(f"{before}L")
        before += counts.get(p, 0)
    offsets = F.expr(f"array({', '.join(starts)})")
    return placed.withColumn("row_no", place + F.get(offsets, part.cast("int"))).drop("_place")
