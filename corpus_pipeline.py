"""Training-corpus pipeline: from raw documents to a mixed, segmented training set.

``STAGES`` are applied in order, each to everything the one before kept:

1. documents that the quality rules reject go;
2. toxic documents go;
3. of each group of near duplicates, one document stays;
4. sources are mixed to their target weights (a document may come twice);
5. texts become subword pieces.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import jaccard, mixing, pieces, quality, toxicity
from pitchside.llm.corpus import held_out, table, word_count
from pitchside.session import checkpoint_root


def _with_key(docs: DataFrame) -> DataFrame:
    """Rows under a key of id and text, so that missing or repeated ids do no harm.
    Rows equal in both are one document."""
    return docs.select(F.xxhash64("doc_id", "text").alias("_key"), F.struct("*").alias("_row"))


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the base test or are probably junk; null texts fail."""
    keyed = _with_key(docs)
    good = quality.judge(keyed.select("_key", "_row.text")).filter("kept").select("_key")
    return keyed.join(good, "_key", "left_semi").select("_row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more."""
    weights = toxicity.fit(docs, table(spark, tables_dir, "labels").filter(~held_out()))
    return docs.filter(toxicity.toxicity(spark, weights, F.col("text")) < toxicity.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group. Texts without words link with nothing."""
    keyed = _with_key(docs)
    groups = jaccard.near_duplicates(keyed.select("_key", "_row.text"), key="_key")
    first = groups.filter(F.col("_key") == F.col("component_id")).select("_key").distinct()
    return keyed.join(first, "_key").dropDuplicates(["_key"]).select("_row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, one partition per output shard, shuffled inside."""
    keyed = _with_key(docs)
    sizes = keyed.select("_key", F.col("_row.source").alias("source"), word_count(F.col("_row.text")).alias("size"))
    copies = mixing.mix_sources(sizes, key="_key").filter("pass IS NOT NULL").select("_key", "shard", "slot_key")
    return (keyed.dropDuplicates(["_key"]).join(copies, "_key")
            .repartition(mixing.OUTPUT_SHARDS, "shard").sortWithinPartitions("shard", "slot_key").select("_row.*"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's sampled subword pieces."""
    return pieces.encode(docs, pieces.default_model())


STAGES = [
    ("quality rules", keep_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("subword pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result but the last is written below
    ``spark.checkpoint.dir`` and read back, so a lost executor repeats one stage at most."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, tables_dir)
        if number < len(STAGES):
            path = f"{folder}/{number}"
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
