"""Reproducible shuffle of a table into equal shards.

Rows are numbered in key order and a Feistel network permutes the numbers. The
network works on the smallest even number of bits that holds all numbers; results
beyond the last row are permuted again until they fall inside ("cycle walking"),
which keeps it a permutation. A row's place in the shuffled order is therefore a
formula of its number, the table's size and the seed: shard and slot need no
second shuffle, and ``Permutation.invert`` finds the row behind any slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.bytetext import mix
from pitchside.llm.corpus import numbered, table

SHARDS = 16
ROUNDS = 6


class Permutation:
    """A seeded permutation of 0 .. size - 1."""

    def __init__(self, size: int, seed: int):
        self.size = size
        self.half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
        self.mask = (np.uint64(1) << self.half) - np.uint64(1)
        self.keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(1_000_003))

    def _forward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys:
            left, right = right, left ^ (mix(right ^ key) & self.mask)
        return left << self.half | right

    def _backward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys[::-1]:
            left, right = right ^ (mix(left ^ key) & self.mask), left
        return left << self.half | right

    def _walk(self, numbers, step) -> np.ndarray:
        out = step(np.asarray(numbers, np.uint64))
        outside = np.flatnonzero(out >= self.size)
        while len(outside):
            out[outside] = step(out[outside])
            outside = outside[out[outside] >= self.size]
        return out.astype(np.int64)

    def apply(self, numbers) -> np.ndarray:
        return self._walk(numbers, self._forward)

    def invert(self, places) -> np.ndarray:
        return self._walk(places, self._backward)


def shuffled(df: DataFrame, size: int, seed: int, number: str = "row_no", place: str = "place") -> DataFrame:
    """Add each row's place in the shuffled order of ``size`` numbered rows."""
    permutation = Permutation(size, seed)

    @F.pandas_udf("long")
    def place_of(numbers: pd.Series) -> pd.Series:
        return pd.Series(permutation.apply(numbers.to_numpy()))

    return df.withColumn(place, place_of(number))


def shard_rows(df: DataFrame, *order, shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards differ by one row at most. ``order`` must tell rows apart for the
    result to repeat; rows equal in it are interchangeable. Null keys sort first.
    An empty table stays empty, and columns named like the added ones are replaced.
    """
    rows = numbered(df, *order)
    return (shuffled(rows, max(rows.count(), 1), seed)
            .withColumn("shard", (F.col("place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("place") / shards).cast("long"))
            .drop("row_no", "place"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot in a shuffled 16-shard layout with equal row counts.

    ``size`` is what the document takes in a shard file (UTF-8 bytes and a line
    end), ``text_crc32`` lets a reader check the text behind a slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(documents, F.col("doc_id"), F.col("text_crc32"), F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
