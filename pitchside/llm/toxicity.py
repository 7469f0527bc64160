"""Toxicity scores from a sparse linear model.

Features are hashed words and their stems, word pairs and pairs with one word between
them, present or absent. Logistic regression is fitted by FTRL-proximal: every coordinate has its
own learning rate, so rare insults learn fast, and an L1 penalty leaves only features
with lasting evidence. The weights are a fixed-size table, 4 MB to broadcast.

The model is fitted on a sample of labelled documents, ``SAMPLE_DOCUMENTS`` at most in
expectation, by one task; scoring reads every whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.bytetext import FOLDED_VALUES, chunks, mix, running_hash, span_hash, word_spans
from pitchside.llm.corpus import held_out, table

HASH_BITS = 20
SAMPLE_DOCUMENTS = 12_000
PASSES = 3
# Stems are the first bytes of longer words, so that inflected forms share evidence.
STEM_BYTES = (4, 5, 6)
# Distance of the two words of a pair: neighbours, and one word skipped.
GAPS = (1, 2)
LEARNING_RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 4.0, 0.0
TOXIC_FROM = 0.5

_code = np.arange(256)
# Words are runs of ASCII letters, digits and all characters beyond ASCII.
LETTER_OR_DIGIT = (_code >= 128) | ((_code >= 48) & (_code <= 57)) | ((_code | 32) >= 97) & ((_code | 32) <= 122)


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, and the text each belongs to; repeats included."""
    starts, ends, rows = word_spans(data, bounds, LETTER_OR_DIGIT)
    sums = running_hash(data, FOLDED_VALUES)
    word = span_hash(sums, starts, ends)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    found, owner = [word], [row]
    for length in STEM_BYTES:
        long = ends - starts > length
        stem = starts[long]
        found.append(span_hash(sums, stem, stem + length) + np.uint64(length))
        owner.append(row[long])
    for gap in GAPS:
        together = row[gap:] == row[:-gap]
        found.append(mix(word[:-gap] * np.uint64(3) + word[gap:] + np.uint64(gap))[together])
        owner.append(row[gap:][together])
    return (mix(np.concatenate(found)) >> np.uint64(64 - HASH_BITS)).astype(np.int64), np.concatenate(owner)


def fit_weights(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> np.ndarray:
    """Weights for distinct feature numbers per example and their 0/1 labels; the last weight is the bias."""
    size = (1 << HASH_BITS) + 1
    gradient_sum, squares = np.zeros(size), np.zeros(size)

    def weights(i):
        z, n = gradient_sum[i], squares[i]
        return np.where(np.abs(z) <= L1, 0.0,
                        -(z - np.sign(z) * L1) / ((SMOOTHING + np.sqrt(n)) / LEARNING_RATE + L2))

    order = np.random.default_rng(5)
    for _ in range(passes):
        for k in order.permutation(len(examples)):
            i, label = examples[k]
            w = weights(i)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            n = squares[i]
            gradient_sum[i] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / LEARNING_RATE * w
            squares[i] = n + error * error
    return weights(np.arange(size)).astype(np.float32)


def _fit_partition(batches):
    """One task's rows (text, toxic) to one row that holds the weights."""
    examples = []
    for batch in batches:
        labels = batch.column(1).to_pylist()
        for start, end, data, bounds in chunks(batch.column(0)):
            feature, owner = features(data, bounds)
            distinct = np.unique(owner << HASH_BITS | feature)
            cuts = np.searchsorted(distinct, np.arange(end - start + 1) << HASH_BITS)
            for k in range(end - start):
                own = distinct[cuts[k]:cuts[k + 1]] & ((1 << HASH_BITS) - 1)
                examples.append((np.append(own, 1 << HASH_BITS), labels[start + k]))
    yield pa.RecordBatch.from_pydict({"weights": pa.array([fit_weights(examples).tobytes()], pa.binary())})


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> np.ndarray:
    """Fit on a sample of ``documents`` (doc_id, text) with a label (doc_id, toxic).

    The sample is chosen by a hash of the id; null labels are left out. Without any
    label every weight is 0 and every score 0.5.
    """
    known = labels.filter(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample / max(known.count(), 1))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    # In one order whatever the partitions were, so that a rerun learns the same weights.
    fitted = rows.repartition(1).sortWithinPartitions(F.xxhash64("text"), "toxic").mapInArrow(_fit_partition, "weights binary").collect()
    return np.frombuffer(fitted[0][0], np.float32) if fitted else np.zeros((1 << HASH_BITS) + 1, np.float32)


def toxicity(spark: SparkSession, weights: np.ndarray, text: Column) -> Column:
    """Probability that a text is toxic, over the whole text (null counts as empty)."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        w = shared.value
        total = np.full(len(texts), float(w[-1]))
        for start, end, data, bounds in chunks(texts):
            feature, owner = features(data, bounds)
            known = w[feature] != 0
            distinct = np.unique(owner[known] << HASH_BITS | feature[known])
            total[start:end] += np.bincount(distinct >> HASH_BITS, w[distinct & ((1 << HASH_BITS) - 1)], end - start)
        return pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))

    return score(text)


def learned_weights(spark: SparkSession, tables_dir: str) -> np.ndarray:
    """Weights from the labelled documents that are not held out."""
    labels = table(spark, tables_dir, "labels").filter(~held_out())
    return fit(table(spark, tables_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document and whether it counts as toxic (from 0.5 on)."""
    score = toxicity(spark, learned_weights(spark, tables_dir), F.col("text"))
    scored = table(spark, tables_dir, "documents").select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
