"""Language identification with one Bloom filter for all languages.

Every language has a list of its frequent five-byte n-grams. The filter holds a bit mask
of languages per slot, so the masks of an n-gram's two slots, combined by AND, name all
languages that list it in one lookup. Per-language counts over the whole text, less the
hits expected by chance and relative to how much of its own text a language covers, decide.

The lists come from a sample of labelled documents, ``SAMPLE_DOCUMENTS`` per language at
most in expectation; prediction reads every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.bytetext import LOWER_ASCII, chunks, mix, row_sums
from pitchside.llm.corpus import held_out, materialise, table

SAMPLE_DOCUMENTS = 2_000
LISTED = 5_000
SLOT_BITS = 19
UNKNOWN = "und"

_code = np.arange(256)
# Letters and all bytes beyond ASCII count; everything else is a blank.
PLAIN = np.where((_code >= 128) | (LOWER_ASCII >= 97) & (LOWER_ASCII <= 122), LOWER_ASCII, 32).astype(np.uint64)


def ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All five-byte n-grams of each text with at most one blank in a row, and the bounds in them."""
    plain = PLAIN[data]
    size = max(len(plain) - 4, 0)
    gram = np.zeros(size, np.uint64)
    for k in range(5):
        gram |= plain[k:k + size] << np.uint64(8 * k)
    use = np.ones(size, bool)
    for k in range(4):
        use &= (plain[k:k + size] != 32) | (plain[k + 1:k + 1 + size] != 32)
    for b in bounds[1:-1]:
        use[max(b - 4, 0):b] = False
    return gram[use], np.concatenate([[0], np.cumsum(use)])[np.minimum(bounds, size)]


@dataclass
class LanguageFilter:
    """Slots of language masks (one row for each 64 languages), the share of a language's
    own n-grams it lists, and the chance of a false hit."""

    languages: list[str]
    slots: np.ndarray
    coverage: np.ndarray
    false_hits: np.ndarray

    def predict(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language of each text, and its share of the evidence."""
        gram, rows = ngrams(data, bounds)
        one, two = _slots(gram)
        evidence = np.zeros((len(bounds) - 1, len(self.languages)))
        for k in range(len(self.languages)):
            part = self.slots[k // 64]
            hits = row_sums(((part[one] & part[two]) >> np.uint64(k % 64) & np.uint64(1)).astype(np.int64), rows)
            real = (hits - np.diff(rows) * self.false_hits[k]) / (1 - self.false_hits[k])
            evidence[:, k] = np.maximum(real, 0) / self.coverage[k]
        total = evidence.sum(axis=1)
        return evidence.argmax(axis=1), np.where(total > 0, evidence.max(axis=1) / np.maximum(total, 1e-9), 0.0)


def _slots(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = mix(gram)
    return (h >> np.uint64(64 - SLOT_BITS)).astype(np.int64), (h & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def learn(df: DataFrame) -> LanguageFilter:
    """Build the filter from rows (doc_id, text, lang) with a language; languages are ordered
    by their number of documents, which also settles ties."""
    labelled = df.filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = sorted(labelled.groupBy("lang").count().collect(), key=lambda r: (-r["count"], r["lang"]))
    share = F.lit(0)
    for r in sizes:
        share = F.when(F.col("lang") == r["lang"], int(min(1.0, SAMPLE_DOCUMENTS / r["count"]) * (1 << 30))).otherwise(share)
    sample = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share).select("lang", "text")

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for start, end, data, bounds in chunks(batch.column(1)):
                gram, rows = ngrams(data, bounds)
                owner = np.repeat(langs[start:end], np.diff(rows))
                for lang in set(langs[start:end]):
                    values, n = np.unique(gram[owner == lang], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(values), pa.string()),
                                                      "gram": pa.array(values.astype(np.int64)), "n": pa.array(n)})

    counts = materialise(sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram")
                         .agg(F.sum("n").alias("n")))
    totals = dict(counts.groupBy("lang").agg(F.sum("n")).collect())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    listed = counts.withColumn("rank", rank).filter(F.col("rank") <= LISTED).collect()
    languages = [r["lang"] for r in sizes]
    slots = np.zeros((-(-len(languages) // 64) or 1, 1 << SLOT_BITS), np.uint64)
    coverage, false_hits = np.ones(len(languages)), np.zeros(len(languages))
    for k, lang in enumerate(languages):
        own = [(r["gram"], r["n"]) for r in listed if r["lang"] == lang]
        for slot in _slots(np.array([g for g, _ in own], np.uint64)):
            slots[k // 64, slot] |= np.uint64(1 << (k % 64))
        coverage[k] = max(sum(n for _, n in own), 1) / max(totals.get(lang, 1), 1)
        false_hits[k] = float(((slots[k // 64] >> np.uint64(k % 64)) & np.uint64(1)).mean()) ** 2
    return LanguageFilter(languages, slots, coverage, false_hits)


def predict(df: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1). Null texts, texts without a letter, and all
    texts if no language was learned are "und" with score 0."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def guess(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, _, data, bounds in chunks(texts):
            best, score = shared.value.predict(data, bounds)
            names += [shared.value.languages[b] for b in best]
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores or [[]]), pa.float64())],
                                          ["lang", "score"])

    if not model.languages:
        return df.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (df.withColumn("_guess", F.arrow_udf(guess, "lang string, score double")(text))
            .withColumn("lang_pred", F.when(has_letter, F.col("_guess.lang")).otherwise(UNKNOWN))
            .withColumn("score", F.when(has_letter, F.col("_guess.score")).otherwise(0.0)).drop("_guess"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document. A fifth of them is held out from learning."""
    documents = table(spark, tables_dir, "documents")
    model = learn(documents.filter(~held_out()).select("doc_id", "text", "lang"))
    return predict(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
