"""Find licence statements by a positional index of rare words.

Each licence phrase is indexed under its rarest word, measured on the corpus. A text is
searched for these few words only; where one stands, the phrase's other words must stand
at their places relative to it. Some phrases count only if a second, mandatory phrase
occurs in the same text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.bytetext import chunks, word_hash, words
from pitchside.llm.corpus import table
from pitchside.llm.toxicity import LETTER_OR_DIGIT

# Phrases that name a licence, with its label.
BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Further phrases: label, and a phrase that must occur as well (or none).
MORE = {
    "gnu lesser general public license": ("lgpl", ""),
    "gnu affero general public license": ("agpl", ""),
    "mozilla public license": ("mpl", ""),
    "eclipse public license": ("epl", ""),
    "bsd license": ("bsd", ""),
    "isc license": ("isc", ""),
    "cc by sa": ("cc-by-sa", ""),
    "cc by nc": ("cc-by-nc", ""),
    "creative commons attribution": ("cc-by", ""),
    "permission is hereby granted free of charge": ("mit", "the above copyright notice"),
    "redistribution and use in source and binary forms": ("bsd", "this list of conditions"),
}
PHRASES = [*BASE, *MORE, *sorted({must for _, must in MORE.values() if must})]
VOCABULARY = sorted({word for phrase in PHRASES for word in phrase.split()})


def _known_words(data, bounds):
    """Vocabulary number of every word of the texts (-1: none), and each text's bounds."""
    hashes = np.array([word_hash(w) for w in VOCABULARY])
    order = np.argsort(hashes)
    found, rows = words(data, bounds, LETTER_OR_DIGIT)
    at = np.minimum(np.searchsorted(hashes[order], found), len(order) - 1)
    return np.where(hashes[order][at] == found, order[at], -1), rows


def rarity(texts: DataFrame) -> dict[str, float]:
    """Inverse document frequency of the licence vocabulary over all texts."""
    def count(batches):
        total = np.zeros(len(VOCABULARY) + 1, np.int64)
        for batch in batches:
            for _, _, data, bounds in chunks(batch.column(0)):
                known, rows = _known_words(data, bounds)
                at = np.flatnonzero(known >= 0)
                text = np.searchsorted(rows, at, "right")
                total[:-1] += np.bincount(np.unique(text * len(VOCABULARY) + known[at]) % len(VOCABULARY),
                                          minlength=len(VOCABULARY))
                total[-1] += len(rows) - 1
        yield pa.RecordBatch.from_pydict({"word": pa.array(range(len(total)), pa.int32()), "n": pa.array(total)})

    n = dict(texts.mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n")).collect())
    texts_ = n.get(len(VOCABULARY), 0)
    return {w: float(np.log((texts_ + 1) / (n.get(i, 0) + 0.5))) for i, w in enumerate(VOCABULARY)}


def find_phrases(data: np.ndarray, bounds: np.ndarray, idf: dict[str, float]):
    """Word counts of the texts, and per phrase the texts and word places where it stands."""
    known, rows = _known_words(data, bounds)
    at = np.flatnonzero(known >= 0)
    text = np.searchsorted(rows, at, "right") - 1
    number = {w: i for i, w in enumerate(VOCABULARY)}
    places = {}
    for phrase in PHRASES:
        parts = phrase.split()
        rare = max(range(len(parts)), key=lambda k: idf[parts[k]])
        anchor = known[at] == number[parts[rare]]
        start, owner = at[anchor] - rare, text[anchor]
        fits = (start >= rows[owner]) & (start + len(parts) <= rows[owner + 1])
        start, owner = start[fits], owner[fits]
        for k, part in enumerate(parts):
            same = known[start + k] == number[part]
            start, owner = start[same], owner[same]
        places[phrase] = owner, start - rows[owner]
    return np.diff(rows), places


def scan(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its key, ``n_words`` and ``found``: phrase, label, first word (from 0), whether
    the phrase is a base one, and its weight (summed rarity of its words).

    Null and empty texts have no words and nothing found.
    """
    idf = rarity(df.select(text))

    def run(batches):
        for batch in batches:
            for start, end, data, bounds in chunks(batch.column(1)):
                n_words, places = find_phrases(data, bounds, idf)
                found = [[] for _ in range(start, end)]
                present = {phrase: set(owner.tolist()) for phrase, (owner, _) in places.items()}
                for phrase in (*BASE, *MORE):
                    label, must = (BASE[phrase], "") if phrase in BASE else MORE[phrase]
                    weight = sum(idf[w] for w in phrase.split())
                    for owner, place in zip(*map(np.ndarray.tolist, places[phrase])):
                        if not must or owner in present[must]:
                            found[owner].append({"phrase": phrase, "label": label, "word": place,
                                                 "base": phrase in BASE, "weight": weight})
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:end], pa.array(n_words), pa.array(found, kind)],
                                                 ["key", "n_words", "found"])

    kind = pa.list_(pa.struct({"phrase": pa.string(), "label": pa.string(), "word": pa.int64(), "base": pa.bool_(),
                               "weight": pa.float64()}))
    return df.select(key, text).mapInArrow(
        run, f"key {df.schema[key].dataType.simpleString()}, n_words long, "
             "found array<struct<phrase string, label string, word long, base boolean, weight double>>"
    ).withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases of every document: number and range of base places, labels, and a
    score that grows with the rarity of what was found."""
    base = F.filter("found", lambda f: f["base"])

    def labels(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")

    weight = F.aggregate("found", F.lit(0.0), lambda total, f: total + F.greatest(f["weight"], F.lit(0.0)))
    return scan(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda f: f["word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda f: f["word"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("found")).alias("labels"), (1 - F.exp(-weight / 5)).alias("score"))
