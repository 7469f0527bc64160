"""Phrases whose words stand together far more often than their parts suggest.

Counting every phrase of every length separately shuffles the text several times over.
Here the longest grams alone are counted, as the edges of a de Bruijn graph: an edge of
``LONGEST`` words leads from the node of its first words to the node of its last ones, and
its weight is the number of its occurrences. Shorter phrases need no count of their own. A
phrase occurs as often as weight flows out of it, plus the times it ends a piece of text,
which are kept as edges cut short. Flows add up, so each task derives them for its share of
the texts, and one shuffle sums them.

Where all weight that enters a node leaves it by one edge, the words never occur otherwise:
such unary paths are compacted into one ``wording``, which shows that a phrase is only part
of a longer repeated text.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.bytetext import LOWER_ASCII, chunks, mix, word_spans
from pitchside.llm.corpus import materialise, table

LONGEST = 3
MIN_COUNT = 10
# A phrase goes if a longer one has this share of its occurrences, in hundredths.
ABSORBED_PERCENT = 50
TOP = 2000
NO_LANGUAGE = "und"

# Bytes of text that a task counts at a time before it passes the sums on.
CHUNK = 1 << 22
# Phrases that it writes out at a time.
SLICE = 1 << 16
_BREAK = np.isin(np.arange(256), [ord(c) for c in ".,;:!?"] + [10, 11, 12, 13])
_IN_WORD = ~_BREAK & ~np.isin(np.arange(256), [32, 9])
# Phrases are dealt to tasks by bucket. Those that share bucket, language and count travel in one row,
# a line for each, since rows of their own would take twice the room in the shuffle.
BUCKETS = 1 << 12
COUNTS = "bucket int, lang string, n long, phrases string"


def _count(langs: pa.Array, data: np.ndarray, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Occurrences of all phrases in some texts, each once, as rows of ``COUNTS``."""
    data = LOWER_ASCII[data]
    starts, ends, rows = word_spans(data, bounds, _IN_WORD)
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    del ends
    letters = data[_IN_WORD[data]]
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    codes, words = words.indices.to_numpy(), words.dictionary
    hashes = np.fromiter((crc32(w) for w in words.cast(pa.large_binary()).to_pylist()), np.uint64, len(words))
    del letters, offsets
    # Words stand in one piece if no break and no end of a text lies between them.
    piece = (np.searchsorted(np.flatnonzero(_BREAK[data]), starts) + np.repeat(np.arange(len(rows) - 1), np.diff(rows))).astype(np.int32)
    langs = langs.dictionary_encode()
    columns = {"lang": np.repeat(langs.indices.to_numpy(), np.diff(rows)), "w0": codes}
    del data, starts, rows
    for k in range(1, LONGEST):
        beyond = np.ones(len(codes), bool)
        beyond[:max(len(codes) - k, 0)] = piece[k:] != piece[:max(len(codes) - k, 0)]
        columns[f"w{k}"] = pa.array(np.roll(codes, -k), mask=beyond)
    keys, flow = list(columns), pa.table(columns)
    del columns, codes, piece, beyond
    # The edges come first; a piece's last words are edges cut short.
    for size in range(LONGEST, -1, -1):
        # What flows out of a node is the sum of its edges, those cut short behind it included.
        total = [([], "count_all") if size == LONGEST else ("n", "sum")]
        flow = flow.group_by(keys[:size + 1], use_threads=False).aggregate(total).rename_columns([*keys[:size + 1], "n"])
        whole = flow.filter(pc.is_valid(flow[keys[size]]))
        mixed = np.zeros(len(whole), np.uint64)
        for k in keys[1:size + 1]:
            mixed = mix(mixed + hashes[whole[k].to_numpy()])
        bucket = (mixed % np.uint64(BUCKETS)).astype(np.int64)
        del mixed
        # Phrases that share a row come together, and among them those that begin alike, which takes less room.
        order = bucket << 50 | (whole["lang"].to_numpy() & 63).astype(np.int64) << 44 | np.minimum(whole["n"].to_numpy(), 4095) << 32
        order = np.argsort(order | whole["w0"].to_numpy() if size else order)
        whole, bucket = whole.take(order), bucket[order].astype(np.int32)
        del order
        for start in range(0, len(whole), SLICE):
            part = whole.slice(start, SLICE).combine_chunks()
            texts = [words.take(part[k].combine_chunks()) for k in keys[1:size + 1]]
            phrase = (pc.binary_join_element_wise(*texts, pa.scalar(" ", pa.large_string())) if size
                      else pa.array([""] * len(part), pa.large_string()))
            shared = [bucket[start:start + SLICE], part["lang"].to_numpy(), part["n"].to_numpy()]
            first = np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in shared], axis=0)]))
            rows = pa.ListArray.from_arrays(pa.array(np.append(first, len(part)), pa.int32()), phrase.cast(pa.string()))
            yield pa.record_batch([pa.array(shared[0][first]), langs.dictionary.take(pa.array(shared[1][first])).cast(pa.string()),
                                   pa.array(shared[2][first]), pc.binary_join(rows, "\n")], ["bucket", "lang", "n", "phrases"])


def _flows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0

    def counted():
        both = pa.Table.from_batches(waiting).combine_chunks()
        waiting.clear()
        for start, end, data, bounds in chunks(both["text"], CHUNK):
            yield from _count(both["lang"].combine_chunks()[start:end], data, bounds)

    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= CHUNK:
            yield from counted()
            size = 0
    if waiting:
        yield from counted()


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, size, f): every phrase of up to ``LONGEST`` words that occurs at least
    ``min_count`` times in its language, and the empty phrase with the number of all words.

    ``docs`` needs ``text`` (null: empty) and ``lang`` (null: ``und``).
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    # Most phrases are rare and were summed within the task, so summing before the shuffle again would be wasted.
    phrases = (texts.mapInArrow(_flows, COUNTS).repartition("bucket")
               .select("bucket", "lang", "n", F.explode(F.split("phrases", "\n")).alias("phrase")))
    counts = (phrases.groupBy("bucket", "lang", "phrase").agg(F.sum("n").alias("f"))
              .filter((F.col("f") >= min_count) | (F.col("phrase") == "")))
    return counts.select("lang", "phrase", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))).alias("size"), "f")


def _without_last(phrase: str = "phrase"):
    return F.regexp_replace(phrase, r" [^ ]+$", "")


def _without_first(phrase: str = "phrase"):
    return F.regexp_replace(phrase, r"^[^ ]+ ", "")


def wordings(counts: DataFrame) -> DataFrame:
    """(lang, phrase, wording): the unary path that each longest phrase of ``phrase_counts``
    lies on, where that path is longer than the phrase.

    Two edges are joined where the node between them lets all its weight pass from one to
    the other. Every edge then finds the start of its path by jumps of doubling length. A
    path cannot be a circle, since a piece of text has to enter and leave it somewhere.
    """
    edges = counts.filter(F.col("size") == LONGEST).select("lang", "phrase", "f")
    nodes = counts.filter(F.col("size") == LONGEST - 1).select("lang", F.col("phrase").alias("node"), F.col("f").alias("flow"))
    into = edges.select("lang", F.col("phrase").alias("before"), _without_first().alias("node"), "f")
    out = edges.select("lang", "phrase", _without_last().alias("node"), "f")
    steps = materialise(nodes.join(into, ["lang", "node"]).filter("f = flow").drop("f")
                        .join(out, ["lang", "node"]).filter("f = flow").select("lang", "phrase", "before", F.lit(1).alias("place")))
    while True:
        further = steps.select("lang", F.col("phrase").alias("before"), F.col("before").alias("_start"), F.col("place").alias("_more"))
        jumped = materialise(steps.join(further, ["lang", "before"], "left").select(
            "lang", "phrase", F.coalesce("_start", "before").alias("before"),
            (F.col("place") + F.coalesce("_more", F.lit(0))).alias("place"), F.col("_start").isNotNull().alias("_moved")))
        steps = jumped.drop("_moved")
        if jumped.filter("_moved").isEmpty():
            break
    # The start's own words, then the last word of every edge that follows.
    texts = (steps.groupBy("lang", F.col("before").alias("start"))
             .agg(F.sort_array(F.collect_list(F.struct("place", F.substring_index("phrase", " ", -1).alias("word")))).alias("words"))
             .select("lang", "start", F.concat_ws(" ", "start", F.col("words.word")).alias("wording")))
    members = steps.select("lang", "phrase", F.col("before").alias("start")).union(texts.select("lang", F.col("start").alias("phrase"), "start"))
    return members.join(texts, ["lang", "start"]).select("lang", "phrase", "wording")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to ``LONGEST`` words per language.

    a, l, r are the occurrences of the phrase and of the two parts it is cut into, n the
    number of all words. The score is 1,000,000 * a * a / (l * r), rounded down, at the cut
    that makes it lowest. Phrases that mostly occur inside a longer one are left out.
    ``wording`` is the fixed text around the phrase, null if there is none. Empty or missing
    texts add nothing; without any frequent phrase the result is empty.
    """
    return ranked(materialise(phrase_counts(docs, min_count)), top)


def ranked(counts: DataFrame, top: int) -> DataFrame:
    """The collocations among counted phrases (see ``phrase_counts`` and ``collocations``)."""
    phrases = counts.filter("size >= 2").select("lang", "phrase", "size", F.col("f").alias("a"))
    longer = counts.filter("size >= 3")
    inside = (longer.select("lang", "f", F.explode(F.array(_without_last(), _without_first())).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    kept = (phrases.join(inside, ["lang", "phrase"], "left")
            .filter(F.coalesce(F.col("longer") * 100 < F.col("a") * ABSORBED_PERCENT, F.lit(True))).drop("longer"))
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("*", F.expr("substring_index(phrase, ' ', k)").alias("_left"),
                       F.expr("substring_index(phrase, ' ', k - size)").alias("_right"))
    parts = counts.filter(F.col("size").between(1, LONGEST - 1))
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("_left"), F.col("f").alias("l")), ["lang", "_left"])
            .join(parts.select("lang", F.col("phrase").alias("_right"), F.col("f").alias("r")), ["lang", "_right"]))
    wide = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    cuts = cuts.select("lang", "phrase", "a", "l", "r", "k", (wide["a"] * wide["a"] * 1000000).alias("_above"),
                       (wide["l"] * wide["r"]).alias("_below")).withColumn("score", F.expr("_above div _below"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = scored.withColumn("rank", place).filter(F.col("rank") <= top)
    words = counts.filter("size = 0").select("lang", F.col("f").alias("n"))
    return (best.join(words, "lang").join(wordings(counts), ["lang", "phrase"], "left")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score", "wording"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best 2,000 collocations of each language in ``documents``."""
    return collocations(table(spark, tables_dir, "documents"))
