"""Exact near-duplicate groups: a size-aware join on sets of word shingles.

Two documents link when their sets of five-word shingles have a Jaccard similarity of
at least 0.8. The join finds every link without comparing all pairs:

1. Shingles are counted over the whole corpus. The counts become two fixed-size tables:
   one bit for "occurs in several documents" and a size class for frequent shingles. A
   document with fewer than 80% repeated shingles can't link and drops out here.
2. Sets are put in order, rare shingles first. If two sets are similar, their first few
   shingles meet (the part of a set that may be missing in the other, plus one).
   *Small* sets meet by pairs of these shingles: enumerating the pairs is cheap and
   lists stay short even for common passages. *Large* sets meet in the inverted lists
   of single shingles. The boundary is the size with the lowest estimated cost.
3. In each list, neighbours by size are compared first. Once these links are joined to
   components, only pairs across components are left to compare, so a group of many
   near copies costs about its size, not its square. Of these, pairs whose parity marks
   differ in more places than similar sets can are passed over.

Equal sets are one node throughout. All comparisons are exact (on 64-bit hashes); the
tables only decide the order of work, never the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.bytetext import chunks, distinct_per_row, mix, row_sums, words
from pitchside.llm.components import connected_components
from pitchside.llm.corpus import materialise, table

SHINGLE_WORDS = 5
SIMILAR = (80, 100)  # intersection : union, as whole numbers
CLASS_BITS, REPEAT_BITS = 24, 27
FREQUENT = 8
FLUSH = 1 << 21
MOST_SMALL = 64
MARK_LONGS = 8


def least_overlap(n):
    """Shingles a set of size ``n`` must share with any similar set."""
    return -(-n * SIMILAR[0] // SIMILAR[1])


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and each text's bounds in them.

    A text with fewer words has one shingle, its whole word sequence.
    """
    word, rows = words(data, bounds)
    counts = np.diff(rows)
    sums = np.zeros(len(word), np.uint64)
    for k in range(SHINGLE_WORDS):
        sums[:max(len(word) - k, 0)] += mix(word[k:] + np.uint64(k + 1)) * np.uint64(2 * k + 3)
    row = np.repeat(np.arange(len(counts)), counts)
    kept = np.arange(len(word)) - rows[row] <= counts[row] - SHINGLE_WORDS
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        own = word[rows[i]:rows[i + 1]]
        sums[rows[i]] = (mix(own + np.arange(1, len(own) + 1, dtype=np.uint64)) *
                         np.arange(3, 2 * len(own) + 3, 2, dtype=np.uint64)).sum(dtype=np.uint64) + np.uint64(len(own))
        kept[rows[i]] = True
    new = np.concatenate([[0], np.cumsum(kept)])[rows]
    return distinct_per_row(mix(sums[kept]), new)


def _packed_shingles(bucket_bits: int):
    """Tasks send their shingles as sorted 32-bit runs, one per bucket of leading bits."""
    def pack(batches):
        held, count = [], 0

        def flush():
            every = np.concatenate(held)
            low = np.sort(every >> np.uint64(32 - bucket_bits))
            cuts = np.searchsorted(low, np.arange((1 << bucket_bits) + 1, dtype=np.uint64) << np.uint64(32))
            parts = [low[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            return pa.RecordBatch.from_pydict({"bucket": pa.array(range(1 << bucket_bits), pa.int32()),
                                               "run": pa.array(parts, pa.binary())})

        for batch in batches:
            for _, _, data, bounds in chunks(batch.column(0)):
                held.append(shingles(data, bounds)[0])
                count += len(held[-1])
                if count >= FLUSH:
                    yield flush()
                    held, count = [], 0
        if count:
            yield flush()
    return pack


def _counted(bucket_bits: int):
    """All runs of one bucket to its slices of the two tables."""
    def count(runs: pa.Table) -> pa.Table:
        values, counts = np.unique(np.concatenate([np.frombuffer(r, np.uint32) for r in runs.column("run").to_pylist()]
                                                  or [np.zeros(0, np.uint32)]), return_counts=True)
        classes = np.zeros(1 << (CLASS_BITS - bucket_bits), np.uint8)
        often = counts >= FREQUENT
        np.maximum.at(classes, values[often] >> np.uint32(32 + bucket_bits - CLASS_BITS),
                      np.log2(counts[often]).astype(np.uint8))
        repeated = np.zeros(1 << (REPEAT_BITS - bucket_bits), bool)
        repeated[values[counts > 1] >> np.uint32(32 + bucket_bits - REPEAT_BITS)] = True
        return pa.table({"bucket": runs.column("bucket")[:1], "classes": pa.array([classes.tobytes()], pa.binary()),
                         "repeated": pa.array([np.packbits(repeated).tobytes()], pa.binary())})
    return count


def shingle_tables(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Size class of frequent shingles (16 MB) and repeated-shingle bits (16 MB) of all texts."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = min(16, max(8, (2 * parts - 1).bit_length()))
    slices = (texts.mapInArrow(_packed_shingles(bits), "bucket int, run binary").groupBy("bucket")
              .applyInArrow(_counted(bits), "bucket int, classes binary, repeated binary").collect())
    classes, repeated = np.zeros(1 << CLASS_BITS, np.uint8), np.zeros(1 << (REPEAT_BITS - 3), np.uint8)
    for s in slices:
        for whole, part in ((classes, s["classes"]), (repeated, s["repeated"])):
            size = len(whole) >> bits
            whole[s["bucket"] * size:(s["bucket"] + 1) * size] = np.frombuffer(part, np.uint8)
    return classes, repeated


def _is_repeated(hashes: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - REPEAT_BITS)
    return (repeated[bit >> np.uint64(3)] >> (np.uint8(7) - (bit & np.uint64(7)).astype(np.uint8))) & 1 == 1


def _sets(shared):
    """Texts to set size, set key, and the set itself if it may be similar to another."""
    def sets(batches):
        for batch in batches:
            sizes, keys, packed = [], [], []
            for _, _, data, bounds in chunks(batch.column("text")):
                found, rows = shingles(data, bounds)
                n = np.diff(rows)
                repeats = row_sums(_is_repeated(found, shared.value[1]).astype(np.int64), rows)
                sizes.append(n)
                keys.append(mix(row_sums(mix(found + np.uint64(77)), rows) + n.astype(np.uint64)).astype(np.int64))
                packed += [found[a:b].tobytes() if r and r >= least_overlap(b - a) else None
                           for a, b, r in zip(rows[:-1].tolist(), rows[1:].tolist(), repeats.tolist())]
            if sizes:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(keys)),
                     pa.array(packed, pa.binary())], ["doc_id", "n_shingles", "node", "shingles"])
    return sets


def _first_shingles(packed: bytes, classes: np.ndarray, more: int) -> np.ndarray:
    """The rarest shingles of a set: as many as a similar set may lack, plus ``more``."""
    found = np.frombuffer(packed, np.uint64)
    order = np.sort(classes[found >> np.uint64(64 - CLASS_BITS)].astype(np.uint64) << np.uint64(56) | found >> np.uint64(8))
    return order[:len(found) - least_overlap(len(found)) + more]


def _costs(shared):
    """Sets to the estimated cost of meeting by pairs and in single lists."""
    def costs(batches):
        for batch in batches:
            n, pairs, lists = [], [], []
            for packed in batch.column("shingles").to_pylist():
                first = _first_shingles(packed, shared.value[0], 1)
                n.append(len(packed) // 8)
                pairs.append(len(first) * (len(first) + 1) / 2)
                lists.append(float((2.0 ** (first >> np.uint64(56))).sum()))
            yield pa.RecordBatch.from_pydict({"n": pa.array(n, pa.int64()), "pairs": pa.array(pairs, pa.float64()),
                                              "lists": pa.array(lists, pa.float64())})
    return costs


def cheapest_boundary(costs: dict[int, tuple[float, float]]) -> int:
    """Sets below this size meet by pairs, from 80% of it on in single lists (those between by both).

    ``costs`` has the summed cost of pairs and of lists for each set size.
    """
    def total(boundary):
        return sum((p if n < boundary else 0) + (s if n >= least_overlap(boundary) else 0) for n, (p, s) in costs.items())
    return min(range(MOST_SMALL + 1), key=total)


def _meeting_points(shared, boundary: int):
    """Sets to the keys under which they meet similar sets.

    ``rest`` bounds what a set can share with one whose first common shingles are the
    key's: those shingles and all that come after them in the set.
    """
    def meet(batches):
        for batch in batches:
            keys, nodes, sizes, rests = [], [], [], []
            for node, packed in zip(batch.column("node").to_pylist(), batch.column("shingles").to_pylist()):
                n = len(packed) // 8
                if n < 4:  # only equal sets are similar
                    continue
                first = _first_shingles(packed, shared.value[0], 2)
                if n < boundary:
                    a, b = np.triu_indices(len(first), 1)
                    keys.append(mix(first[a] * np.uint64(5) + first[b]) | np.uint64(1))
                    nodes.append(np.full(len(a), node))
                    sizes.append(np.full(len(a), n))
                    rests.append(n - b + 1)
                if n >= least_overlap(boundary):
                    single = mix(first[:n - least_overlap(n) + 1]) & ~np.uint64(1)
                    keys.append(single)
                    nodes.append(np.full(len(single), node))
                    sizes.append(np.full(len(single), n))
                    rests.append(n - np.arange(len(single)))
            if keys:
                yield pa.RecordBatch.from_pydict({"key": pa.array(np.concatenate(keys).astype(np.int64)),
                                                  "node": pa.array(np.concatenate(nodes), pa.int64()),
                                                  "n": pa.array(np.concatenate(sizes), pa.int64()),
                                                  "rest": pa.array(np.concatenate(rests), pa.int64())})
    return meet


def parity_marks(found: np.ndarray) -> np.ndarray:
    """A set's mark: for each value of the leading hash bits, whether an odd number of its
    shingles has it. Two marks differ in at most as many bits as shingles are in one set only."""
    odd = np.bincount(found >> np.uint64(64 - 6 - (MARK_LONGS - 1).bit_length()), minlength=64 * MARK_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _marks(batches):
    for batch in batches:
        marks = np.array([parity_marks(np.frombuffer(packed, np.uint64)) for packed in batch.column("shingles").to_pylist()],
                         np.int64).reshape(-1, MARK_LONGS)
        yield pa.RecordBatch.from_pydict({"node": batch.column("node")} |
                                         {f"m{i}": pa.array(marks[:, i]) for i in range(MARK_LONGS)})


def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
        both = np.sort(np.concatenate([x, y]))
        common = int((both[1:] == both[:-1]).sum())
        out.append(SIMILAR[1] * common >= SIMILAR[0] * (len(both) - common))
    return pa.array(out, pa.bool_())


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the node pairs (a, b) whose sets are similar."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    similar = F.arrow_udf(_similar, "boolean")
    return pairs.join(left, "a").join(right, "b").filter(similar("set_a", "set_b")).select("a", "b")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its key, ``n_shingles`` and ``component_id``: the smallest key of all
    documents it is linked with, directly or through others, itself included.

    Letters A-Z compare in lower case. Null, empty and blank texts have no shingles and
    link with nothing. Repeated keys are separate documents; null keys never name a
    component, unless it has no other.
    """
    spark = df.sparkSession
    documents = df.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    shared = spark.sparkContext.broadcast(shingle_tables(documents.select("text")))
    kind = documents.schema["doc_id"].dataType.simpleString()
    signed = materialise(documents.mapInArrow(
        _sets(shared), f"doc_id {kind}, n_shingles long, node long, shingles binary"))
    sets = materialise(signed.filter("shingles IS NOT NULL").select("node", "shingles").dropDuplicates(["node"]))

    sizes = sets.mapInArrow(_costs(shared), "n long, pairs double, lists double")
    small = sizes.filter(F.col("n") <= 2 * MOST_SMALL).groupBy("n").agg(F.sum("pairs"), F.sum("lists")).collect()
    boundary = cheapest_boundary({r[0]: (r[1], r[2]) for r in small})
    points = materialise(sets.mapInArrow(_meeting_points(shared, boundary), "key long, node long, n long, rest long"))

    in_list = Window.partitionBy("key").orderBy("n", "node")
    neighbours = (points.withColumn("other", F.lag("node").over(in_list)).withColumn("other_n", F.lag("n").over(in_list))
                  .filter(F.col("other_n") * SIMILAR[1] >= F.col("n") * SIMILAR[0]).filter("other != node")
                  .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
    links = materialise(_linked(neighbours, sets))
    joined = connected_components(links)

    # Pairs in one component need no further look; lists with one component drop out.
    points = points.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = points.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    names = [f"m{i}" for i in range(MARK_LONGS)]
    marks = sets.mapInArrow(_marks, ", ".join(["node long", *[f"{m} long" for m in names]]))
    points = materialise(points.join(mixed.select("key"), "key", "left_semi").join(marks, "node"))
    other = points.select("key", *[F.col(c).alias(f"{c}_b") for c in ("node", "n", "rest", "root", *names)])
    apart = sum(F.bit_count(F.col(m).bitwiseXOR(F.col(f"{m}_b"))) for m in names)
    # Similar sets meet at their first common shingles, where both have enough left to share.
    across = (points.join(other, "key").filter("root < root_b")
              .filter(F.least("n", "n_b") * SIMILAR[1] >= F.greatest("n", "n_b") * SIMILAR[0])
              .filter(F.least("rest", "rest_b") * sum(SIMILAR) >= (F.col("n") + F.col("n_b")) * SIMILAR[0])
              .filter(apart * sum(SIMILAR) <= (F.col("n") + F.col("n_b")) * (SIMILAR[1] - SIMILAR[0]))
              .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct())
    more = materialise(_linked(across.join(neighbours, ["a", "b"], "left_anti"), sets))
    if not more.isEmpty():
        joined = connected_components(links.union(more))

    grouped = (signed.drop("shingles").join(joined, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    named = grouped.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (grouped.withColumn("root", F.when(F.col("n_shingles") > 0, F.col("root"))).join(named, "root", "left")
            .select(F.col("doc_id").alias(key), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shingle count and the smallest id of its near-duplicate group."""
    return near_duplicates(table(spark, tables_dir, "documents"))
