"""Document fingerprints whose distance follows the likeness of the texts.

Every word votes with its weight on each of 128 bits, as its hash says; a bit is set when
more than half of the weight is for it. Texts that share half their words agree on about
two thirds of the bits, unrelated ones on half.

Near copies are at most 14 bits apart: of texts with one word in 50 replaced, 98% are. Such
fingerprints are found through five block tables: at least one of their blocks differs in two
bits or fewer, so looking up each block with every change of up to two bits finds every pair.
Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.corpus import materialise, numbered, table

BITS = 128
RADIUS = 14
BLOCK_BITS = 26
# Five blocks of 26, 26, 26, 25 and 25 bits; the third lies across both halves.
BLOCKS = ["{0} & 67108863L", "shiftrightunsigned({0}, 26) & 67108863L",
          "shiftrightunsigned({0}, 52) | shiftleft({1} & 16383L, 12)",
          "shiftrightunsigned({1}, 14) & 33554431L", "shiftrightunsigned({1}, 39)"]
# All changes of up to RADIUS // len(BLOCKS) = 2 bits.
CHANGES = sorted({1 << i | 1 << j for i in range(BLOCK_BITS) for j in range(BLOCK_BITS)} | {0})
QUERY_STEP = 50


def _votes(half: int) -> list[Column]:
    """Weight of the votes for bits i (low lane) and i + 32 (high lane) of one hash half."""
    return [F.expr(f"sum((shiftrightunsigned(h{half}, {i}) & 4294967297L) * weight)").alias(f"v{half}_{i}")
            for i in range(32)]


def _bits(half: int) -> Column:
    bits = [f"IF(2 * (v{half}_{i} & 4294967295L) > total, {1 << i}L, 0L)"
            f" | IF(2 * shiftrightunsigned(v{half}_{i}, 32) > total, shiftleft(1L, {i + 32}), 0L)" for i in range(32)]
    return F.expr(" | ".join(f"({b})" for b in bits))


def fingerprints(df: DataFrame, text: str = "text") -> DataFrame:
    """The input without its text, with the fingerprint's halves ``f0`` and ``f1``.

    Words of up to three characters weigh 1, longer ones their length up to 16, since long
    words are rare. Letter case and white space don't matter. Null and empty texts get the
    all-zero fingerprint. A text's votes are summed where it is read and only 64 sums per
    text are shuffled; they hold texts of up to 130 million words.
    """
    keys = [c for c in df.columns if c != text]
    rows = df.select(F.monotonically_increasing_id().alias("_row"), *keys, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    words = rows.select("_row", *keys, F.explode(F.split(F.lower("_text"), r"[\x20\x09-\x0D]+")).alias("word"))
    length = F.length("word")
    hashed = words.select("_row", *keys, F.xxhash64("word").alias("h0"), F.xxhash64("word", F.lit(1)).alias("h1"),
                          F.when(length <= 3, F.least(length, F.lit(1))).otherwise(F.least(length, F.lit(16)))
                          .cast("long").alias("weight"))
    voted = hashed.groupBy("_row", *keys).agg(F.sum("weight").alias("total"), *_votes(0), *_votes(1))
    return voted.select(*keys, _bits(0).alias("f0"), _bits(1).alias("f1"))


def hexadecimal(f0: str, f1: str) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(f0), 16, "0"), F.lpad(F.hex(f1), 16, "0")))


def distance(a0: str, a1: str, b0: str, b1: str) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(F.col(a0).bitwiseXOR(F.col(b0))) + F.bit_count(F.col(a1).bitwiseXOR(F.col(b1)))


def near_fingerprints(queries: DataFrame, corpus: DataFrame) -> DataFrame:
    """Distinct pairs (q0, q1) of ``queries`` and (f0, f1) of ``corpus`` at most ``RADIUS`` bits apart."""
    def blocks(df, a, b):
        places = [F.expr(f"{k << BLOCK_BITS}L | ({block.format(a, b)})") for k, block in enumerate(BLOCKS)]
        return df.select(a, b).distinct().select(a, b, F.explode(F.array(*places)).alias("place"))

    changes = F.expr(f"explode(array({', '.join(f'{c}L' for c in CHANGES)}))").alias("change")
    tried = (blocks(queries, "q0", "q1").select("q0", "q1", "place", changes)
             .select("q0", "q1", F.col("place").bitwiseXOR(F.col("change")).alias("place")))
    # A pair can meet in several blocks; only the first of them counts.
    alike = " ".join(f"WHEN bit_count(({block.format('q0', 'q1')}) ^ ({block.format('f0', 'f1')})) <= {RADIUS // len(BLOCKS)} THEN {k}"
                     for k, block in enumerate(BLOCKS))
    first = F.expr(f"CASE {alike} END = shiftright(place, {BLOCK_BITS})")
    # Probes grow far beyond the size that is known when the join is planned, so they are shuffled.
    return (tried.hint("merge").join(blocks(corpus, "f0", "f1"), "place")
            .filter((distance("q0", "q1", "f0", "f1") <= RADIUS) & first).select("q0", "q1", "f0", "f1"))


def edited_texts(documents: DataFrame, following: DataFrame) -> DataFrame:
    """(doc_id, text, edited): every document with its second half replaced by the beginning of the next one.

    ``following`` has ``edited_id``, ``next_id`` and ``tail``, the number of characters to take.
    Whole texts are shuffled once: both sides of the join read the same exchange, from which
    only documents without an id are kept apart.
    """
    named = documents.filter("doc_id IS NOT NULL").repartition("doc_id")
    tails = (named.dropDuplicates(["doc_id"]).join(following, F.col("doc_id") == F.col("next_id"))
             .select("edited_id", F.expr("left(text, tail)").alias("tail_text")))
    both = (named.join(tails, F.col("doc_id") == F.col("edited_id"), "left").select("doc_id", "text", "tail_text")
            .union(documents.filter("doc_id IS NULL").select("doc_id", "text", F.lit(None).cast("string"))))
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))"), F.coalesce("tail_text", F.lit("")))
    return both.select("doc_id", "text", edited.alias("edited"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edit replaces the second half of a text by the beginning of the next document's (by
    descending id, the first after the last). For every fiftieth id, ``near_fingerprints``
    lists the fingerprints of the corpus at most ``RADIUS`` bits away, its own included, and
    ``n_near`` counts the documents that have them. Those are found by their ``fingerprint``:
    a list of ids would repeat every group of equal texts.
    Documents without an id have no next one.
    """
    documents = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sizes = documents.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.length("text")).alias("n"))
    order = numbered(sizes, F.col("doc_id").desc())
    count = max(order.count(), 1)
    following = materialise(
        order.select(F.col("doc_id").alias("edited_id"), F.floor(F.col("n") / 2).cast("int").alias("tail"),
                     ((F.col("row_no") + 1) % count).alias("row_no"))
        .join(order.select("row_no", F.col("doc_id").alias("next_id")), "row_no").drop("row_no"))
    both = (edited_texts(documents, following)
            .select(F.monotonically_increasing_id().alias("pair"), "doc_id", "text", "edited")
            .select("pair", "doc_id", F.length("text").cast("long").alias("n_chars"),
                    F.sha2("edited", 256).alias("edited_sha256"), F.posexplode(F.array("text", "edited")).alias("part", "text")))
    marked = materialise(fingerprints(both))
    state = F.struct("part", "f0", "f1")
    pairs = (marked.groupBy("pair", "doc_id", "n_chars", "edited_sha256")
             .agg(F.min(state).alias("own"), F.max(state).alias("other"))
             .select("doc_id", "n_chars", "edited_sha256", F.col("own.f0").alias("f0"), F.col("own.f1").alias("f1"),
                     F.col("other.f0").alias("e0"), F.col("other.f1").alias("e1")))
    after = (following.join(pairs.select("doc_id", F.col("f0").alias("n0"), F.col("f1").alias("n1"))
                            .dropDuplicates(["doc_id"]), F.col("next_id") == F.col("doc_id")).drop("doc_id"))
    queries = pairs.filter(F.col("doc_id") % QUERY_STEP == 0).select(F.col("f0").alias("q0"), F.col("f1").alias("q1"))
    sizes = pairs.groupBy("f0", "f1").agg(F.count("*").alias("n"))
    near = (near_fingerprints(queries, pairs).join(sizes, ["f0", "f1"]).groupBy("q0", "q1")
            .agg(F.sum("n").alias("n_near"), F.sort_array(F.collect_list(hexadecimal("f0", "f1"))).alias("near_fingerprints")))
    return (pairs.join(after, F.col("doc_id") == F.col("edited_id"), "left")
            .join(near, (F.col("f0") == F.col("q0")) & (F.col("f1") == F.col("q1")), "left")
            .select("doc_id", "n_chars", "edited_sha256", hexadecimal("f0", "f1").alias("fingerprint"),
                    hexadecimal("e0", "e1").alias("edited_fingerprint"),
                    (1 - distance("f0", "f1", "e0", "e1") / BITS).alias("near_edited"),
                    F.coalesce(1 - distance("f0", "f1", "n0", "n1") / BITS, F.lit(0.0)).alias("near_next"),
                    F.when(F.col("doc_id") % QUERY_STEP == 0, F.col("n_near")).alias("n_near"),
                    F.when(F.col("doc_id") % QUERY_STEP == 0, F.col("near_fingerprints")).alias("near_fingerprints")))
