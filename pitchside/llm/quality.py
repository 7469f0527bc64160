"""Document quality by weak supervision.

Single rules (too many symbols, shouting, repetition, no function words, ...) are
each unreliable, and demanding that all pass throws away good documents. Here every
rule votes for or against a document or abstains. Expectation-maximisation over the
vote counts of the whole corpus estimates how often each rule is right on good and
on bad documents, without labels; a document is kept by its posterior probability.

The main path is DataFrame expressions only. What reaches the driver is one count
per vote pattern, 3^8 at most.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.corpus import materialise, table

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 0.5
KEEP_FROM = 0.5


def _without(text: str, characters: str) -> Column:
    return F.length(F.translate(F.col(text), characters, ""))


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of every whole text (null: an empty one).

    ``n_repeat_words`` counts the words inside three-word windows that occur at least
    twice in the text. A window's key holds its hash in the high bits and its place in
    the low ones, so sorting the keys brings equal windows together and keeps their places.
    """
    columns = [c for c in df.columns if not c.startswith("_q_")]
    df = df.withColumn("_q_text", F.coalesce(F.col(text), F.lit("")))
    df = df.withColumn("_q_words", F.split(F.btrim("_q_text", F.lit(BLANKS)), r"[\x20\x09-\x0D]+"))
    df = df.withColumn("n_words", F.when(_without("_q_text", BLANKS) == 0, 0).otherwise(F.size("_q_words")).cast("long"))
    df = df.withColumn("_q_span", F.expr("shiftleft(1L, cast(ceil(log2(n_words + 2)) as int))"))
    df = df.withColumn("_q_keys", F.expr("""
        CASE WHEN n_words < 4 THEN array() ELSE sort_array(transform(sequence(0, cast(n_words as int) - 3),
             i -> (xxhash64(_q_words[i], _q_words[i + 1], _q_words[i + 2]) & -_q_span) | i)) END"""))
    df = df.withColumn("_q_places", F.expr("""
        sort_array(transform(filter(_q_keys, (k, i) ->
            (i > 0 AND ((k ^ _q_keys[i - 1]) & -_q_span) = 0)
            OR (i < size(_q_keys) - 1 AND ((k ^ _q_keys[i + 1]) & -_q_span) = 0)), k -> k & (_q_span - 1)))"""))
    df = df.withColumn("n_repeat_words", F.expr("""
        CASE WHEN size(_q_places) = 0 THEN 0L ELSE 3L + aggregate(
            transform(slice(_q_places, 2, size(_q_places)), (p, i) -> least(3L, p - _q_places[i])),
            0L, (total, step) -> total + step) END"""))
    df = df.withColumn("_q_lines", F.filter(F.split("_q_text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""))
    added = {
        "word_chars": _without("_q_text", BLANKS),
        "n_symbols": F.length("_q_text") - _without("_q_text", SYMBOLS),
        "n_dup_lines": F.size("_q_lines") - F.size(F.array_distinct("_q_lines")),
        "n_lines": F.size("_q_lines"),
        "n_upper": F.regexp_count("_q_text", F.lit(r"\p{Lu}")),
        "n_marks": F.length("_q_text") - _without("_q_text", "!?|"),
        "n_short_words": F.size(F.filter("_q_words", lambda word: F.length(word) <= 3)),
    }
    names = ["n_words", "n_repeat_words", *added]
    return df.select(*[c for c in columns if c not in names], "n_words", "n_repeat_words",
                     *[value.cast("long").alias(name) for name, value in added.items()])


def _share(part: str, whole: str) -> str:
    return f"{part} / greatest({whole}, 1)"


# Rule: measure, the limit from which it votes "bad", the limit up to which it votes
# "good"; in between it abstains. A negative sign turns a measure around.
RULES = {
    "symbols": (_share("n_symbols", "word_chars"), 0.05, 0.01),
    "capitals": (_share("n_upper", "word_chars"), 0.3, 0.12),
    "marks": (_share("n_marks", "n_words"), 0.2, 0.05),
    "repetition": (_share("n_repeat_words", "n_words"), 0.3, 0.1),
    "repeated_lines": (_share("n_dup_lines", "n_lines"), 0.3, 0.1),
    "long_words": (_share("word_chars", "n_words"), 12.0, 8.5),
    "tiny_words": ("-" + _share("word_chars", "n_words"), -2.0, -3.0),
    "function_words": ("-" + _share("n_short_words", "n_words"), -0.08, -0.2),
}


def votes() -> dict[str, Column]:
    """1 for a good document, -1 for a bad one, 0 to abstain."""
    return {name: F.when(F.expr(value) >= bad, -1).when(F.expr(value) <= good, 1).otherwise(0)
            for name, (value, bad, good) in RULES.items()}


@dataclass
class Verdicts:
    """What the rules are worth: the share of good documents, and each rule's chance to
    vote "good" on a good and on a bad document when it votes."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def log_odds(self) -> Column:
        total = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        for vote, g, b in zip(votes().values(), self.on_good, self.on_bad):
            total = total + (F.when(vote == 1, float(np.log(g / b)))
                             .when(vote == -1, float(np.log((1 - g) / (1 - b)))).otherwise(0.0))
        return total

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.log_odds()))


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> Verdicts:
    """Expectation-maximisation over vote patterns (one row each) and their counts.

    Starts from rules that are mostly right and a mostly good corpus; a small prior
    keeps every chance inside (0, 1). Without documents the start is returned.
    """
    n_rules = patterns.shape[1] if patterns.size else len(RULES)
    share, on_good, on_bad = 0.85, np.full(n_rules, 0.97), np.full(n_rules, 0.6)
    if not counts.sum():
        return Verdicts(share, on_good, on_bad)
    up, down = patterns == 1, patterns == -1
    weights = counts / counts.sum() * min(counts.sum(), 1e6)
    for _ in range(rounds):
        odds = (np.log(share / (1 - share)) + up @ np.log(on_good / on_bad)
                + down @ np.log((1 - on_good) / (1 - on_bad)))
        good = weights / (1 + np.exp(-np.clip(odds, -500, 500)))
        bad = weights - good
        share = (good.sum() + 8.5) / (weights.sum() + 10)
        # Good documents break a rule now and then, bad ones break some rules often.
        on_good = np.clip((good @ up + 9.7) / (good @ (up | down) + 10), 0.5, 0.999)
        on_bad = np.clip((bad @ up + 6) / (bad @ (up | down) + 10), 0.001, 0.99)
        on_bad = np.minimum(on_bad, on_good)
    return Verdicts(float(share), on_good, on_bad)


def _failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def learn_verdicts(measured: DataFrame) -> Verdicts:
    """What the rules are worth on documents with ``text_statistics``. Documents that fail
    the base test take no part."""
    counted = measured.filter(~_failed()).groupBy(*[v.alias(k) for k, v in votes().items()]).count().collect()
    return estimate(np.array([r[:-1] for r in counted]).reshape(len(counted), len(RULES)),
                    np.array([r[-1] for r in counted], float))


def with_verdict(measured: DataFrame, verdicts: Verdicts) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior probability of a good document) and ``kept``.

    Fewer than 50 words, or more than half of them repeated, fail at once: that holds for
    null and empty texts.
    """
    return (measured.withColumn("base_failed", _failed()).withColumn("quality", verdicts.probability())
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM)))


def judge(df: DataFrame, text: str = "text") -> DataFrame:
    """The input without its text, but with the text's statistics and verdict. Materialised
    before the verdict, so every text is measured once."""
    measured = materialise(text_statistics(df, text).drop(text))
    return with_verdict(measured, learn_verdicts(measured))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics, base test, posterior quality and verdict of every document."""
    return judge(table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
