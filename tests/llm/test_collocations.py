"""Collocations against a direct count of all phrases, on made-up texts."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from pitchside.llm import collocations


def _direct(texts, langs, min_count, top):
    """(lang, rank, phrase, a, l, r, n, score), counted phrase by phrase."""
    counts, total = {}, Counter()
    for text, lang in zip(texts, langs):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in found.items():
            if any(len(q) == 3 and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in found.items() if len(p) == 2):
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def _rows(df):
    return sorted(tuple(r)[:8] for r in df.collect())


def test_equals_a_direct_count(spark, documents, monkeypatch):
    rng = random.Random(3)
    stems = ["a", "B", "c", "ét", "日本", "x-y", "#", "a"]
    texts, langs = [None, "", " \t\n", ".", "One", "a b", "a b c. a b c", "a  b\tc\x0bd\re\x00f"], [None] * 8
    for i in range(300):
        words = [rng.choice(stems) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "?"]) for _ in range(rng.randint(1, 60))]
        texts.append("".join(words) + rng.choice(["", "the whole fixed saying of Old comes here", "New York City"]))
        langs.append(rng.choice([None, "und", "en", "fr"]))
    docs = documents(texts, lang=langs).withColumn("gram", F.lit("clash")).withColumn("n", F.lit(0))
    expected = _direct(texts, langs, 10, 40)
    assert len(expected) > 60 and _rows(collocations.collocations(docs, top=40)) == expected
    monkeypatch.setattr(collocations, "CHUNK", 100)  # sums of many small counts
    assert _rows(collocations.collocations(docs.repartition(7), top=40)) == expected


def test_rare_phrases_share_rows():
    """Most phrases of a text occur once; a row for each would make the shuffle far larger than the texts."""
    rng = random.Random(4)
    text = " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(60_000))
    batch = pa.record_batch([["en"], [text]], ["lang", "text"])
    rows = [r for b in collocations._flows(iter([batch])) for r in b.to_pylist()]
    phrases = [p for r in rows for p in r["phrases"].split("\n")]
    assert len(phrases) == len(set(phrases)) > 170_000 and len(rows) < len(phrases) / 8


def test_fixed_wording_is_compacted(documents):
    texts = ["We said so, the whole fixed saying of old comes here"] * 12 + ["saying of new", "whole fixed price"] * 11
    rows = {r.phrase: r for r in collocations.collocations(documents(texts)).collect()}
    assert rows["we said so"].wording is None
    assert rows["saying of old"].wording == "saying of old comes here"
    assert rows["fixed saying of"].wording == "whole fixed saying of"


def test_exact_beyond_64_bits(spark):
    """Counts whose products pass 64 bits: the score is still rounded down exactly."""
    a, l, r = 3_000_000_019, 4_000_000_007, 5_000_000_029
    counts = [("en", "", 0, 10 ** 13), ("en", "x", 1, l), ("en", "y", 1, r), ("en", "x y", 2, a)]
    frame = spark.createDataFrame(counts, "lang string, phrase string, size int, f long")
    assert [tuple(x)[:8] for x in collocations.ranked(frame, 5).collect()] == [
        ("en", 1, "x y", a, l, r, 10 ** 13, 1000000 * a * a // (l * r))]


def test_nothing_to_find(documents):
    for texts in ([], [None, "", "one two three"]):
        assert collocations.collocations(documents(texts)).count() == 0
