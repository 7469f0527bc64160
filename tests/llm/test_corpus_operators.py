"""Corpus operators against brute-force versions, round trips and held-out labels, on small made-up texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.llm import jaccard, language, licenses, mixing, pieces, quality, sharding, simhash, toxicity, webtext
from pitchside.llm.components import connected_components

ODD = [None, "", " \n\t ", "one", "One two", "one two", "a b c d e", "A B C D E", "é ▁ 日本 \x00 x", "w " * 3000]


def prose(rng, n, stems=("lor", "ip", "dol", "sit", "am", "con", "sec", "te")):
    return " ".join("".join(rng.choices(stems, k=rng.randint(1, 4))) for _ in range(n))


def test_permutation_is_one_and_inverts():
    for size in (1, 2, 3, 17, 1000, 4097):
        p = sharding.Permutation(size, 5)
        assert sorted(p.apply(np.arange(size))) == list(range(size))
        assert (p.invert(p.apply(np.arange(size))) == np.arange(size)).all()


def test_shards_are_even_and_gapless(documents):
    df = documents(ODD * 9).withColumn("shard", F.lit("clash"))
    rows = sharding.shard_rows(df, F.col("doc_id")).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 90 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert rows == sharding.shard_rows(df, F.col("doc_id")).collect()
    assert sharding.shard_rows(df.limit(0), F.col("doc_id")).count() == 0


def _groups(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return [(i, len(s), root[i]) for i, s in enumerate(sets)]


def test_near_duplicates_of_a_single_short_text(documents):
    for text, n in (("one", 1), ("One two", 1), ("one two three", 1), ("", 0)):
        assert [tuple(r) for r in jaccard.near_duplicates(documents([text])).collect()] == [(0, n, 0)]


def test_near_duplicates_equal_brute_force(documents):
    rng = random.Random(1)
    passage, texts = prose(rng, 30), list(ODD)
    for _ in range(12):
        base = prose(rng, rng.choice([6, 12, 25, 60])).split()
        for _ in range(rng.randint(1, 5)):
            own = list(base)
            for _ in range(rng.randint(0, 2)):
                own[rng.randrange(len(own))] = prose(rng, 1)
            texts.append(" ".join(own) + rng.choice(["", " " + passage]))
    got = jaccard.near_duplicates(documents(texts)).collect()
    assert sorted(map(tuple, got)) == _groups(texts)


def test_parity_marks_never_differ_more_than_the_sets():
    rng = np.random.default_rng(4)
    for size in (4, 60, 2000):
        one = rng.integers(0, 2**64, size, np.uint64)
        for changed in (0, 1, size // 4):
            two = np.concatenate([one[changed:], rng.integers(0, 2**64, changed, np.uint64)])
            apart = (jaccard.parity_marks(one) ^ jaccard.parity_marks(two)).view(np.uint64)
            assert sum(int(x).bit_count() for x in apart) <= 2 * changed


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(20)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(20)}}


def test_mix_meets_targets_and_bounds(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randint(0, 40)) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    copies = mixing.mix_sources(df).collect()
    assert copies and sorted(map(tuple, copies), key=str) == sorted(map(tuple, mixing.mix_sources(df).collect()), key=str)
    taken, target = {}, {}
    for r in copies:
        taken[r.source] = taken.get(r.source, 0) + (r.size if r["pass"] is not None else 0)
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_split_blocks_deals_each_block_once():
    counts = np.array([1000, 7, 0, 160])
    dealt = mixing.split_blocks(counts, 16, np.random.default_rng(0))
    assert (dealt.sum(axis=0) == counts).all() and (dealt >= 0).all()
    assert np.ptp(dealt.sum(axis=1)) <= 4


def test_languages_on_held_out_texts(documents):
    rng = random.Random(3)
    stems = {"xx": ("lor", "ip", "dol"), "yy": ("kra", "wu", "zet")}
    langs = [rng.choice(["xx", "yy"]) for _ in range(200)]
    df = documents([prose(rng, 30, stems[x]) for x in langs], lang=langs)
    model = language.learn(df.filter("doc_id < 150"))
    assert language.predict(df.filter("doc_id >= 150"), model).filter("lang != lang_pred").count() == 0
    odd = language.predict(documents([None, "", "123 !"]), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    assert language.predict(df, language.learn(df.limit(0))).filter("lang_pred != 'und'").count() == 0


def test_fingerprints_follow_likeness(documents):
    rng = random.Random(4)
    text = prose(rng, 300)
    near = text + " more"
    rows = simhash.fingerprints(documents([text, text.upper(), near, prose(rng, 300, ("kra", "wu", "zet")), None, ""]))
    f = {r.doc_id: (r.f0, r.f1) for r in rows.collect()}
    apart = [sum(((a ^ b) & (2**64 - 1)).bit_count() for a, b in zip(f[0], f[k])) for k in range(4)]
    assert apart[0] == apart[1] == 0 and apart[2] <= 12 and apart[3] > 35
    assert f[4] == f[5] == (0, 0)


def test_near_fingerprints_equal_brute_force(spark):
    rng = random.Random(5)
    base = [(rng.getrandbits(63), rng.getrandbits(63)) for _ in range(30)]
    rows = base + [(a ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)), b ^ rng.choice([0, 1, 3])) for a, b in base]
    for a, b in base:
        for n in range(1, 19):
            bits = sum(1 << i for i in rng.sample(range(128), n))
            rows.append(tuple(x - (x >> 63 << 64) for x in (a ^ bits & (2**64 - 1), b ^ bits >> 64)))
    df = spark.createDataFrame(rows, "f0 long, f1 long")
    got = simhash.near_fingerprints(df.selectExpr("f0 AS q0", "f1 AS q1"), df).collect()
    apart = {p + q: sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(p, q)) for p in rows for q in rows}
    want = {pair for pair, n in apart.items() if n <= simhash.RADIUS}
    assert simhash.RADIUS >= 3 and len(got) == len(want) and set(map(tuple, got)) == want


def test_near_copies_are_found_and_counted(spark, documents, tmp_path):
    rng = random.Random(9)
    words = prose(rng, 300).split()
    edited = [rng.choice(words) if i % 50 == 7 else w for i, w in enumerate(words)]
    texts = [" ".join(words)] * 3 + [" ".join(edited)] + [prose(rng, 300, ("kra", "wu", "zet"))]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in simhash.document_fingerprints(spark, str(tmp_path)).collect()}
    assert rows[0].fingerprint != rows[3].fingerprint and rows[1].n_near is None
    assert rows[0].n_near == 4 and rows[0].near_fingerprints == sorted({rows[0].fingerprint, rows[3].fingerprint})


def test_edits_shuffle_whole_texts_once(spark, documents):
    docs = documents(["abcdef", "uvwxyz!", "", "12"]).select(F.expr("nullif(doc_id, 3)").alias("doc_id"), "text")
    following = spark.createDataFrame([(2, 1, 0), (1, 0, 3), (0, 2, 3)], "edited_id long, next_id long, tail int")
    edits = simhash.edited_texts(docs, following)
    assert {r.doc_id: r.edited for r in edits.collect()} == {0: "abc", 1: "uvwxabc", 2: "", None: "1"}
    assert "ReusedExchange" in edits._jdf.queryExecution().executedPlan().toString()


def test_pieces_are_lossless_and_repeat(documents):
    df = documents(ODD + [prose(random.Random(6), 200)])
    encoded = pieces.encode(df, pieces.default_model())
    assert encoded.filter("NOT lossless").count() == 0
    assert sorted(map(str, encoded.collect())) == sorted(map(str, encoded.repartition(3).collect()))
    texts = {r.doc_id: r.text for r in pieces.decode(encoded, pieces.default_model()).collect()}
    assert texts == {r.doc_id: r.text or "" for r in df.collect()}
    other = pieces.encode(df, pieces.default_model(), seed=1)
    assert encoded.join(other.withColumnRenamed("pieces", "p"), "doc_id").filter("pieces != p").count() > 0


def test_pieces_cross_any_place_of_a_long_run():
    vocabulary = pieces.Vocabulary(pieces.default_model())
    for text in ("international" * 400, "日本語の文章" * 300):  # made-up runs without a space
        data = np.frombuffer(text.encode(), np.uint8)
        uncut = np.zeros(len(data) + 1, bool)
        for seed in range(40):
            ids, _ = pieces.sample_pieces(vocabulary, data, np.array([0, len(data)]), np.array([seed], np.uint64))
            assert (vocabulary.decode(ids) == data).all()
            ends = np.zeros(len(data) + 1, bool)
            ends[np.cumsum(vocabulary.lengths[ids])] = True
            uncut |= ~ends
        if text.isascii():
            # 64 and the word's 13 letters share no factor, so these places are like all others.
            assert uncut[64:-1:64].mean() > 0.9 * uncut[1:-1].mean() > 0.5


def test_main_text_of_a_page():
    page = """<body><div class="top-menu"><a>Home</a> <a>News</a></div><div class="cookie-notice"><p>We use cookies.</p></div>
    <main><h1>Title</h1><p>First &amp; long\n paragraph with words enough.<p>Second one.</main>
    <div class="comments"><h3>Comments</h3><p>I think so too, and would like to add this.</p></div>
    <script>var t = "</p>";</script><footer>(c) someone</footer></body>"""
    model = webtext.fit_model()
    assert webtext.main_texts([page, None, "", "<p>a<p>b", page], model) == [
        text := "Title\n\nFirst & long paragraph with words enough.\n\nSecond one.", "", "", "a\n\nb", text]


def test_main_text_without_the_end_of_the_head():
    # Made-up pages.
    head = '<!doctype html><html><head><meta charset=utf-8><title>The <body> tag</title><style>p {}</style><noscript><img src=x>Off</noscript>'
    body = "<main><h1>Title</h1><p>First paragraph with words enough.</p><p>Second one.</p></main>"
    pages = [f"{head}</head><body>{body}", f"{head}<body>{body}", head + body, f"{head}<noscript><link href=x><body>{body}",
             f"{head}<noscript><link href=x></head><body>{body}"]
    texts = webtext.main_texts(pages, webtext.fit_model())
    assert texts == ["Title\n\nFirst paragraph with words enough.\n\nSecond one."] * 5


def test_toxicity_learns_a_word(documents, spark):
    rng = random.Random(7)
    toxic = [i % 4 == 0 for i in range(400)]
    df = documents([prose(rng, 40) + (" zounderel " if t else " ") + prose(rng, 5) for t in toxic] + [None, ""])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:300])] + [(300, None)], "doc_id long, toxic int")
    weights = toxicity.fit(df, labels)
    score = df.select("doc_id", toxicity.toxicity(spark, weights, F.col("text")).alias("score")).collect()
    assert all((r.score >= 0.5) == toxic[r.doc_id] for r in score if r.doc_id < 400)
    assert (toxicity.fit(df, labels.limit(0)) == 0).all()


def test_license_places(documents):
    rows = licenses.scan(documents([None, "", "Under the MIT License, or GNU General Public License. mit license",
                                    "license mit", "gnu general public", "CC-BY-SA"])).orderBy("doc_id").collect()
    assert [sorted((f.label, f.word) for f in r.found) for r in rows] == [
        [], [], [("gpl", 5), ("mit", 2), ("mit", 9)], [], [], [("cc-by", 0), ("cc-by-sa", 0)]]


def test_text_statistics_equal_brute_force(documents):
    rng = random.Random(8)
    texts = ODD + ["\n".join(rng.choices(["a b c a b c", "d e #f", "g", " ", "a b c"], k=rng.randint(1, 9))) for _ in range(40)]
    got = quality.text_statistics(documents(texts)).collect()
    for r in got:
        w = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        repeated = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)} if len(w) < 200 else range(len(w))
        lines = [x for x in (texts[r.doc_id] or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))


def test_quality_estimate_finds_documents_that_break_rules_together():
    n = len(quality.RULES)
    patterns = np.ones((4, n))
    patterns[1, :2] = patterns[2, 0] = patterns[3, 1] = -1
    v = quality.estimate(patterns, np.array([900.0, 80, 10, 10]))
    up, down = patterns == 1, patterns == -1
    odds = np.log(v.good_share / (1 - v.good_share)) + up @ np.log(v.on_good / v.on_bad) + down @ np.log(
        (1 - v.on_good) / (1 - v.on_bad))
    assert odds[0] > 2 and odds[1] < -2


def test_pipeline_stages_take_odd_rows(spark, odd_dir):
    import corpus_pipeline
    docs = spark.createDataFrame([(1, "x", None, None, 1), (None, None, None, None, None), (1, "x", None, None, 1)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, odd_dir).count() <= 2 * table.count(), name
