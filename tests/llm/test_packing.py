"""Packed sequences restore every document's tokens, on made-up texts."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.llm import packing

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.RANKS_FILE)


def test_differencing_keeps_windows_nearly_equal():
    rng = random.Random(2)
    for windows in (1, 2, 3, 7, 16):
        lengths = [rng.randint(1, 500) for _ in range(windows * 12)]
        parts = packing.balance(lengths, windows)
        assert sorted(i for p in parts for i in p) == list(range(len(lengths)))
        sums = [sum(lengths[i] for i in p) for p in parts]
        assert len(sums) == windows and max(sums) - min(sums) <= 20
    # Worked by hand: 8 7 | 6 5 4 differ by nothing in the best split, by 2 after differencing.
    assert sorted(sum([8, 7, 6, 5, 4][i] for i in p) for p in packing.balance([8, 7, 6, 5, 4], 2)) == [14, 16]


@pytest.mark.parametrize("tail", [True, False])
def test_pack_covers_every_piece_once(tail):
    rng = random.Random(4)
    for trial in range(60):
        lengths = [rng.choice([1, 2, 63, 64, 65, 128, 500, rng.randint(1, 300)]) for _ in range(rng.randint(0, 40))]
        windows, rest = packing.pack(lengths, 64, tail)
        seen = sorted(p for w in windows + [rest] for p in w)
        for i, n in enumerate(lengths):
            at = 0
            for _, start, length in (p for p in seen if p[0] == i):
                assert start == at and length > 0
                at += length
            assert at == n
        sizes = [sum(p[2] for p in w) for w in windows]
        assert all(s == 64 or tail and s & (s - 1) == 0 for s in sizes)
        assert not (tail and rest) and sum(p[2] for p in rest) < 64
        assert sum(s < 64 for s in sizes) <= 6


def test_token_ids_are_those_of_the_vocabulary_in_any_slices(monkeypatch):
    from tokenizers import Tokenizer

    expected = Tokenizer.from_file(MODEL.replace(".tiktoken", ".json"))
    vocabulary = packing.Vocabulary(MODEL)
    text = "It's  a\t test , of \n\n slices 12 34     x ééé 日本語 \x85\u3000 <|endoftext|> 's" * 20
    for size in (1, 2, 3, 7, 50, 1 << 18):
        monkeypatch.setattr(packing, "SLICE", size)
        assert vocabulary.ids(text).tolist() == expected.encode(text, add_special_tokens=False).ids + [1]
    for text in ("x" + " " * 60000 + "\ny", "\n" * 70000, "a" * 300000):
        assert vocabulary.ids(text).tolist() == expected.encode(text, add_special_tokens=False).ids + [1]


def test_documents_can_be_restored(spark, documents):
    rng = random.Random(5)
    texts = [None, "", " ", "one"] + [" ".join(rng.choices(["Ab", "c", "12", "é"], k=rng.choice([3, 40, 900]))) for _ in range(60)]
    docs = documents(texts).withColumn("start", F.lit("clash")).withColumn("ids", F.lit(0)).repartition(5)
    rows = packing.pack_documents(docs, MODEL, capacity=256).collect()
    vocabulary = packing.Vocabulary(MODEL)
    for i, text in enumerate(texts):
        ids, at = vocabulary.ids(text or ""), 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n == 256 or n & (n - 1) == 0 for n in sequences.values())
    assert sum(n < 256 for n in sequences.values()) <= 8


def test_repeated_keys_and_empty_tables(documents):
    docs = documents(["same text"]).union(documents(["same text"]))
    rows = packing.pack_documents(docs, MODEL).collect()
    assert sum(r.length for r in rows) == 2 * rows[0].doc_tokens
    assert packing.pack_documents(docs.limit(0), MODEL).count() == 0
