"""Repaired conversations against an exhaustive table of all edits, on made-up chat turns."""

import hashlib
import random

import pytest

from pitchside.llm import dialogues as D


def _table(rows, before=0, ends=(0, 3)):
    """Best (cost, audit) by trying every edit at every place, row by row."""
    def with_inserts(at):
        for _ in range(3):
            for last, (cost, audit) in list(at.items()):
                follows = D.FOLLOWS[last][D.DUE[last]]
                at[follows] = min(at.get(follows, (10 ** 9, "")), (cost + 3, audit + "I"))
        return at
    at = with_inserts({before: (0, "")})
    for initial, fault in rows:
        new = {}
        for last, (cost, audit) in at.items():
            options = [(last, 4, "D")]
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                options += [(D.FOLLOWS[last][initial], extra, "K")] if initial in D.FOLLOWS[last] else []
                options.append((D.FOLLOWS[last][D.DUE[last]], 3 + extra, "R"))
            for follows, price, edit in options:
                new[follows] = min(new.get(follows, (10 ** 9, "")), (cost + price, audit + edit))
        at = with_inserts(new)
    return min((at[e] for e in ends if e in at), default=None)


def test_search_finds_the_least_of_all_edits():
    rng = random.Random(6)
    for _ in range(600):
        rows = [(rng.choice("suaua?"), rng.choice([None] * 6 + ["blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 14))]
        assert D.cheapest(rows, D.NOTHING, D.COMPLETE) == _table(rows)
    # A full block of nothing but trouble stays quick.
    for rows in ([("?", "truncated")] * 64, [("s", None)] * 64, [("u", None)] * 64, [("a", "truncated"), ("u", None), ("u", "blank")] * 21):
        assert D.cheapest(rows, D.USER, (D.USER,)) == _table(rows, 2, (2,))


TEXTS = ["Yes.", "No!", "Why?", "cut off", " \n", "", "Yes.  ", "ends.\" x", None]


def _expected(turns):
    """turns: (turn, role, text) of one conversation."""
    turns = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))
    rows, seen = [], set()
    for _, _, role, text in turns:
        fault = ("blank" if not text.strip(" \t\n\x0b\f\r") else "duplicate" if (role, text) in seen
                 else None if text.strip(" \t\n\x0b\f\r")[-1] in ".!?" else "truncated")
        seen.add((role, text))
        rows.append((role[:1], fault))
    cost, audit = _table(rows)
    lines, i, last = [], 0, 0
    for edit in audit:
        due = D.DUE[last]
        if edit != "D":
            last = D.FOLLOWS[last][rows[i][0] if edit == "K" else due]
            lines.append((turns[i][2] if edit == "K" else D.ROLES[due]) + ":" + ("" if edit == "I" else turns[i][3]))
        i += edit != "I"
    numbers = {t for known, t, _, _ in turns if known}
    count = [f for _, f in rows].count
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, count("blank"), count("duplicate"), count("truncated"),
            sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("block", [64, 4])
def test_conversations_equal_the_direct_repair(spark, monkeypatch, block):
    monkeypatch.setattr(D, "BLOCK", block)
    rng = random.Random(block)
    chats = {}
    for key in range(80):
        n = 150 if key == 7 else rng.randint(1, 12)
        chats[key] = [(rng.choice([None, i, i, i, i + 1]), rng.choice(["system"] * (i == 0) + ["user", "assistant"] * 3 + [None, "tool"]),
                       rng.choice(TEXTS + [f"Answer {i}."] * 9)) for i in range(n)]
    rows = [(k, t, r, x, "clash") for k, turns in chats.items() for t, r, x in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, row_no string").repartition(3)
    edits, reports = D.repair(df)
    digests = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in D.digests(edits).collect()}
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, *digests[r.conv_id]) for r in reports.collect()}
    assert found == {k: _expected(turns) for k, turns in chats.items()}


def test_empty_table(spark):
    edits, reports = D.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert edits.count() == reports.count() == D.digests(edits).count() == 0
