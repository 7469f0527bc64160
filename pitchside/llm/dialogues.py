"""Repair of conversations whose turns were lost, repeated, emptied, cut short or mislabelled.

A sound conversation is an optional system turn and then pairs of a user and an assistant
turn. The cheapest edits that make it so are found by depth-first branch and bound: an
explicit stack of prefixes, a lower bound for the rows that remain, the best solution so far,
and a table that drops a prefix once a better one has reached the same row and role. Of
equally cheap solutions, the first in alphabetical order of its edits counts.

Rows are searched in blocks of bounded size, so no task holds a long conversation. A block is
solved for each role that may come before it and each that may come last in it, and the
blocks' solutions are then joined in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.corpus import numbered

BLOCK = 64
KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
RELABEL_COST = INSERT_COST = TRUNCATED_COST = 3
DELETE_COST = 4
# What stands last: nothing, a system, a user or an assistant turn. Initials that may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
DUE = {NOTHING: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
COMPLETE = (NOTHING, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
SOUND_PAIRS = ("su", "ua", "au")

SOLVED = "struct<illegal: int, paths: array<struct<before: int, last: int, cost: long, audit: string>>>"
EDITS = "array<struct<edit: string, row_no: long, role: string>>"


def _row_bound(initial: str, fault: str | None) -> int:
    if fault in ("blank", "duplicate"):
        return DELETE_COST
    relabel = 0 if initial in ("s", "u", "a") else RELABEL_COST
    return min(DELETE_COST, relabel + (TRUNCATED_COST if fault else 0))


def cheapest(rows: list[tuple[str, str | None]], before: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and initials of the best edits of ``rows`` (role initial, fault) that follow
    ``before`` and leave one of ``ends`` last; None if there are none."""
    bound = [0] * (len(rows) + 1)
    for i in range(len(rows) - 1, -1, -1):
        bound[i] = bound[i + 1] + _row_bound(*rows[i])
    best, reached, stack = None, {}, [(0, "", 0, before)]
    while stack:
        cost, audit, i, last = stack.pop()
        if best and (cost + bound[i], audit) > (best[0], best[1][:len(audit)]):
            continue
        if (i, last) in reached and reached[i, last] <= (cost, audit):
            continue
        reached[i, last] = cost, audit
        if i == len(rows) and last in ends and (best is None or (cost, audit) < best):
            best = cost, audit
        follows, due = FOLLOWS[last], DUE[last]
        options = [(cost + INSERT_COST, audit + INSERT, i, follows[due])]
        if i < len(rows):
            initial, fault = rows[i]
            options.append((cost + DELETE_COST, audit + DELETE, i + 1, last))
            if fault in (None, "truncated"):
                kept = cost + (TRUNCATED_COST if fault else 0)
                if initial in follows:
                    options.append((kept, audit + KEEP, i + 1, follows[initial]))
                if initial != due:
                    options.append((kept + RELABEL_COST, audit + RELABEL, i + 1, follows[due]))
        stack += sorted(options, reverse=True)
    return best


def _solved(blocks: pa.Array, opens: pa.Array, closes: pa.Array) -> pa.Array:
    """All useful solutions of each block, and its adjacent roles that do not belong together.
    A block that continues a conversation starts with the row before it, which is not edited."""
    out = []
    for rows, first, final in zip(blocks.to_pylist(), opens.to_pylist(), closes.to_pylist()):
        initials = [r["initial"] for r in rows]
        illegal = sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:]))
        own = [(r["initial"], r["fault"]) for r in rows[0 if first else 1:]]
        paths = []
        for before in (NOTHING,) if first else range(4):
            for ends in (COMPLETE,) if final else ((last,) for last in range(4)):
                # Nothing stands before a turn for good, and a system turn only comes first.
                if min(max(ends), USER) >= min(before, USER) and (found := cheapest(own, before, ends)):
                    paths.append({"before": before, "last": max(ends), "cost": found[0], "audit": found[1]})
        out.append({"illegal": illegal, "paths": paths})
    return pa.array(out, pa.struct([("illegal", pa.int32()), ("paths", pa.list_(pa.struct(
        [("before", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])))]))


def _join_blocks(blocks: pa.Table) -> pa.Table:
    """The best way through one conversation's blocks: for each, what stands before it and its edits."""
    blocks = blocks.sort_by("block")
    best, steps = {NOTHING: (0, "")}, []
    for paths in blocks["paths"].to_pylist():
        ways = {}
        for p in paths:
            if p["before"] in best:
                cost, audit = best[p["before"]]
                way = (cost + p["cost"], audit + p["audit"], p["before"], p["audit"])
                ways[p["last"]] = min(way, ways.get(p["last"], way))
        best = {last: way[:2] for last, way in ways.items()}
        steps.append({last: way[2:] for last, way in ways.items()})
    last, chosen = ASSISTANT, []
    for step in reversed(steps):
        before, audit = step[last]
        chosen.append((before, audit))
        last = before
    before, audits = zip(*reversed(chosen))
    return blocks.drop(["paths"]).append_column("before", pa.array(before, pa.int32())).append_column("audit", pa.array(audits, pa.string()))


def _edits(first_row: pa.Array, before: pa.Array, audits: pa.Array, initials: pa.Array) -> pa.Array:
    out = []
    for row, last, audit, roles in zip(first_row.to_pylist(), before.to_pylist(), audits.to_pylist(), initials.to_pylist()):
        edits, i = [], 0
        for edit in audit:
            due = DUE[last]
            if edit != DELETE:
                last = FOLLOWS[last][roles[i] if edit == KEEP else due]
            edits.append({"edit": edit, "row_no": None if edit == INSERT else row + i,
                          "role": ROLES[due] if edit in (INSERT, RELABEL) else None})
            i += edit != INSERT
        out.append(edits)
    return pa.array(out, pa.list_(pa.struct([("edit", pa.string()), ("row_no", pa.int64()), ("role", pa.string())])))


def repair(turns: DataFrame, key: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """(edits, conversations) for ``turns`` with the columns ``key``, turn, role and text.

    edits: key, step, edit (K keep, R relabel, D delete, I insert), fault, turn, role, text,
    one row per edit; without the deleted rows and in order of step they are the repaired
    conversation. conversations: key, gaps, blank, duplicate, truncated, illegal.

    Turns are taken by number, missing numbers first, and rows of equal number by role and
    text. A row has the first of these faults that applies: blank text, a repeat of an
    earlier row's role and text, or text that does not end with ``.``, ``!`` or ``?``. Null
    roles and texts count as empty; other columns are ignored.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = numbered(turns.select(F.col(key).alias("key"), F.col("turn"), role.alias("role"), text.alias("text")),
                    F.col("key"), F.col("turn"), F.col("role"), F.col("text"))
    last_letter = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    brief = rows.select("key", "row_no", F.when(F.col("role") == "", "?").otherwise(F.substring("role", 1, 1)).alias("initial"), last_letter.alias("end"),
                        F.struct("role", F.sha2("text", 256)).alias("said"))
    first = brief.groupBy("key", "said").agg(F.min("row_no").alias("row_no")).select("row_no", F.lit(True).alias("first"))
    faulty = brief.join(first, "row_no", "left").select("key", "row_no", "initial", (
        F.when(F.col("end") == "", "blank").when(F.col("first").isNull(), "duplicate")
        .when(~F.col("end").isin(".", "!", "?"), "truncated")).alias("fault"))

    numbers = rows.filter("turn IS NOT NULL").select("key", "turn").distinct().groupBy("key").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    spans = faulty.groupBy("key").agg(F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row"),
                                      *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")])
    # The last row of a block also goes to the next one, which needs to know what stands before.
    own = F.expr(f"row_no DIV {BLOCK}")
    shares = faulty.select("*", F.explode(F.array_distinct(F.array(own, F.expr(f"(row_no + 1) DIV {BLOCK}")))).alias("block"))
    blocks = (shares.groupBy("key", "block").agg(F.sort_array(F.collect_list(F.struct("row_no", "initial", "fault"))).alias("rows"))
              .filter(F.expr(f"element_at(rows, -1).row_no >= block * {BLOCK}"))
              .join(spans.select(F.col("key").alias("of"), "first_row", "last_row"), F.col("key").eqNullSafe(F.col("of")))
              .withColumn("opens", F.col("rows")[0]["row_no"] == F.col("first_row"))
              .withColumn("opens", F.col("opens") & (F.col("first_row") >= F.col("block") * BLOCK)))
    solved = blocks.select("key", "block", F.greatest("first_row", F.col("block") * BLOCK).alias("from"),
                           F.array_join(F.expr("IF(opens, rows, slice(rows, 2, size(rows))).initial"), "").alias("initials"),
                           F.arrow_udf(_solved, SOLVED)("rows", "opens", F.expr("element_at(rows, -1).row_no = last_row")).alias("solved"))
    solved = solved.select("key", "block", "from", "initials", "solved.*")
    kind = turns.schema[key].dataType.simpleString()
    chosen = (solved.drop("illegal").groupBy("key").applyInArrow(
        _join_blocks, f"key {kind}, block long, from long, initials string, before int, audit string").repartition("key", "block"))
    # A row is at most deleted or kept, with an insert before and after it.
    edits = chosen.select("key", "block", F.posexplode(F.arrow_udf(_edits, EDITS)("from", "before", "audit", "initials")).alias("at", "e")).select(
        "key", (F.col("block") * 8 * BLOCK + F.col("at")).alias("step"), "e.edit", "e.row_no", F.col("e.role").alias("new_role"))
    old = rows.drop("key").join(faulty.select("row_no", "fault"), "row_no")
    edits = edits.join(old, "row_no", "left").select(
        F.col("key").alias(key), "step", "edit", "fault", "turn", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    illegal = solved.groupBy("key").agg(F.sum("illegal").alias("illegal"))
    reports = spans.drop("first_row", "last_row")
    for more in (numbers, illegal):
        more = more.withColumnRenamed("key", "of")
        reports = reports.join(more, F.col("key").eqNullSafe(F.col("of")), "left").drop("of")
    return edits, reports.select(F.col("key").alias(key), F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate",
                                 "truncated", "illegal")


def digests(edits: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, cost, audit, repaired_sha256) per conversation: the price of its edits, their
    initials in order, and the hash of the repaired ``role:text`` lines joined by line ends.

    A hash has to read a conversation in order, so this reads each as a stream of sorted rows
    and holds one row at a time."""
    kind = edits.schema[key].dataType.simpleString()
    schema = pa.schema([("key", pa.null()), ("audit", pa.string()), ("repaired_sha256", pa.string()), ("cost", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, audit, lines, sha, cost = None, [], 0, hashlib.sha256(), 0
        for batch in batches:
            done = []
            for k, edit, fault, line in zip(*[c.to_pylist() for c in batch.columns]):
                if audit and k != current:
                    done.append((current, "".join(audit), sha.hexdigest(), cost))
                    audit, lines, sha, cost = [], 0, hashlib.sha256(), 0
                current = k
                audit.append(edit)
                cost += {KEEP: 0, RELABEL: RELABEL_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
                if edit != DELETE:
                    cost += TRUNCATED_COST if fault == "truncated" else 0
                    sha.update((("\n" if lines else "") + line).encode())
                    lines += 1
            if done:
                yield _rows(done, batch.schema.field(0).type)
        if audit:
            yield _rows([(current, "".join(audit), sha.hexdigest(), cost)], batch.schema.field(0).type)

    def _rows(done: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, key_type if i == 0 else schema.types[i]) for i, c in enumerate(zip(*done))], schema.names)

    return (edits.repartition(key).sortWithinPartitions(key, "step")
            .select(F.col(key).alias("key"), "edit", "fault", F.concat("role", F.lit(":"), "text").alias("line"))
            .mapInArrow(run, f"key {kind}, audit string, repaired_sha256 string, cost long").withColumnRenamed("key", key))
