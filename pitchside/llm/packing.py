"""Documents packed into training sequences of fixed length, without padding.

Each task tokenises its documents and packs them in groups. A group's pieces go into windows
by multiway differencing (Karmarkar and Karp): every piece starts as a partition of its own
with all other windows empty, and the two partitions with the largest imbalance are merged
again and again, the fullest window of one onto the emptiest of the other. The windows that
result are nearly equal. What a window has beyond its capacity is cut off and fills the room
in others; once no room is left, the number of windows rises.

Only a sequence whose length is a power of two needs no padding below the full length. The
less than one sequence that remains of a task therefore goes to a second packing with the
remains of other tasks, and what is left of that opens windows of powers of two.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.corpus import materialise, table

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary splits texts before it merges bytes, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
CAPACITY = 2048
END_ID = 1
# Windows that a task packs at a time, and tasks whose remains are packed together.
GROUP_WINDOWS = 256
TASKS_TOGETHER = 1024
# Texts are tokenised so many characters at a time.
SLICE = 1 << 18
LONG_BLANK = re.compile("[ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")
PIECES = ("doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


def balance(lengths: list[int], windows: int) -> list[list[int]]:
    """Piece numbers per window, with the windows' sums nearly equal (multiway differencing)."""
    # A partition: its imbalance, its windows' sums with their pieces, fullest first. Empty
    # windows are left out, so merging costs as much as there are pieces, not windows.
    heap = [(-n, i, [(n, [i])]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    order = len(lengths)
    while len(heap) > 1:
        (_, _, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        a, b = (a, b) if len(a) >= len(b) else (b, a)
        free = windows - len(a)
        merged = a + b[:free]
        # The fullest that find no empty window join the emptiest.
        rest = b[free:] if free < len(b) else []
        if rest:
            merged = sorted(a + [(0, [])] * free, key=lambda w: w[0])
            merged = [(n + m, p + q) for (n, p), (m, q) in zip(merged, b)] + merged[len(b):]
        merged.sort(key=lambda w: -w[0])
        emptiest = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (emptiest - merged[0][0], order, merged))
        order += 1
    return [pieces for _, pieces in heap[0][2]] if heap else []


def pack(lengths: list[int], capacity: int = CAPACITY, tail: bool = True) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Windows of (piece, start, length), and what is left over.

    All windows are full. With ``tail``, the rest opens windows of powers of two and nothing
    is left over; without, less than ``capacity`` is.
    """
    full, short = [], []
    for i, n in enumerate(lengths):
        whole = n - n % capacity
        full += [[(i, s, capacity)] for s in range(0, whole, capacity)]
        if n > whole:
            short.append((i, whole, n - whole))
    count = sum(n for _, _, n in short) // capacity
    windows, excess = [], []
    for members in balance([n for _, _, n in short], count) if count else [range(len(short))]:
        window, room = [], capacity if count else 0
        for k in members:
            piece, start, n = short[k]
            if room:
                window.append((piece, start, min(n, room)))
            if n > room:
                excess.append((piece, start + room, n - room))
            room = max(room - n, 0)
        windows.append((window, room))

    def take(room: int) -> list[tuple[int, int, int]]:
        taken = []
        while room:
            piece, start, n = excess.pop()
            taken.append((piece, start, min(n, room)))
            if n > room:
                excess.append((piece, start + room, n - room))
            room -= taken[-1][2]
        return taken

    full += [window + take(room) for window, room in windows if count]
    left = sum(n for _, _, n in excess)
    while tail and left:
        size = 1 << (left.bit_length() - 1)
        full.append(take(size))
        left -= size
    return full, excess


class Vocabulary:
    """Byte-level tokens of a file with base64 tokens and their ranks."""

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.texts = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: str) -> Iterator[np.ndarray]:
        start = 0
        while start < len(text):
            # No token crosses the place before a blank that follows another character.
            end = start + SLICE
            while end < len(text) and not (text[end] == " " and not text[end - 1].isspace()):
                end += 1
            yield self.texts.encode_to_numpy(text[start:end], allowed_special="all")
            start = end

    def ids(self, text: str) -> np.ndarray:
        """The text's ids and the end id."""
        parts, start = [], 0
        for run in LONG_BLANK.finditer(text):
            # The split pattern gives up on very long blanks. A blank is split off whole, but
            # for its last character where another character follows.
            end = run.end() - (run.end() < len(text))
            parts += [*self._ids(text[start:run.start()]), self.blanks.encode_to_numpy(text[run.start():end])]
            start = end
        return np.concatenate([*parts, *self._ids(text[start:]), np.array([END_ID], np.uint32)])


class _Group:
    """Pieces of documents (key, start, ids, tokens of the document) that wait to be packed."""

    def __init__(self, capacity: int):
        self.capacity, self.pieces, self.size, self.sequences = capacity, [], 0, 0

    def add(self, key, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        self.pieces.append((key, start, ids, doc_tokens))
        self.size += len(ids)

    def rows(self, first_id: int, tail: bool, keep: bool) -> Iterator[tuple]:
        """Rows of all full windows, and of the rest if there is a ``tail``. ``keep`` holds
        the rest back for the next group; else its rows have no sequence but their ids."""
        windows, rest = pack([len(p[2]) for p in self.pieces], self.capacity, tail)
        for window in windows:
            offset = 0
            for piece, start, length in window:
                key, begin, ids, doc_tokens = self.pieces[piece]
                cut = ids[start:start + length]
                yield key, begin + start, length, zlib.crc32(cut.tobytes()), doc_tokens, first_id + self.sequences, offset, None
                offset += length
            self.sequences += 1
        left = [(self.pieces[p][0], self.pieces[p][1] + s, self.pieces[p][2][s:s + n], self.pieces[p][3]) for p, s, n in rest]
        self.pieces, self.size = [], 0
        for key, start, ids, doc_tokens in left:
            if keep:
                self.add(key, start, ids, doc_tokens)
            else:
                yield key, start, len(ids), None, doc_tokens, None, None, ids.tobytes()


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema)


def pack_documents(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Pieces of documents and their places in sequences of ``capacity`` tokens.

    Every token of every document, its end id included, lies in exactly one piece. All
    sequences are full but for a few, whose length is a power of two. Null and empty texts
    consist of their end id. Rows with equal keys are separate documents. ``sequence_id``
    tells sequences apart and has gaps. An empty table gives an empty result.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    plan = PIECES.format(key=docs.schema[key].dataType.simpleString())
    schema = to_arrow_schema(docs.sparkSession.createDataFrame([], plan).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, group = Vocabulary(ranks_file), _Group(capacity)
        # Remains are packed behind all tasks' own sequences, from the sign bit on.
        first_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = vocabulary.ids(value.as_py() or "")
                group.add(name, 0, ids, len(ids))
                if group.size >= GROUP_WINDOWS * capacity:
                    yield _batch(list(group.rows(first_id, tail=False, keep=True)), schema)
        if rows := list(group.rows(first_id, tail=False, keep=False)):
            yield _batch(rows, schema)

    def join(group_key: tuple, rows: pa.Table) -> pa.Table:
        group = _Group(capacity)
        for row in rows.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids", "ascending")]).to_pylist():
            group.add(row["doc_id"], row["start"], np.frombuffer(row["ids"], np.uint32), row["doc_tokens"])
        first_id = (1 << 62) + (group_key[0].as_py() << 40)
        return pa.Table.from_batches([_batch(list(group.rows(first_id, tail=True, keep=False)), schema)])

    packed = materialise(docs.select(key, text).mapInArrow(run, plan).withColumn("task", F.spark_partition_id()))
    rest = packed.filter("sequence_id IS NULL").groupBy(F.expr(f"CAST(task DIV {TASKS_TOGETHER} AS LONG)").alias("tasks"))
    result = packed.filter("sequence_id IS NOT NULL").drop("task").union(rest.applyInArrow(join, plan))
    return result.drop("ids").withColumnRenamed("doc_id", key)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2,048 tokens. The vocabulary lies in the
    folder that TOKENIZER_DIR names."""
    return pack_documents(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
