"""Sampled subword segmentation with a SentencePiece vocabulary, and lossless decoding.

A text has many segmentations into pieces of the vocabulary. Training on different ones
makes a model robust, so they are drawn at random: forward filtering sums the weights of
all paths through the lattice of pieces, backward sampling draws one path from the end.
Random numbers come from a hash of the row's key and the place in the text, so a rerun on
any cluster gives the same pieces.

Texts are taken as they are (no normalisation), and bytes outside the vocabulary become
byte pieces, so decoding restores every text exactly. The lattice of a word is built once
per chunk of text, however often the word occurs.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.bytetext import BYTE_VALUES, chunks, mix, running_hash, span_hash
from pitchside.llm.corpus import table

MODEL_FILE = "piece_bpe_32k.model"
RESCALE_STEP = 32
SLOT_BITS = 21
CHUNK = 1 << 19
# Weight of a piece: 1 / (rank + 1), a factor for each piece used, to the power SHARPNESS.
# A constant per byte keeps products in range and cancels out between paths.
PIECE_COST, BYTE_COST, SHARPNESS, PER_BYTE = 2.0, 14.0, 1.0, 8.0


class Vocabulary:
    """Pieces by id as bytes, with weights, and a hash table of all pieces and their beginnings."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.pieces, costs, known = [], [], {}
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                piece, cost = bytes([int(model.id_to_piece(i)[3:5], 16)]), BYTE_COST
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                piece, cost = b"", np.inf
            else:
                # A blank is written as a low line in the vocabulary.
                piece = model.id_to_piece(i).replace("▁", " ").encode()
                cost = PIECE_COST + np.log1p(max(-model.get_score(i), 0.0))
            self.pieces.append(piece)
            costs.append(cost)
            if piece and (piece not in known or cost < costs[known[piece]]):
                known[piece] = i
        self.longest = max(map(len, self.pieces))
        self.lengths = np.array([len(p) for p in self.pieces])
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        self.bytes = np.frombuffer(b"".join(self.pieces), np.uint8)
        self.weights = np.exp(-SHARPNESS * np.array(costs) + PER_BYTE * self.lengths)
        beginnings = sorted({p[:k] for p in known for k in range(1, len(p) + 1)})
        hashes = np.array([span_hash(running_hash(np.frombuffer(b, np.uint8), BYTE_VALUES), np.array([0]),
                                     np.array([len(b)]))[0] for b in beginnings], np.uint64)
        ids = np.array([known.get(b, -1) for b in beginnings], np.int32)
        self.tables = []
        left = np.arange(len(hashes))
        while len(left):  # entries whose slot is taken go to a further table
            slots = (mix(hashes[left] + np.uint64(len(self.tables))) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            _, first = np.unique(slots, return_index=True)
            keys, values = np.zeros(1 << SLOT_BITS, np.uint64), np.full(1 << SLOT_BITS, -2, np.int32)
            keys[slots[first]], values[slots[first]] = hashes[left[first]], ids[left[first]]
            self.tables.append((keys, values))
            left = np.delete(left, first)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece id per hash; -1 for the beginning of a piece, -2 for neither."""
        found = np.full(len(hashes), -2, np.int32)
        for k, (keys, values) in enumerate(self.tables):
            slots = (mix(hashes + np.uint64(k)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            hit = keys[slots] == hashes
            found[hit] = values[slots[hit]]
        return found

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the pieces stand for."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self.bytes[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + lengths, lengths)]


def _units(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Starts of what is segmented on its own: words with the blanks before them, and lines."""
    space = data == 32
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    cut[1:-1] |= space[1:] & ~space[:-1] | (data[:-1] == 10)
    return np.flatnonzero(cut[:-1])


def sample_pieces(vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray,
                  seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One random segmentation of each text: piece ids, and each text's bounds in them."""
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
    starts = _units(data, bounds)
    ends = np.append(starts[1:], len(data))
    sums = running_hash(data, BYTE_VALUES)
    _, first, which = np.unique(span_hash(sums, starts, ends) + (ends - starts).astype(np.uint64),
                                return_index=True, return_inverse=True)
    # Distinct units, longest first, stand end to end; place p of unit k is at base[k] + p.
    first_by_length = np.argsort(starts[first] - ends[first], kind="stable")
    which = np.argsort(first_by_length)[which]
    first = first[first_by_length]
    length = (ends - starts)[first]
    base = np.concatenate([[0], np.cumsum(length + 1)])[:-1]
    place = np.arange(int((length + 1).sum()))
    unit = np.repeat(np.arange(len(first)), length + 1)
    source = place - base[unit] + starts[first][unit]
    room = length[unit] - (place - base[unit])

    # Arcs by end and length: the piece, and its weight.
    pieces, weights = [], []
    live = np.flatnonzero(room > 0)
    while len(live):
        n = len(pieces) + 1
        found = vocabulary.find(span_hash(sums, source[live], source[live] + n))
        whole = found >= 0
        pieces.append(np.zeros(len(place), np.int32))
        pieces[-1][live[whole] + n] = found[whole]
        weights.append(np.zeros(len(place)))
        weights[-1][live[whole] + n] = vocabulary.weights[found[whole]]
        live = live[(found > -2) & (room[live] > n)]
    longest = len(pieces)

    # Forward: the summed weight of all paths to each place, one place of all units at a time.
    chance = np.stack(weights, axis=1)
    total = np.zeros(len(place))
    total[base] = 1
    shorter = -length
    for p in range(1, int(length[0]) + 1):
        at = base[:np.searchsorted(shorter, -p, "right")] + p
        reach = min(p, longest)
        paths = np.cumsum(chance[at, :reach] * total[at[:, None] - np.arange(1, reach + 1)], axis=1)
        chance[at, :reach] = paths
        chance[at, reach:] = paths[:, -1:]
        total[at] = paths[:, -1]
        if p % RESCALE_STEP == 0:
            # Sums of long runs would leave the range of floats. Later places need only the
            # ratios of those within a piece's reach, and a power of two keeps them exact.
            near = at[:, None] - np.arange(min(p + 1, longest))
            total[near] = np.ldexp(total[near], -np.frexp(total[at])[1][:, None])

    # Backward: every unit of the texts draws its last piece, then the one before, ...
    arc_piece = np.stack(pieces, axis=1)
    row = np.searchsorted(bounds, starts, "right") - 1
    at, end, seed, begin = base[which] + length[which], ends.copy(), seeds[row], starts
    offset = bounds[row]
    result = np.full(len(data), -1, np.int32)
    while len(at):
        draw = mix(seed + (end - offset).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)
        reach = draw / float(1 << 53) * chance[at, -1]
        n = np.minimum((chance[at] <= reach[:, None]).sum(axis=1), longest - 1)
        result[end - 1] = arc_piece[at, n]
        at, end = at - n - 1, end - n - 1
        more = end > begin
        at, end, seed, begin, offset = at[more], end[more], seed[more], begin[more], offset[more]
    used = result >= 0
    return result[used], np.concatenate([[0], np.cumsum(used)])[bounds]


def encode(df: DataFrame, model_file: str, key: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """Key, ``pieces`` (ids), ``n_pieces`` and ``lossless`` (decoding gives the text back) per row.

    Null and empty texts have no pieces. Rows with equal key and text get equal pieces.
    """
    shared = df.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def run(batches):
        vocabulary = shared.value
        for batch in batches:
            for start, end, data, bounds in chunks(batch.column(1), CHUNK):
                seeds = mix(np.array(batch.column(2)[start:end], np.int64).astype(np.uint64))
                ids, rows = sample_pieces(vocabulary, data, bounds, seeds)
                right = np.concatenate([[0], np.cumsum(vocabulary.decode(ids) != data)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(ids)),
                     pa.array(np.diff(rows)), pa.array(right[bounds[1:]] == right[bounds[:-1]])],
                    ["key", "pieces", "n_pieces", "lossless"])

    kind = df.schema[key].dataType.simpleString()
    return (df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(F.lit(seed), F.col(key)).alias("seed"))
            .mapInArrow(run, f"key {kind}, pieces array<int>, n_pieces long, lossless boolean")
            .withColumnRenamed("key", key))


def decode(df: DataFrame, model_file: str, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """Add the text that each row's pieces stand for (null: null)."""
    shared = df.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def texts(ids: pa.Array) -> pa.Array:
        return pa.array([None if x is None else shared.value.decode(np.array(x, np.int64)).tobytes().decode()
                         for x in ids.to_pylist()], pa.string())

    return df.withColumn(text, F.arrow_udf(texts, "string")(pieces))


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document, checked by decoding it."""
    return encode(table(spark, tables_dir, "documents"), default_model())
