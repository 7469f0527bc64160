"""Vectorised word splitting and hashing over Arrow string columns.

Tasks that read whole texts work on the UTF-8 bytes of an Arrow batch, a chunk of
documents at a time, so the cost is a few array operations per byte and memory
follows the chunk, not the batch. Nulls read as empty texts.

Hashes of words are polynomial sums over random 64-bit byte values, so the hash of
any stretch of bytes is a difference of two running sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that any of them can pick a bucket."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_upper = np.arange(256)
LOWER_ASCII = np.where((_upper >= 65) & (_upper <= 90), _upper + 32, _upper).astype(np.uint8)
FOLDED_VALUES = BYTE_VALUES[LOWER_ASCII]
# Words are what stands between blanks: the space and the bytes 9 to 13.
NOT_BLANK = ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def chunks(column, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes; a longer text
    is a run of its own. Yields first row, end row, bytes, and row bounds in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
        yield start, end, data[bounds[start]:bounds[end]], bounds[start:end + 1] - bounds[start]
        start = end


def running_hash(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Running sums whose differences hash any stretch of ``data`` (see ``span_hash``)."""
    powers, _ = _power_table(len(data) + 1)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values[data] * powers[:len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte stretches [start, end)."""
    _, inverse = _power_table(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_spans(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = NOT_BLANK):
    """Byte starts and ends of all words, and each row's bounds in them."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, bounds)


def words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = NOT_BLANK, values: np.ndarray = FOLDED_VALUES):
    """Hashes of all words in order (ASCII letters in lower case), and each row's bounds in them."""
    starts, ends, rows = word_spans(data, bounds, in_word)
    return span_hash(running_hash(data, values), starts, ends), rows


def word_hash(word: str, values: np.ndarray = FOLDED_VALUES) -> np.uint64:
    """The hash that ``words`` gives this word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return span_hash(running_hash(data, values), np.array([0]), np.array([len(data)]))[0]


def distinct_per_row(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each row, and the new row bounds. Sorts ``hashes`` in place."""
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a > 1:
            hashes[a:b].sort()
    keep = np.ones(len(hashes), bool)
    if len(hashes) > 1:
        keep[1:] = hashes[1:] != hashes[:-1]
        first = rows[:-1]
        keep[first[(first < len(hashes)) & (rows[1:] > first)]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return hashes[keep], kept[rows]


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of ``values`` per row; empty rows give 0."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return sums[rows[1:]] - sums[rows[:-1]]
