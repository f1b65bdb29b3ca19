"""Whole Arrow text columns as numpy arrays: bytes, words, word hashes.

The text operators run inside Spark tasks on Arrow batches. Working on the
UTF-8 bytes of a batch at once, instead of on Python strings, keeps a task's
cost near that of reading the bytes. Every helper treats a null text as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken together up to this many bytes; a longer text is taken alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets at which each text starts and ends."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one piece has up to ``limit`` bytes (or list items) in a column, or is one row."""
    for batch in batches:
        values = batch.column(column)
        size = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(size(values), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def byte_class(pattern_bytes: bytes) -> np.ndarray:
    """A table telling for each byte value whether it is among the given ones."""
    table = np.zeros(256, bool)
    table[list(pattern_bytes)] = True
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; every other byte as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every unbroken run of word bytes, and for each text the number of words before it."""
    inside = is_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # A word that touches the end of its text ends there, whatever the next text starts with.
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(name: str, base: int, count: int) -> np.ndarray:
    known = _powers[name]
    if len(known) < count:
        factors = np.full(max(count, 2 * len(known)), base, np.uint64)
        factors[0] = 1
        known = _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return known[:count]


class SpanHashes:
    """64-bit hashes of any spans of one array of bytes or of hashes, each in constant time.

    A span's hash depends on its values alone, so equal spans of different
    tasks agree.
    """

    def __init__(self, data: np.ndarray):
        values = _BYTE_VALUES[data] if data.dtype == np.uint8 else data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * _power("up", _BASE, len(data)), dtype=np.uint64, out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        down = _power("down", _BASE_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * down[starts])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` neighbouring values, in order."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = mix(total + hashes[i:i + count]) if i else mix(hashes[:count] + np.uint64(length))
    return total


def signed(hashes: np.ndarray) -> pa.Array:
    """Hashes as an array of the SQL type bigint."""
    return pa.array(hashes.view(np.int64))


def without_spans(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts, as bytes, without the given spans, which may overlap."""
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    kept = np.cumsum(edges[:-1]) == 0
    left = np.concatenate([[0], np.cumsum(kept)])[offsets]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[kept])])
