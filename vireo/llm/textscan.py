"""Vectorised scans over Arrow text columns: words, their hashes and rolling hashes.

Everything works on the UTF-8 bytes of a column. Batches are cut into slices
of 256 KB of text (a longer document is a slice of its own), so the
temporary arrays stay in the processor's cache whatever the length of the
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD1342543DE82EF95)

#: True for the bytes that separate words: blank, tab, line feed, vertical tab, form feed, return.
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

#: A-Z mapped to a-z; every other byte, also inside multi-byte characters, unchanged.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that sums of them behave as hashes."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)


@lru_cache(maxsize=8)
def _power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    return _power_table(int(base), 1 << max(4, (n - 1).bit_length()))[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and the ``n + 1`` offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    large = pa.large_binary()
    column = column.cast(pa.large_string() if pa.types.is_string(column.type) else column.type)
    column = column.cast(large)
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole rows: ``(first row, bytes, offsets)`` per run."""
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words:
    """The words of a slice of rows.

    ``starts`` and ``ends`` are byte positions, ``rows`` the offsets of each
    row's words in them (``n + 1`` values).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        inside = ~SEPARATOR[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        first = inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | edge[1:-1]
        self.inside = inside
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.rows = np.searchsorted(self.starts, offsets)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per word of its bytes, A-Z lower-cased first if asked."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        lengths = self.ends - self.starts
        packed = self.data[self.inside]
        first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        within = np.arange(len(packed)) - np.repeat(first, lengths)
        table = _BYTE_VALUES[ASCII_LOWER] if lower else _BYTE_VALUES
        values = table[packed] * powers(_WORD_BASE, int(lengths.max()))[within]
        return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def window_sums(values: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """A weighted sum of every run of ``width`` values that are ``step`` apart, as far as ``width * step`` fit.

    Its high bits depend on all values; scrambled by ``mix`` it is a hash.
    """
    n = len(values) - width * step + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for factor, i in zip(powers(_WORD_BASE, width + 1)[1:], range(0, width * step, step)):
        total += values[i : i + n] * factor
    return total


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive values: ``len(values) - width + 1`` of them."""
    return mix(window_sums(values, width))


def runs(rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the width-long runs that stay inside one row, and the row of each.

    ``rows`` holds the offsets of each row's items.
    """
    counts = np.maximum(np.diff(rows) - width + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) - first[owner] + rows[:-1][owner], owner


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range ``data[start:end]``, the same wherever the range lies."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_WORD_BASE, len(data)), out=total[1:])
    back = powers(np.uint64(pow(int(_WORD_BASE), -1, 1 << 64)), len(data) + 1)
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return values if reach == width else np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def take_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges as a binary column, copied into one buffer."""
    lengths = ends - starts
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])]
    )
