"""Filters that tell which 64-bit hashes may occur several times in a data set.

A filter is a fixed number of bits, set where two or more hashes fell (or as
many as asked for). A hash that repeats is always reported; one that does not
is reported only when another fell on its bit. Its size is a parameter, never a function of the
data, so it can be broadcast. With many more hashes than bits it reports more
of them; callers treat a report as "look closer", so results do not change.

Building it shuffles two bytes per hash: positions travel as 16-bit offsets
within blocks of 65,536 bits, and one task merges the offsets of a block as
they stream in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

#: 2**28 bits: 32 MB for each Python worker.
LOG2_BITS = 28

_BLOCK = 1 << 16
_FLUSH = 1 << 21

#: Positions that share a bit in the filters after the first; few hashes are that frequent.
_COARSE = 8


def _positions(hashes: np.ndarray, log2_bits: int) -> np.ndarray:
    return hashes >> np.uint64(64 - log2_bits)


def maybe_repeated(filters: list[np.ndarray], hashes: np.ndarray, number: int = 0) -> np.ndarray:
    """Whether each hash may occur as often as the filter with that number asks for."""
    bits = filters[number]
    at = _positions(hashes, len(bits).bit_length() + 2)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _packed(hashes: list[np.ndarray], log2_bits: int) -> pa.RecordBatch:
    at = _positions(np.concatenate(hashes), log2_bits)
    # Half the width sorts faster and is enough for all but very large filters.
    at = np.sort(at.astype(np.uint32) if log2_bits <= 32 else at)
    block = at >> at.dtype.type(16)
    first = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1]))) if len(at) else np.zeros(0, int)
    ends = np.append(first, len(at)).astype(np.int32) * 2
    offsets = pa.Array.from_buffers(
        pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(at.astype(np.uint16))]
    )
    return pa.RecordBatch.from_arrays([pa.array(block[first].astype(np.int32)), offsets], ["block", "offsets"])


def _merge(batches: Iterator[pa.RecordBatch], times: Sequence[int]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, offsets in zip(batch.column(0).to_pylist(), batch.column(1)):
            at, new = np.unique(np.frombuffer(offsets.as_buffer(), dtype=np.uint16), return_counts=True)
            count = counts.setdefault(block, np.zeros(_BLOCK, dtype=np.uint8))
            count[at] = np.minimum(count[at] + new, 255)

    # Packed one by one: a task of a small input holds the counts of all blocks.
    def packed(count: np.ndarray, number: int) -> bytes:
        # Where many hashes share a position, more of them are needed to stand out.
        usual = count.mean() if number else 0
        often = count >= min(255, times[number] + int(usual + usual**0.5))
        return np.packbits(often.reshape(-1, _COARSE).any(axis=1) if number else often, bitorder="little").tobytes()

    for number in range(len(times)):
        bits = [packed(count, number) for count in counts.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([number] * len(bits), pa.int32()), pa.array(list(counts), pa.int32()), pa.array(bits, pa.binary())],
            ["number", "block", "bits"],
        )


def repeat_filter(
    rows: DataFrame,
    hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    log2_bits: int = LOG2_BITS,
    times: Sequence[int] = (2,),
) -> Broadcast:
    """Build a filter for each of ``times`` over every hash that ``hashes`` yields for the batches of ``rows``.

    The first filter reports what may occur at least so many times, up to 255.
    Those after it have an eighth of its size and are for telling frequent
    hashes from others: with more hashes than bits they ask for more, so that
    chance does not make everything frequent.
    """

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            for part in hashes(batch):
                waiting.append(part)
                if sum(map(len, waiting)) >= _FLUSH:
                    yield _packed(waiting, log2_bits)
                    waiting = []
        if waiting:
            yield _packed(waiting, log2_bits)

    merged = (
        rows.mapInArrow(positions, "block int, offsets binary")
        .repartition("block")
        .mapInArrow(lambda batches: _merge(batches, times), "number int, block int, bits binary")
        .toArrow()
    )
    sizes = [(1 << log2_bits) // 8 // (_COARSE if number else 1) for number in range(len(times))]
    filters = [np.zeros(size, dtype=np.uint8) for size in sizes]
    for number, block, packed in zip(merged.column(0).to_pylist(), merged.column(1).to_pylist(), merged.column(2)):
        part = np.frombuffer(packed.as_buffer(), dtype=np.uint8)
        filters[number][block * len(part) : (block + 1) * len(part)] = part
    return rows.sparkSession.sparkContext.broadcast(filters)
