"""Importance resampling: draw the documents whose word n-grams look most like a target text set.

Every run of one to three words is hashed into a bucket. A bucket's gain is
the logarithm of how much more frequent it is in the target than in the
documents; a document weighs the sum over all its n-grams. Gumbel noise from a
hash of the document's id turns the highest scores into a weighted sample
without replacement.

N-grams of a stretch of text are interned in an open-addressed table: the slot
comes from a 64-bit xxHash, a slot is taken over only where all bytes agree,
and each slot stores the bucket and the count of its n-gram. Buckets are thus
worked out once per different n-gram, counts are added up per slot, and a
document's weight gathers the gains through the slots of its occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.llm.textscan import ASCII_LOWER, slices
from vireo.operators.ranking import global_position
from vireo.session import cut_lineage
from vireo.sources import table_path

BUCKETS = 10_000
MAX_WORDS = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42

#: True for the bytes of words: digits, letters, and all of every other character beyond ASCII.
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)

#: Zero bytes after a text, so that eight bytes can be read from any position.
_PADDING = 8


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _lanes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as a number; ``data`` ends with padding."""
    return np.ndarray(len(data) - _PADDING + 1, dtype="<u8", buffer=data, strides=(1,))


def _round(lane: np.ndarray) -> np.ndarray:
    return _rotated(lane * _P2, 31) * _P1


def xxhash64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 64-bit xxHash (seed 0) of each byte range; ``data`` ends with eight more bytes."""
    lanes = _lanes(data)
    at, left = starts.copy(), ends - starts
    length = left.astype(np.uint64)
    out = np.full(len(at), _P5, dtype=np.uint64)
    long = np.flatnonzero(left >= 32)
    if len(long):
        with np.errstate(over="ignore"):
            state = [np.full(len(long), v, dtype=np.uint64) for v in (_P1 + _P2, _P2, np.uint64(0), np.uint64(0) - _P1)]
        todo = np.arange(len(long))
        while len(todo):
            rows = long[todo]
            for i in range(4):
                state[i][todo] = _rotated(state[i][todo] + lanes[at[rows] + 8 * i] * _P2, 31) * _P1
            at[rows] += 32
            left[rows] -= 32
            todo = todo[left[rows] >= 32]
        mixed = sum(_rotated(v, bits) for v, bits in zip(state, (1, 7, 12, 18)))
        for v in state:
            mixed = (mixed ^ _round(v)) * _P1 + _P4
        out[long] = mixed
    out += length
    while len(rows := np.flatnonzero(left >= 8)):
        out[rows] = _rotated(out[rows] ^ _round(lanes[at[rows]]), 27) * _P1 + _P4
        at[rows] += 8
        left[rows] -= 8
    rows = np.flatnonzero(left >= 4)
    four = lanes[at[rows]] & np.uint64(0xFFFFFFFF)
    out[rows] = _rotated(out[rows] ^ (four * _P1), 23) * _P2 + _P3
    at[rows] += 4
    left[rows] -= 4
    while len(rows := np.flatnonzero(left > 0)):
        out[rows] = _rotated(out[rows] ^ (data[at[rows]].astype(np.uint64) * _P5), 11) * _P1
        at[rows] += 1
        left[rows] -= 1
    out ^= out >> np.uint64(33)
    out *= _P2
    out ^= out >> np.uint64(29)
    out *= _P3
    return out ^ (out >> np.uint64(32))


def _equal(data: np.ndarray, lanes: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the ranges of that length from ``a`` and from ``b`` hold the same bytes."""
    same = np.ones(len(a), dtype=bool)
    done = 0
    rows = np.arange(len(a))
    while len(rows):
        left = length[rows] - done
        keep = np.where(left >= 8, 0, 8 * (8 - left)).astype(np.uint64)
        # Bytes past the end are shifted out before the comparison.
        apart = ((lanes[a[rows] + done] ^ lanes[b[rows] + done]) << keep) != 0
        same[rows[apart]] = False
        done += 8
        rows = rows[~apart & (left > 8)]
    return same


class GramTable:
    """The different n-grams of a stretch of text, in an open-addressed table.

    ``slots`` gives the slot of every occurrence; ``buckets`` and ``counts``
    hold what the slots store. Slots without an n-gram have count 0.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, buckets: int = BUCKETS):
        size = 1 << max(4, (2 * len(starts)).bit_length())
        keys = xxhash64(data, starts, ends)
        lanes = _lanes(data)
        lengths = ends - starts
        owner = np.full(size, -1, dtype=np.int64)
        self.slots = (keys >> np.uint64(64 - size.bit_length() + 1)).astype(np.int64)
        waiting = np.arange(len(starts))
        while len(waiting):
            at = self.slots[waiting]
            free = owner[at] < 0
            owner[at[free]] = waiting[free]
            first = owner[at]
            same = (keys[first] == keys[waiting]) & (lengths[first] == lengths[waiting])
            agree = np.flatnonzero(same)
            mine, other = waiting[agree], first[agree]
            same[agree] = _equal(data, lanes, starts[mine], starts[other], lengths[mine])
            waiting = waiting[~same]
            self.slots[waiting] = (self.slots[waiting] + 1) & (size - 1)
        taken = np.flatnonzero(owner >= 0)
        view = memoryview(data)
        first = owner[taken]
        self.buckets = np.zeros(size, dtype=np.int64)
        self.buckets[taken] = [
            crc32(view[s:e]) % buckets for s, e in zip(starts[first].tolist(), ends[first].tolist())
        ]
        self.counts = np.bincount(self.slots, minlength=size)


def word_grams(data: np.ndarray, offsets: np.ndarray, most: int = MAX_WORDS) -> tuple[np.ndarray, ...]:
    """All runs of 1 to ``most`` words of the rows of a slice, A-Z lower-cased.

    Returns a text in which single blanks join the words, the start and end of
    every n-gram in it, the row of each, and the number of words of each row.
    """
    data = ASCII_LOWER[data]
    inside = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    begins = np.flatnonzero(first)
    rows = np.searchsorted(begins, offsets)
    words = np.diff(rows)
    # Every word moves right by the blanks before it.
    number = np.cumsum(first)[inside] - 1
    joined = np.full(len(number) + len(begins) + _PADDING, 0x20, dtype=np.uint8)
    joined[np.arange(len(number)) + number] = data[inside]
    sizes = np.bincount(number, minlength=len(begins))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    row = np.repeat(np.arange(len(words)), words)
    left = rows[1:][row] - np.arange(len(begins))
    grams = [np.flatnonzero(left >= n) for n in range(1, most + 1)]
    return (
        joined,
        np.concatenate([starts[g] for g in grams]),
        np.concatenate([ends[g + n] for n, g in enumerate(grams)]),
        np.concatenate([row[g] for g in grams]),
        words,
    )


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, most: int = MAX_WORDS) -> np.ndarray:
    """How many n-grams of the column ``text`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                joined, starts, ends, _, _ = word_grams(data, offsets, most)
                table = GramTable(joined, starts, ends, buckets)
                np.add.at(total, table.buckets, table.counts)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    # One row per bucket: their number is a parameter.
    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).toPandas()
    out = np.zeros(buckets, dtype=np.int64)
    out[found.iloc[:, 0]] = found.iloc[:, 1]
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the documents.

    One is added to every bucket's count, so that empty ones have a share too.
    """
    all_docs, all_target = int(documents.sum()) + len(documents), int(target.sum()) + len(target)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * all_docs / ((s + 1) * all_target)))
            for s, t in zip(documents.tolist(), target.tolist())
        ]
    )


def document_weights(docs: DataFrame, gains: np.ndarray, most: int = MAX_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words = np.zeros(batch.num_rows, dtype=np.int64)
            n_features, weight = n_words.copy(), n_words.copy()
            for row, data, offsets in slices(batch.column(1)):
                joined, starts, ends, owner, words = word_grams(data, offsets, most)
                table = GramTable(joined, starts, ends, len(gains))
                gain = gains[table.buckets][table.slots]
                part = slice(row, row + len(words))
                n_words[part] = words
                n_features[part] = np.bincount(owner, minlength=len(words))
                # Whole numbers far below 2**53 stay exact in the doubles of bincount.
                weight[part] = np.bincount(owner, gain, len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words), pa.array(n_features), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
    buckets: int = BUCKETS,
    most: int = MAX_WORDS,
) -> DataFrame:
    """Draw ``percent`` of the documents, favouring those that read like ``target``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_features`` (its
    n-grams, repeats counted), ``weight``, ``score`` and ``rank``, which is 1
    for the highest score and null for documents that are not drawn. Only
    documents with at least ``min_words`` words can be drawn, and ``percent``
    is taken of those, rounded down. Ties go to the smaller ``doc_id``.

    A null text has no words, and weighs 0. Rows that repeat a ``doc_id`` are
    drawn one by one with the same noise; a null ``doc_id`` counts as an empty
    text in the noise and comes last in ties. An empty target gives every
    document noise and a weight by its own rare n-grams. Only ``doc_id`` and
    ``text`` are read.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, most), bucket_counts(target, buckets, most))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-1000.0) * F.ln(-F.ln(uniform)))
    scored = cut_lineage(document_weights(docs, gains, most).withColumn("score", F.col("weight") + noise), "scores")
    can = scored.where(F.col("n_words") >= min_words).select("doc_id", "n_features", "weight", "score")
    drawn = percent * can.count() // 100
    placed = global_position(can, [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    short = scored.where(F.col("n_words") < min_words).select("doc_id", "n_features", "weight", "score")
    return placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        short.withColumn("rank", F.lit(None).cast("long"))
    )


def documents_like_benchmark(spark, data_dir: str) -> DataFrame:
    """Draw the ``documents`` that read most like the texts of ``benchmark``."""
    return resample(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
