"""Near-duplicate documents by SetSketch registers.

A set of word pairs is summed up in a fixed number of registers. Every
register hashes all items anew and keeps the minimum on an exponential scale,
truncated to one byte, so the register of a union is the larger of two.
Similar sets agree in many registers:

* bands of register values are looked up, and sets that share a band meet;
* a joint likelihood of the registers that are larger, smaller and equal,
  given the sizes of both sets, rules out pairs that are clearly dissimilar;
* the rest is verified on the full sets.

With 64 bands of 6 registers, a pair at the least similarity shares no band in
one of some 200 million cases, and the likelihood rules it out in fewer than
one of ten million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.llm.blocks import block_members, documents_with_components, member_bodies, set_components, set_key
from vireo.llm.ngram_join import shingle_sets
from vireo.llm.repeats import LOG2_BITS, maybe_repeated, repeat_filter
from vireo.llm.textscan import mix, text_bytes
from vireo.session import cut_lineage
from vireo.sources import table_path

#: Words in a shingle, and the least similarity of a link in hundredths.
SHINGLE_WORDS = 2
MIN_PERCENT = 80

BANDS = 64
BAND_REGISTERS = 6

#: Registers count powers of this base, from 0 to 255; the shift leaves room for the minima of single items.
BASE = 1.1
_SHIFT = 20

#: A pair is ruled out when another similarity explains its registers e**17 times better.
_RULED_OUT = 17.0

#: Items hashed at a time, few enough for the processor's cache.
_CHUNK = 1 << 15

_REGISTERS = BANDS * BAND_REGISTERS
_FACTORS = mix(np.arange(1, _REGISTERS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """For every set, the least 32-bit hash of its items under each register."""
    items = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((_REGISTERS, len(sets)), dtype=np.uint32)
    for register, factor in enumerate(_FACTORS):
        out[register] = np.minimum.reduceat(items * factor, starts)
    return out.T


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each non-empty set, one byte each."""
    out = np.empty((len(sets), _REGISTERS), dtype=np.uint8)
    begin = 0
    while begin < len(sets):
        end, items = begin, 0
        while end < len(sets) and (end == begin or items + len(sets[end]) <= _CHUNK):
            items += len(sets[end])
            end += 1
        if items > _CHUNK:
            parts = np.array_split(sets[begin], -(-items // _CHUNK))
            least = np.minimum.reduce([_minima([part]) for part in parts])
        else:
            least = _minima(sets[begin:end])
        exponential = -np.log1p(-(least + 0.5) / 2.0**32)
        out[begin:end] = np.clip(np.floor(1 + _SHIFT - np.log(exponential) / np.log(BASE)), 0, 255)
        begin = end
    return out


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each sketch."""
    packed = np.zeros((len(sketches), BANDS, 8), dtype=np.uint8)
    packed[:, :, :BAND_REGISTERS] = sketches.reshape(len(sketches), BANDS, BAND_REGISTERS)
    packed[:, :, BAND_REGISTERS] = np.arange(BANDS)
    return mix(packed.view(np.uint64)[:, :, 0] + np.uint64(1))


def _log_likelihood(larger: np.ndarray, smaller: np.ndarray, share: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    """How well each similarity explains the registers of two sets.

    ``larger`` and ``smaller`` count the registers in which the first set is
    so; ``share`` is its part of the summed sizes.
    """

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    up = chance(share - (1 - share) * similarity)
    down = chance(1 - share - share * similarity)
    equal = _REGISTERS - larger - smaller
    return sum(n * np.log(np.maximum(p, 1e-12)) for n, p in ((larger, up), (smaller, down), (equal, 1 - up - down)))


def may_be_similar(sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, percent: int = MIN_PERCENT) -> np.ndarray:
    """Whether each of the other sets may reach ``percent`` similarity with the first."""
    least = percent / 100
    fits = np.minimum(size, sizes) * 100 >= np.maximum(size, sizes) * percent
    at = np.flatnonzero(fits)
    near = others[at]
    larger, smaller = (sketch > near).sum(axis=1), (sketch < near).sum(axis=1)
    share = size / (size + sizes[at])
    at_least = _log_likelihood(larger, smaller, share, np.float64(least))
    below = np.max([_log_likelihood(larger, smaller, share, x) for x in np.arange(0, least, 0.05)], axis=0)
    fits[at] = below - at_least < _RULED_OUT
    return fits


def similar_groups(sketches: np.ndarray, sets: list[np.ndarray], labels: np.ndarray, percent: int = MIN_PERCENT) -> np.ndarray:
    """New labels, equal for sets that have equal labels or are connected by links.

    Only sets that are not connected yet are compared, and the members of the
    largest group wait until all others have been compared with them.
    """
    labels = labels.copy()
    sizes = np.array([len(s) for s in sets])
    waiting = np.ones(len(sets), dtype=bool)
    query = 0
    while True:
        waiting[query] = False
        apart = np.flatnonzero(labels != labels[query])
        if not len(apart):
            return labels
        for other in apart[may_be_similar(sketches[query], sizes[query], sketches[apart], sizes[apart], percent)]:
            if labels[other] != labels[query]:
                common = len(np.intersect1d(sets[query], sets[other], assume_unique=True))
                if 100 * common >= percent * (sizes[query] + sizes[other] - common):
                    labels[labels == labels[other]] = labels[query]
        rest = labels[waiting]
        outside = np.flatnonzero(waiting & (labels != np.argmax(np.bincount(rest)))) if len(rest) else []
        if not len(outside):
            return labels
        query = outside[0]


def _link(bodies: list[pa.Buffer], known: np.ndarray) -> np.ndarray:
    sketches = np.stack([np.frombuffer(body, dtype=np.uint8, count=_REGISTERS) for body in bodies])
    return similar_groups(sketches, [np.frombuffer(body, dtype=np.uint64, offset=_REGISTERS) for body in bodies], known)


def _bodies(sets: list[np.ndarray]) -> list[bytes]:
    return [sketch.tobytes() + s.tobytes() for sketch, s in zip(registers(sets), sets)]


def _sketched(column: pa.Array) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """The shingle sets of a column and the registers of those that are not empty, some at a time."""
    waiting: list[np.ndarray] = []
    held = 0
    for shingles in shingle_sets(column, SHINGLE_WORDS):
        waiting.append(shingles)
        held += len(shingles)
        if held >= _CHUNK * 4:
            yield waiting, registers([s for s in waiting if len(s)])
            waiting, held = [], 0
    if waiting:
        yield waiting, registers([s for s in waiting if len(s)])


def sketched_duplicates(docs: DataFrame, log2_bits: int = LOG2_BITS) -> DataFrame:
    """Link documents whose pairs of neighbouring words have a similarity of 0.8 or more.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that a chain of links reaches),
    ``text_key`` (a hash of the text) and ``stays``, true for the document of
    each group with the smallest ``doc_id``, then ``text_key``.
    Words are runs of bytes other than white space, A-Z lower-cased; a text of
    one word is a set of its own. A null or blank text has no shingles and
    links with nothing. Rows that repeat a ``doc_id`` are documents of their
    own. Other columns are not read.
    """

    def every_band(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, sketches in _sketched(batch.column(0)):
            yield band_keys(sketches).ravel()

    seen = repeat_filter(docs.select("text"), every_band, log2_bits)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in batches:
            row = 0
            for sets, sketches in _sketched(batch.column(1)):
                bands = band_keys(sketches)
                again = maybe_repeated(seen.value, bands.ravel()).reshape(bands.shape)
                keys, shared = [None] * len(sets), [None] * len(sets)
                for at, i in enumerate(n for n, s in enumerate(sets) if len(s)):
                    if again[at].any():
                        keys[i] = set_key(sets[i])
                        # A task sends a set once, however many copies it reads.
                        if keys[i] not in sent:
                            sent.add(keys[i])
                            shared[i] = bands[at][again[at]].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.array(shared, pa.list_(pa.int64())),
                        batch.column(2).slice(row, len(sets)),
                    ],
                    ["doc_id", "n_items", "set_key", "shared", "text_key"],
                )
                row += len(sets)

    described = cut_lineage(
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
            describe, "doc_id long, n_items long, set_key binary, shared array<long>, text_key long"
        ),
        "sketches",
    )
    seen.destroy()
    members = block_members(described.where("set_key is not null"))
    bodies = member_bodies(docs, members, lambda texts: shingle_sets(texts, SHINGLE_WORDS), _bodies, log2_bits)
    component = set_components(members, bodies, _link)
    return documents_with_components(described, component).withColumnRenamed("n_items", "n_shingles")


def sketched_documents(spark, data_dir: str) -> DataFrame:
    """Near duplicates among all ``documents``; the smallest id of each group is kept."""
    found = sketched_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
