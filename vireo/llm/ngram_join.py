"""Near-duplicate documents by word n-grams: a set-similarity join by T-occurrence search.

Two documents link when their sets of 5-word shingles have a Jaccard
similarity of 0.75 or more. A linked pair shares at least one of the first
quarter of each set, in any order that holds for all documents, and one more for
every further shingle looked at. So a sixteenth more are looked up, and documents
that share fewer with all others together are left alone. The order here
puts shingles that occur once first, so a document without a near copy has
nothing to look up, and common ones last, so documents that only share a
well-known passage seldom meet. Documents that do share such a shingle meet in a block,
where inverted lists over their whole sets are searched: short lists are
merged with a heap, long ones are probed by binary search, and documents that
reach the required number of common shingles are kept.

Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.llm.blocks import block_members, documents_with_components, member_bodies, set_components, set_key
from vireo.llm.repeats import LOG2_BITS, maybe_repeated, repeat_filter
from vireo.llm.segments import unused_name
from vireo.llm.textscan import Words, mix, powers, runs, slices, window_hashes
from vireo.session import cut_lineage
from vireo.sources import table_path

#: Words in a shingle, and the least similarity of a link in hundredths.
SHINGLE_WORDS = 5
MIN_PERCENT = 75

#: Shingles that occur so many times are looked up last.
COMMON_TIMES = 5

#: One in so many shingles is looked up beyond the first quarter.
FURTHER = 16

#: Weight of a long list's binary search against a step of the heap.
_PROBE_WEIGHT = 0.01


def shingle_sets(column: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a column.

    A text with fewer than ``width`` words has one shingle, all its words; a
    text without words has none.
    """
    for _, data, offsets in slices(column):
        words = Words(data, offsets)
        values = words.hashes(lower=True)
        starts, owner = runs(words.rows, width)
        shingles = window_hashes(values, width)[starts]
        ends = np.searchsorted(owner, np.arange(len(offsets)))
        for row in range(len(offsets) - 1):
            few = values[words.rows[row] : words.rows[row + 1]]
            if 0 < len(few) < width:
                factors = powers(np.uint64(0xA24BAED4963EE407), len(few) + 1)[1:]
                yield mix((few * factors).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(few)))
            else:
                yield np.unique(shingles[ends[row] : ends[row + 1]])


def least_overlap(size: int, percent: int = MIN_PERCENT) -> int:
    """Shingles that any partner of a set of ``size`` has in common with it."""
    return -(-size * percent // 100)


def least_shared(size: int) -> int:
    """Shingles that a set of ``size`` shares with any partner among those that both look up.

    A smaller partner looks up fewer, so this counts with the smallest.
    """
    return 1 + least_overlap(size) // FURTHER


class InvertedLists:
    """For each shingle of a block, the list of the documents that have it, in order of their sizes.

    The partners of a document are close to it in size, so they are one
    stretch of every list, and only that stretch is looked at.
    """

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        self.by_size = np.argsort(sizes, kind="stable")
        self.rank = np.argsort(self.by_size)
        self.sizes = sizes[self.by_size]
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)))
        shingles = np.concatenate([sets[i] for i in self.by_size])
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        number = np.cumsum(np.concatenate(([0], shingles[1:] != shingles[:-1])))
        #: The list of every shingle of every document, then all lists in a row, with their numbers.
        self.lists = np.empty_like(number)
        self.lists[order] = number
        self.lengths = np.bincount(number)
        self.postings = number * len(sets) + np.repeat(np.arange(len(sets)), self.sizes)[order]

    def most_common(self) -> int:
        """The document whose shingles are in the longest lists on average."""
        return int(self.by_size[np.argmax(np.add.reduceat(self.lengths[self.lists], self.starts[:-1]) / self.sizes)])

    def _documents(self, begin: np.ndarray, lengths: np.ndarray) -> list[list[int]]:
        ends = np.cumsum(lengths)
        at = np.arange(lengths.sum()) + np.repeat(begin - ends + lengths, lengths)
        flat = (self.postings[at] % len(self.sizes)).tolist()
        return [flat[end - length : end] for end, length in zip(ends.tolist(), lengths.tolist())]

    def search(self, document: int, percent: int = MIN_PERCENT) -> list[int]:
        """The other documents of the block whose similarity with ``document`` reaches ``percent``."""
        own = int(self.rank[document])
        n = int(self.sizes[own])
        need = least_overlap(n, percent)
        least, most = np.searchsorted(self.sizes, [need, n * 100 // percent + 1])
        if most - least < 2:
            return []
        # A list or stretch of one holds only the document itself.
        lists = self.lists[self.starts[own] : self.starts[own + 1]]
        lists = lists[self.lengths[lists] > 1] * len(self.sizes)
        if len(lists) < need:
            return []
        begin = np.searchsorted(self.postings, lists + least)
        lengths = np.searchsorted(self.postings, lists + most) - begin
        order = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 1) :]
        if len(order) < need:
            return []
        begin, lengths = begin[order], lengths[order]
        aside = min(need - 1, int(need / (_PROBE_WEIGHT * log2(lengths[-1]) + 1)))
        cut = len(order) - aside
        found = []
        long = None
        for document, same in groupby(heapq.merge(*self._documents(begin[:cut], lengths[:cut]))):
            common = sum(1 for _ in same)
            if common < need - aside or document == own:
                continue
            # A partner of another size may need more than the least.
            size = int(self.sizes[document])
            wanted = -(-percent * (n + size) // (100 + percent))
            if common + aside < wanted:
                continue
            long = self._documents(begin[cut:], lengths[cut:]) if long is None else long
            for left, members in zip(range(aside, 0, -1), long):
                if common >= wanted or common + left < wanted:
                    break
                at = bisect_left(members, document)
                common += at < len(members) and members[at] == document
            if common >= wanted:
                found.append(int(self.by_size[document]))
        return sorted(found)


def linked_groups(sets: list[np.ndarray], labels: np.ndarray | None = None) -> np.ndarray:
    """A label per set; equal for sets that a chain of links connects.

    ``labels`` holds what is known to be connected. A pair needs a search only
    from one side, and none once both are connected, so the members of the
    largest group are not searched. The first search is for the set with the
    most common content, which in a group of near copies usually links most of
    them at once.
    """
    index = InvertedLists(sets)
    labels = np.arange(len(sets)) if labels is None else labels.copy()
    waiting = np.ones(len(sets), dtype=bool)
    outside = [index.most_common()]
    while len(outside):
        for query in outside:
            waiting[query] = False
            others = set(labels[index.search(query)].tolist()) - {labels[query]}
            if others:
                labels[np.isin(labels, list(others))] = labels[query]
                break
        rest = labels[waiting]
        outside = np.flatnonzero(waiting & (labels != np.argmax(np.bincount(rest)))) if len(rest) else []
    return labels


def _link(bodies: list[pa.Buffer], known: np.ndarray) -> np.ndarray:
    return linked_groups([np.frombuffer(body, dtype=np.uint64) for body in bodies], known)


def near_duplicates(docs: DataFrame, log2_bits: int = LOG2_BITS) -> DataFrame:
    """Link documents whose 5-word shingles have a similarity of 0.75 or more.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that a chain of links reaches),
    ``text_key`` (a hash of the text) and ``stays``, true for the document of
    each group with the smallest ``doc_id``, then ``text_key``.
    Words are runs of bytes other than white space, A-Z lower-cased. A null
    or blank text has no shingles and links with nothing. Rows that repeat a
    ``doc_id`` are documents of their own. Other columns are not read.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))

    def every_shingle(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield from shingle_sets(batch.column(0))

    seen = repeat_filter(docs.select("text"), every_shingle, log2_bits, (2, COMMON_TIMES))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in batches:
            sizes, keys, shared = [], [], []
            for shingles in shingle_sets(batch.column(1)):
                again = shingles[maybe_repeated(seen.value, shingles)]
                once = len(shingles) - len(again)
                first = len(shingles) - least_overlap(len(shingles)) + 1 + len(shingles) // FURTHER
                sizes.append(len(shingles))
                common = maybe_repeated(seen.value, again, 1)
                again = np.concatenate((again[~common], again[common]))
                look_up = again[: max(0, first - once)]
                key = set_key(shingles) if len(look_up) >= least_shared(len(shingles)) else None
                keys.append(key)
                # A task sends a set once, however many copies it reads.
                new = key is not None and key not in sent
                sent.add(key)
                shared.append(look_up.view(np.int64) if new else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(map(least_shared, sizes), pa.int64()),
                    pa.array(shared, pa.list_(pa.int64())),
                    batch.column(2),
                ],
                ["doc_id", "n_items", "set_key", "least", "shared", "text_key"],
            )

    described = cut_lineage(
        texts.mapInArrow(describe, "doc_id long, n_items long, set_key binary, least long, shared array<long>, text_key long"),
        "shingles",
    )
    seen.destroy()
    # Equal sets are one from here on; only different ones are compared.
    members = block_members(described.where("set_key is not null"))
    bodies = member_bodies(docs, members, shingle_sets, lambda sets: [s.tobytes() for s in sets], log2_bits)
    component = set_components(members, bodies, _link)
    return documents_with_components(described, component).withColumnRenamed("n_items", "n_shingles")


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document of every group of near duplicates.

    Rows that are equal in ``doc_id`` and ``text`` are one document. Blank
    texts have no near duplicates and stay.
    """
    stays = near_duplicates(docs).where("stays").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    key = unused_name(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(stays["_id"]) & (keyed[key] == stays["_key"])
    return keyed.join(stays, same, "left_semi").dropDuplicates(["doc_id", key]).drop(key)


def similar_documents(spark, data_dir: str) -> DataFrame:
    """Near duplicates among all ``documents``."""
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", "n_shingles", "component_id")
