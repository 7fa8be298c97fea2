"""Remove later copies of repeated byte strings, found through a Burrows-Wheeler transform.

Places that may repeat are brought together by their anchors. Each block is
sorted as a suffix array. Its common prefixes are derived from the transform
breadth first: a boundary between suffixes that differ after ``n`` bytes
implies boundaries after ``n + 1`` bytes for the suffixes one byte further
left. The expansion stops at the least length that counts, so whatever still
has no boundary between it and its neighbour shares that many bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.llm.repeats import LOG2_BITS
from vireo.llm.segments import Rows, Units, covered, repeated_windows, with_spans
from vireo.llm.suffixes import sorted_byte_rotations
from vireo.llm.textscan import slices
from vireo.sources import table_path

#: Repeated strings of this many bytes are removed; anchors are 32 bytes long.
STRING_BYTES = 100
BYTES = Units(window=STRING_BYTES, gram=32, words=False, every=False)


def shares_prefix(text: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """For each suffix in sorted order, whether it shares ``least`` bytes with the one before it."""
    transform = text[order - 1]
    by_byte = np.argsort(transform, kind="stable")
    # Stepping left from the suffixes at by_byte[i - 1] and by_byte[i] leads
    # to the neighbours i - 1 and i when both have the same byte before them.
    same = np.concatenate(([False], transform[by_byte[1:]] == transform[by_byte[:-1]]))
    open_ = np.flatnonzero(same)
    low, high = by_byte[open_ - 1], by_byte[open_]
    boundary = ~same
    for _ in range(least - 1):
        passed = np.cumsum(boundary, dtype=np.int32)
        split = passed[high] != passed[low]
        if not split.any():
            break
        boundary = np.zeros(len(text), dtype=bool)
        boundary[open_[split]] = True
        open_, low, high = open_[~split], low[~split], high[~split]
    shares = np.zeros(len(text), dtype=bool)
    shares[open_] = True
    return shares


def later_copies(units: Units, rows: Rows) -> np.ndarray:
    """Marks every window of a block whose bytes also start earlier in document order."""
    lengths = rows.ends - rows.begins
    places = np.concatenate(([0], np.cumsum(lengths)))
    text = rows.data[np.arange(places[-1]) + np.repeat(rows.begins - places[:-1], lengths)]
    order = sorted_byte_rotations(text, units.window)
    group = np.cumsum(~shares_prefix(text, order, units.window))
    body = np.repeat(np.arange(len(lengths)), lengths)[order]
    within = order - places[body]
    # Bytes at the end of a segment start no window of it.
    several = np.bincount(group)[group] > 1
    chosen = several & (within < rows.windows[body])
    group, body, within = group[chosen], body[chosen], within[chosen]
    doc, text_key, start = rows.doc[body], rows.text_key[body], rows.start[body] + within
    first = np.lexsort((start, text_key, doc, group))
    group, doc, text_key, start = group[first], doc[first], text_key[first], start[first]
    new = np.concatenate(([True], group[1:] != group[:-1]))[: len(group)]
    lead = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (doc != doc[lead]) | (text_key != text_key[lead]) | (start != start[lead])
    flags = np.zeros(int(rows.windows.sum()), dtype=bool)
    flags[((np.cumsum(rows.windows) - rows.windows)[body] + within)[first[later]]] = True
    return flags


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in slices(batch.column("text")):
            rows = len(offsets) - 1
            removed = covered(batch.column("spans").slice(row, rows), offsets)
            edge = removed.copy()
            edge[1:] &= ~removed[:-1]
            inner = offsets[(offsets > 0) & (offsets < len(data))]
            edge[inner] = removed[inner]
            total = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
            kept = np.concatenate(([0], np.cumsum(~removed)))[offsets].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, rows),
                    pa.array(np.diff(offsets)),
                    pa.array(total(removed)),
                    pa.array(total(edge)),
                    pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(kept), pa.py_buffer(data[~removed])]),
                ],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def without_repeated_bytes(docs: DataFrame, log2_bits: int = LOG2_BITS) -> DataFrame:
    """Remove each byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further left in
    the same document. Strings never cross documents, may overlap, and are
    judged on the texts as given. Returns per input row ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the
    remaining bytes, which may begin or end inside a character.

    A null text is empty and a null ``doc_id`` comes first. Rows that repeat a
    ``doc_id`` with another text are documents of their own; rows equal in
    both are one document and get the same result.
    """
    repeats = repeated_windows(docs, BYTES, later_copies, log2_bits)
    return with_spans(docs, repeats, BYTES).mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_strings(spark, data_dir: str) -> DataFrame:
    """What removing repeated 100-byte strings does to each of the ``documents``."""
    cut = without_repeated_bytes(spark.read.parquet(table_path(data_dir, "documents")))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
