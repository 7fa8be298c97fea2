"""Remove passages of words that occur more than once, by relative Lempel-Ziv parsing.

Places that may repeat are brought together by their anchors. Each block of
them is indexed as a reference, and its passages are factored against it:
from each position the longest stretch that also occurs elsewhere in the
reference is one factor, and the next begins where it ends. Factors that are
long enough are repeats. A passage can also repeat across the border of two
factors, so the windows over each border are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.llm.repeats import LOG2_BITS
from vireo.llm.segments import Rows, Units, covered, repeated_windows, with_spans
from vireo.llm.suffixes import sorted_rotations
from vireo.llm.textscan import Words, mix, slices
from vireo.sources import table_path

#: Passages of this many words are removed; anchors are 5 words long.
PASSAGE_WORDS = 35
WORDS = Units(window=PASSAGE_WORDS, gram=5, words=True, every=True)


def longest_elsewhere(symbols: np.ndarray, depth: int) -> np.ndarray:
    """For each position, how many symbols from there on also occur at another position.

    Exact up to ``depth``; beyond that at least ``depth``.
    """
    order, levels = sorted_rotations(symbols, depth)
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(left), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        step = np.where(levels[level][left] == levels[level][right], 1 << level, 0)
        shared += step
        left = (left + step) % len(symbols)
        right = (right + step) % len(symbols)
    longest = np.zeros(len(symbols), dtype=np.int64)
    longest[order[1:]] = shared
    longest[order[:-1]] = np.maximum(longest[order[:-1]], shared)
    return longest


def factor(begins: np.ndarray, ends: np.ndarray, longest: np.ndarray, window: int) -> np.ndarray:
    """Parse each passage greedily; marks the positions where a repeated window starts."""
    change = np.zeros((2, len(longest) + 1), dtype=np.int64)
    at, ends = begins.copy(), ends.copy()
    while len(at):
        length = longest[at]
        border = np.minimum(at + np.maximum(length, 1), ends)
        # Windows inside a long factor repeat; those over its border are looked up.
        inside = np.maximum(np.minimum(at + length - window + 1, ends), at)
        for row, low, high in ((0, at, inside), (1, inside, border)):
            np.add.at(change[row], low, 1)
            np.add.at(change[row], high, -1)
        going = border < ends
        at, ends = border[going], ends[going]
    inside, border = np.cumsum(change, axis=1)[:, :-1] > 0
    return inside | (border & (longest >= window))


def repeated_passages_in(units: Units, rows: Rows) -> np.ndarray:
    """Marks every window of a block whose words also start anywhere else."""
    lengths = rows.ends - rows.begins
    places = np.concatenate(([0], np.cumsum(lengths)))
    text = rows.data[np.arange(places[-1]) + np.repeat(rows.begins - places[:-1], lengths)]
    words = Words(text, places)
    # A symbol of its own after each passage keeps matches from running on.
    begins = words.rows[:-1] + np.arange(len(lengths))
    ends = words.rows[1:] + np.arange(len(lengths))
    symbols = np.empty(len(words.starts) + len(lengths), dtype=np.uint64)
    is_word = np.ones(len(symbols), dtype=bool)
    is_word[ends] = False
    symbols[is_word] = words.hashes()
    symbols[ends] = mix(np.arange(len(ends), dtype=np.uint64) ^ np.uint64(0x5851F42D4C957F2D))
    repeated = factor(begins, ends, longest_elsewhere(symbols, units.window), units.window)
    first = np.cumsum(rows.windows) - rows.windows
    at = np.arange(int(rows.windows.sum())) + np.repeat(begins - first, rows.windows)
    return repeated[at]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in slices(batch.column("text")):
            rows = len(offsets) - 1
            words = Words(data, offsets)
            removed = covered(batch.column("spans").slice(row, rows), words.rows)
            starts, ends = words.starts[~removed], words.ends[~removed]
            before = np.concatenate(([0], np.cumsum(~removed)))[words.rows]
            # Each kept word with one byte after it, which becomes the blank.
            lengths = ends - starts + 1
            places = np.concatenate(([0], np.cumsum(lengths)))
            at = np.arange(places[-1]) + np.repeat(starts - places[:-1], lengths)
            joined = np.append(data, np.uint8(0x20))[at]
            joined[places[1:] - 1] = 0x20
            joined = joined.tobytes()
            bounds = places[before]
            kept = [joined[a : max(a, b - 1)] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, rows),
                    pa.array(np.diff(words.rows)),
                    pa.array(np.diff(words.rows) - np.diff(before)),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept"],
            )


def without_repeated_passages(docs: DataFrame, log2_bits: int = LOG2_BITS) -> DataFrame:
    """Remove each word covered by a run of 35 words that also starts anywhere else.

    Words are runs of bytes other than white space, compared as they are.
    Runs never cross documents, may overlap, and are judged on the texts as
    given, so every copy of a passage goes, the first too. Returns per input
    row ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by one blank.

    A null text has no words. Rows that repeat a ``doc_id`` with another text
    are documents of their own; rows equal in both are one document, not
    repeats of each other.
    """
    repeats = repeated_windows(docs, WORDS, repeated_passages_in, log2_bits)
    return with_spans(docs, repeats, WORDS).mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """What removing repeated passages does to each of the ``documents``."""
    cut = without_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
