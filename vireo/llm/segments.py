"""Bring the places where long stretches of text repeat together, without comparing documents.

A window is a fixed number of consecutive items (bytes or words) of one
document. The gram with the least hash inside a window is its anchor, so equal
windows have equal anchors at the same place. Consecutive windows with one
anchor form a segment. Only segments whose anchor may occur more than once are
shuffled, keyed by anchor; equal segments are folded into their first one
before and after the shuffle. What remains, a block of different segments
with the same anchors, goes to the search of the caller.

An anchor with more different segments than a task should hold has its windows
keyed by their own content instead, in a second round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vireo.llm.repeats import LOG2_BITS, maybe_repeated, repeat_filter
from vireo.llm.textscan import Words, mix, range_hashes, sliding_minimum, slices, take_ranges, text_bytes, window_hashes, window_sums
from vireo.session import cut_lineage

#: Text that one search works on, and the most that one anchor may bring to it.
BLOCK_BYTES = 1 << 19
ANCHOR_BYTES = 1 << 24

_ROW = "key long, doc long, text_key long, start long, windows long, again boolean, body binary"
_NAMES = [part.split()[0] for part in _ROW.split(", ")]


@dataclass(frozen=True)
class Units:
    """What windows consist of: ``window`` items each, anchored by grams of ``gram`` items.

    ``every`` says that the first copy of a window counts as a repeat too.
    """

    window: int
    gram: int
    words: bool
    every: bool

    def items(self, data: np.ndarray, offsets: np.ndarray):
        """Sums of the grams, offsets of each row's items, and the items' first and last byte."""
        if self.words:
            words = Words(data, offsets)
            return window_sums(words.hashes(), self.gram), words.rows, words.starts, words.ends
        at = np.arange(len(data))
        packed = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
        eights = np.ndarray(len(data), dtype="<u8", buffer=packed, strides=(1,)).astype(np.uint64)
        return window_sums(eights, self.gram // 8, step=8), offsets, at, at + 1


@dataclass
class Rows:
    """Segments of a batch as arrays; ``data[begins:ends]`` is the text of each."""

    key: np.ndarray
    doc: np.ndarray
    text_key: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    again: np.ndarray
    data: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    def take(self, chosen: np.ndarray) -> "Rows":
        of = lambda name: getattr(self, name)[chosen]
        return Rows(*map(of, _NAMES[:-1]), self.data, of("begins"), of("ends"))

    def table(self, bodies: bool = True) -> pa.RecordBatch:
        body = take_ranges(self.data, self.begins, self.ends) if bodies else pa.nulls(len(self.key), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(getattr(self, n)) for n in _NAMES[:-1]] + [body], _NAMES
        )

    def fold(self) -> tuple["Rows", "Rows"]:
        """One segment of each text, the first in document order, and the others."""
        content = range_hashes(self.data, self.begins, self.ends)
        order = np.lexsort((self.start, self.text_key, self.doc, content))
        content = content[order]
        new = np.concatenate(([True], content[1:] != content[:-1]))[: len(order)]
        group = np.cumsum(new) - 1
        first, rest = self.take(order[new]), self.take(order[~new])
        # A row that stands twice in the table is one document, not a repeat of itself.
        of = group[~new]
        other = (rest.doc != first.doc[of]) | (rest.text_key != first.text_key[of]) | (rest.start != first.start[of])
        first.again = first.again | (np.bincount(of, other | rest.again, minlength=len(first.key)) > 0)
        return first, rest.take(other)


def _decided(rows: Rows) -> pa.RecordBatch:
    """Segments all of whose windows are repeats, joined where they follow each other."""
    order = np.lexsort((rows.start, rows.text_key, rows.doc))
    rows = rows.take(order)
    ends = rows.start + rows.windows
    new = np.ones(len(order), dtype=bool)
    new[1:] = (rows.doc[1:] != rows.doc[:-1]) | (rows.text_key[1:] != rows.text_key[:-1]) | (rows.start[1:] != ends[:-1])
    last = np.append(np.flatnonzero(new)[1:], len(order)) - 1 if len(order) else np.zeros(0, int)
    rows, ends = rows.take(new), ends[last]
    rows.windows = ends - rows.start
    rows.key = rows.doc ^ rows.start
    return rows.table(bodies=False)


def _scan(units: Units, data: np.ndarray, offsets: np.ndarray):
    """Segments of a slice of rows: anchor, row, first item, number of windows, first and last byte."""
    grams, rows, begins, ends = units.items(data, offsets)
    if len(begins) < units.window:
        return None
    # The least sum wins, then the first place: the choice depends on the window alone.
    grams_at = np.arange(len(grams), dtype=np.uint64)
    placed = (grams & np.uint64(0xFFFFFFFF00000000)) | grams_at
    anchor = sliding_minimum(placed, units.window - units.gram + 1).astype(np.uint32)
    new = np.ones(len(anchor) + 1, dtype=bool)
    np.not_equal(anchor[1:], anchor[:-1], out=new[1:-1])
    new[rows[rows < len(anchor)]] = True
    start = np.flatnonzero(new)
    owner = np.searchsorted(rows, start[:-1], side="right") - 1
    # Windows that would run into the next row are none.
    windows = np.minimum(start[1:], rows[owner + 1] - units.window + 1) - start[:-1]
    real = windows > 0
    start, owner, windows = start[:-1][real], owner[real], windows[real]
    if not len(start):
        return None
    key = mix(grams[anchor[start]])
    return key, owner, start - rows[owner], windows, begins[start], ends[start + windows + units.window - 2]


#: Marks the windows of a block that repeat elsewhere in it: (units, rows) -> one flag per window.
Search = Callable[[Units, Rows], np.ndarray]


def _search_block(units: Units, search: Search, rows: Rows) -> Iterator[pa.RecordBatch]:
    rows, copies = rows.fold()
    if len(copies.key):
        yield _decided(copies)
    _, anchor, different = np.unique(rows.key, return_inverse=True, return_counts=True)
    alone = different[anchor] == 1
    if units.every:
        yield _decided(rows.take(alone & rows.again))
    # Nothing is left to compare where all segments of an anchor were equal.
    rows = rows.take(~alone)
    if not len(rows.key):
        return
    flags = search(units, rows)
    if units.every:
        flags |= np.repeat(rows.again, rows.windows)
    edges = np.concatenate(([0], np.cumsum(rows.windows)))
    change = np.ones(len(flags), dtype=bool)
    change[1:] = flags[1:] != flags[:-1]
    change[edges[:-1]] = True
    first = np.flatnonzero(change)
    length = np.diff(np.append(first, len(flags)))
    first, length = first[flags[first]], length[flags[first]]
    of = np.searchsorted(edges, first, side="right") - 1
    found = rows.take(of)
    found.start = found.start + first - edges[of]
    found.windows = length
    yield _decided(found)


def _single_windows(units: Units, rows: Rows) -> Rows:
    """Every window as a segment of its own, keyed by its items."""
    of = np.repeat(np.arange(len(rows.key)), rows.windows)
    within = np.arange(len(of)) - np.repeat(np.cumsum(rows.windows) - rows.windows, rows.windows)
    out = rows.take(of)
    if units.words:
        words = Words(rows.data, np.unique(np.concatenate((rows.begins, rows.ends, [0, len(rows.data)]))))
        at = np.searchsorted(words.starts, rows.begins)[of] + within
        out.begins, out.ends = words.starts[at], words.ends[at + units.window - 1]
        # Equal words meet whatever white space is between them.
        out.key = window_hashes(words.hashes(), units.window)[at].view(np.int64)
    else:
        out.begins = out.begins + within
        out.ends = out.begins + units.window
        out.key = range_hashes(out.data, out.begins, out.ends).view(np.int64)
    out.start = out.start + within
    out.windows = np.ones(len(of), dtype=np.int64)
    return out


def _rows(batch: pa.RecordBatch) -> Rows:
    data, offsets = text_bytes(batch.column("body"))
    of = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
    return Rows(*map(of, _NAMES[:-1]), data, offsets[:-1], offsets[1:])


def _resolve(units: Units, search: Search, anchor_bytes: int):
    """Work through segments ordered by anchor, a block of whole anchors at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        spread = None
        for batch in batches:
            # A column that Spark knows to have no nulls would give the output two schemas.
            batch = pa.RecordBatch.from_arrays(batch.columns, _NAMES)
            decided = batch.column("body").is_null()
            yield batch.filter(decided)
            batch = batch.filter(pc.invert(decided))
            keys = batch.column("key").to_numpy()
            if spread is not None and len(keys):
                same = int(np.searchsorted(keys, spread, side="right"))
                if same:
                    yield from _spread(units, _rows(batch.slice(0, same)))
                batch, keys = batch.slice(same), keys[same:]
                spread = spread if not len(keys) else None
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (waiting and waiting[-1].column("key")[-1].as_py() != keys[0]):
                # All but the last anchor is complete.
                done = pa.concat_batches([*waiting, batch.slice(0, cut)])
                waiting = [batch.slice(cut)]
                for part in _blocks(done):
                    yield from _search_block(units, search, _rows(part))
            else:
                waiting.append(batch)
            if sum(b.nbytes for b in waiting) > anchor_bytes:
                first, copies = _rows(pa.concat_batches(waiting)).fold()
                yield _decided(copies)
                waiting = [first.table()]
                if waiting[0].nbytes > anchor_bytes // 2:
                    yield from _spread(units, first)
                    waiting, spread = [], keys[-1]
        if waiting:
            for part in _blocks(pa.concat_batches(waiting)):
                yield from _search_block(units, search, _rows(part))

    return run


def _blocks(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut rows ordered by anchor into blocks of about BLOCK_BYTES, never inside an anchor."""
    keys = rows.column("key").to_numpy()
    if not len(keys):
        return
    _, offsets = text_bytes(rows.column("body"))
    firsts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    bounds = np.append(firsts, len(keys))
    at = 0
    while at < len(firsts):
        end = int(np.searchsorted(offsets[bounds], offsets[bounds[at]] + BLOCK_BYTES, side="right")) - 1
        end = min(max(end, at + 1), len(firsts))
        yield rows.slice(bounds[at], bounds[end] - bounds[at])
        at = end


def _spread(units: Units, rows: Rows) -> Iterator[pa.RecordBatch]:
    size = np.cumsum(rows.windows * (rows.ends - rows.begins))
    for part in np.unique(size // ANCHOR_BYTES):
        yield _single_windows(units, rows.take(np.flatnonzero(size // ANCHOR_BYTES == part))).table()


def document_key() -> tuple[Column, Column]:
    """Columns that tell documents apart: the id (null is smallest) and a hash of the text.

    With the hash, rows that repeat an id with another text are documents of
    their own; rows equal in both are one document.
    """
    return F.coalesce("doc_id", F.lit(-(2**63))).alias("doc"), F.xxhash64("text").alias("text_key")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def repeated_windows(docs: DataFrame, units: Units, search: Search, log2_bits: int = LOG2_BITS) -> DataFrame:
    """Runs of repeated windows: ``doc``, ``text_key``, ``start`` and ``windows`` (their number).

    ``search`` compares the different segments of a block. A segment equal to
    an earlier one is a repeat as a whole; the earliest carries ``again``.
    """

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, offsets in slices(batch.column(0)):
            found = _scan(units, data, offsets)
            if found:
                yield found[0]

    seen = repeat_filter(docs.select("text"), anchors, log2_bits)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, text_key = (batch.column(i).to_numpy() for i in (0, 1))
            for row, data, offsets in slices(batch.column(2)):
                found = _scan(units, data, offsets)
                if not found:
                    continue
                anchor, owner, start, windows, begins, ends = (x[maybe_repeated(seen.value, found[0])] for x in found)
                rows = Rows(
                    anchor.view(np.int64), doc[row + owner], text_key[row + owner], start, windows,
                    np.zeros(len(anchor), dtype=bool), data, begins, ends,
                )
                first, copies = rows.fold()
                yield _decided(copies)
                yield first.table()

    found = docs.select(*document_key(), "text").mapInArrow(segments, _ROW)
    by_anchor = found.repartition("key").sortWithinPartitions("key")
    once = cut_lineage(by_anchor.mapInArrow(_resolve(units, search, ANCHOR_BYTES), _ROW), "repeats")
    spread = once.where("body is not null").repartition("key").sortWithinPartitions("key")
    # Equal windows fold into one, so an anchor that is a whole window needs no limit.
    rest = spread.mapInArrow(_resolve(units, search, 1 << 40), _ROW)
    columns = ["doc", "text_key", "start", "windows"]
    return once.where("body is null").select(*columns).union(rest.select(*columns))


def with_spans(docs: DataFrame, repeats: DataFrame, units: Units) -> DataFrame:
    """Each document (``doc_id``, ``text``) with ``spans``: first and past-last item of its repeats."""
    span = F.struct(F.col("start").alias("first"), (F.col("start") + F.col("windows") + units.window - 1).alias("end"))
    spans = repeats.groupBy("doc", "text_key").agg(F.collect_list(span).alias("spans"))
    return docs.select("doc_id", "text", *document_key()).join(spans, ["doc", "text_key"], "left").select("doc_id", "text", "spans")


def covered(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Which items the spans of some rows cover; ``offsets`` places each row's items."""
    counts = pc.fill_null(pc.list_value_length(spans), 0).to_numpy()
    pairs = spans.flatten()
    base = np.repeat(offsets[:-1], counts)
    depth = np.bincount(pairs.field("first").to_numpy() + base, minlength=offsets[-1] + 1)
    depth -= np.bincount(pairs.field("end").to_numpy() + base, minlength=offsets[-1] + 1)
    return np.cumsum(depth[:-1]) > 0
