"""Find benchmark passages in documents, also when they were edited.

A passage with at most ``k`` edits leaves one of ``k + 1`` pieces of the
benchmark item intact. All pieces are looked up in each text at once, and
around every hit the edit distance of the whole item is computed with the bits
of one integer per column of the distance table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.sources import table_path

#: Edits allowed, in hundredths of the item's characters, and the shortest item that names a leak.
EDIT_PERCENT = 5
MIN_CHARS = 20

#: Characters of items that one pass over the documents looks for.
BLOCK_CHARS = 1_000_000


def plain(text: str | None) -> str:
    """Lower case, with one blank for each run of white space."""
    return " ".join((text or "").lower().split())


def closest(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``pattern`` to any stretch of ``text``, and where the first such stretch ends.

    Holds each column of differences in two integers with one bit for each
    character of the pattern, so a column costs a few operations.
    """
    size = len(pattern)
    places: dict[str, int] = {}
    for i, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << i
    every, last = (1 << size) - 1, 1 << size - 1
    rises, falls, distance = every, 0, size
    best = size, 0
    for end, char in enumerate(text, 1):
        same = places.get(char, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | ~(diagonal | rises) & every, rises & diagonal
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 & every, down << 1 & every
        rises, falls = down | ~(diagonal | up) & every, up & diagonal
        if distance < best[0]:
            best = distance, end
    return best


class PassageFinder:
    """Looks for a block of items, ``(item_id, plain text)``, in plain texts."""

    def __init__(self, items: list[tuple[int, str]], percent: int = EDIT_PERCENT):
        from ahocorasick import Automaton

        self.items = items
        self.edits = [len(text) * percent // 100 for _, text in items]
        self.pieces = Automaton()
        for number, (_, text) in enumerate(items):
            parts = self.edits[number] + 1
            cuts = [len(text) * i // parts for i in range(parts + 1)]
            for start, end in zip(cuts, cuts[1:]):
                piece = text[start:end]
                self.pieces.add_word(piece, (*self.pieces.get(piece, ()), (number, end)))
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """The closest passage for each item that occurs: item id, edits, start and end in ``text``."""
        tried: dict[int, int] = {}
        best: dict[int, tuple[int, int, int]] = {}
        for at, hits in self.pieces.iter(text):
            for number, end in hits:
                item, allowed = self.items[number][1], self.edits[number]
                begin = at + 1 - end
                if number in best and best[number][0] == 0 or tried.get(number) == begin:
                    continue
                tried[number] = begin
                low = max(0, begin - allowed)
                edits, stop = closest(item, text[low : begin + len(item) + allowed])
                if edits <= allowed and (number not in best or edits < best[number][0]):
                    stop += low
                    back = closest(item[::-1], text[max(0, stop - len(item) - edits) : stop][::-1])[1]
                    best[number] = edits, stop - back, stop
        for number, found in best.items():
            yield (self.items[number][0], *found)


def keyed_passages(docs: DataFrame, benchmark: DataFrame, percent: int = EDIT_PERCENT, min_chars: int = MIN_CHARS) -> DataFrame:
    """Find the items of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns a row for each document and item where the whole item occurs with
    edits of at most ``percent`` hundredths of its characters: ``doc_id``,
    ``item_id``, ``edits``, and ``start`` and ``end`` of the closest passage.
    Letter case and the kind and amount of white space do not matter; places
    count in the text after both are evened out.

    Null and empty texts contain nothing. Items of fewer than ``min_chars``
    characters are too short to name a leak and are not looked for. Repeated rows of
    either table give repeated rows. Items are looked for in blocks of a fixed
    size, one pass over the documents for each.

    A last column, ``text_key``, is a hash of the document's text, which tells
    apart rows whose ``doc_id`` is null or repeats.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.length("text") >= max(1, min_chars)).select("item_id", "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_CHARS))
    schema = "doc_id long, item_id long, edits int, start int, end int, text_key long"
    passes = []
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().to_pylist()
        texts = [(r["item_id"], plain(r["text"])) for r in mine]
        wanted = spark.sparkContext.broadcast([t for t in texts if len(t[1]) >= max(1, min_chars)])

        def find(batches: Iterator[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            finder = PassageFinder(wanted.value, percent) if wanted.value else None
            for batch in batches:
                rows = []
                keys = (batch.column(i).to_pylist() for i in (0, 2))
                for doc_id, text_key, text in zip(*keys, batch.column(1)) if finder else ():
                    rows += [(doc_id, *found, text_key) for found in finder.find(plain(text.as_py()))]
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
                columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits", "start", "end", "text_key"])

        passes.append(docs.select("doc_id", "text", F.xxhash64("text")).mapInArrow(find, schema))
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)
    return found


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, percent: int = EDIT_PERCENT, min_chars: int = MIN_CHARS) -> DataFrame:
    """``keyed_passages`` without the hash of the text."""
    return keyed_passages(docs, benchmark, percent, min_chars).drop("text_key")


def leaked_passages(spark, data_dir: str) -> DataFrame:
    """Every item of ``benchmark`` found in any of the ``documents``."""
    read = lambda name: spark.read.parquet(table_path(data_dir, name))
    return benchmark_passages(read("documents"), read("benchmark"))
