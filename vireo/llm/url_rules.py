"""Allow and block rules over page addresses, matched by one bit-parallel automaton.

Rules are globs. All of them are packed into the bits of a few 64-bit words,
one bit for each place in a glob, and advance together: a step of the
automaton reads one byte of every address of a batch.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.llm.textscan import text_bytes
from vireo.sources import table_path

#: (verdict, host and path): a rule holds for its host and all subdomains, where the path begins like the rule's.
PAGE_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


class GlobAutomaton:
    """Matches many globs against many byte strings at once.

    In a glob ``?`` stands for one byte other than ``/``, ``*`` for any run of
    bytes without ``/`` and ``**`` for any run of bytes.
    """

    def __init__(self, globs: Sequence[str]):
        steps, starts, finals, loops = [], [], [], {}
        for glob in globs:
            starts.append(len(steps))
            steps.append(None)
            data, i = glob.encode(), 0
            while i < len(data):
                if data[i : i + 2] == b"**":
                    loops[len(steps) - 1] = True
                    i += 2
                elif data[i : i + 1] == b"*":
                    loops.setdefault(len(steps) - 1, False)
                    i += 1
                else:
                    steps.append(data[i])
                    i += 1
            finals.append(len(steps) - 1)
        self.words = -(-len(steps) // 64)
        self.finals = finals
        self.begin = self._mask(starts)
        self.accepts = np.zeros((256, self.words), dtype=np.uint64)
        self.stays = np.zeros((256, self.words), dtype=np.uint64)
        for byte in range(256):
            fits = [i for i, s in enumerate(steps) if s == byte or (s == ord("?") and byte != ord("/"))]
            self.accepts[byte] = self._mask(fits)
            self.stays[byte] = self._mask([i for i, every in loops.items() if every or byte != ord("/")])
        #: Places that nothing leaves: the end of a glob that closes with ``**``.
        self.settled = self._mask([i for i in finals if loops.get(i)])

    def _mask(self, places: Sequence[int]) -> np.ndarray:
        mask = np.zeros(self.words, dtype=np.uint64)
        for place in places:
            mask[place // 64] |= np.uint64(1 << (place % 64))
        return mask

    def match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row of flags per byte string, one column per glob."""
        state = np.tile(self.begin, (len(offsets) - 1, 1))
        ends = offsets[1:]
        live, at = np.flatnonzero(ends > offsets[:-1]), offsets[:-1].copy()
        while len(live):
            now = state[live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            byte = data[at[live]]
            now = (moved & self.accepts[byte]) | (now & self.stays[byte])
            state[live] = now
            at[live] += 1
            # An address is done at its end, or once no place can change any more.
            live = live[(at[live] < ends[live]) & ((now & ~self.settled) != 0).any(axis=1)]
        return np.stack([(state[:, f // 64] >> np.uint64(f % 64)) & np.uint64(1) == 1 for f in self.finals], axis=1)


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = PAGE_RULES, otherwise: str = "allow"
) -> DataFrame:
    """Judge the ``url`` of every page.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``. The
    host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, A-Z lower-cased; the path follows up to ``?``, ``#`` or the end. A
    null url or one without ``://`` has neither. Of the rules that hold the
    longest decides, the first given among equally long ones; where none
    holds, ``rule`` is null and the verdict is ``otherwise``. Repeated rows
    are judged each, and other columns are not read.
    """
    ranked = sorted(rules, key=lambda r: -len(r[1]))
    automaton = GlobAutomaton([f"*.{rule}**" for _, rule in ranked])
    names = pa.array([rule for _, rule in ranked] + [None], pa.string())
    verdicts = pa.array([verdict for verdict, _ in ranked] + [otherwise], pa.string())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = automaton.match(*text_bytes(batch.column("address")))
            held = np.concatenate((held, np.ones((len(held), 1), dtype=bool)), axis=1)
            first = pa.array(held.argmax(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(3)] + [names.take(first), verdicts.take(first)],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    part = lambda i: F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", i), F.lit(""))
    host = F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase)
    split = pages.select("page_id", host.alias("host"), part(2).alias("path"))
    return split.withColumn("address", F.concat(F.lit("."), "host", "path")).mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string"
    )


def judged_pages(spark, data_dir: str) -> DataFrame:
    """The verdict on every page of ``pages``."""
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")))
