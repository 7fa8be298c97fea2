"""Exact-size reproducible splits and samples, and global row positions.

``randomSplit`` and ``sample`` give sizes that vary with partitioning. Here a
row's place in the shuffle is its MD5 key, so ``floor(p / 100 * n)`` rows are
taken exactly and the same rows are taken on any cluster.

A global rank would need one task to see every row. But MD5 is uniform, so the
last row taken lies close to ``p`` per cent of the key space. One scan of the
row ids counts the keys below that point and keeps the few around it; their
order gives the exact key at the cut, and one filter then marks the rows. Any
number of draws share the scan.

Splits within groups, whose number is not known, count keys by their leading
digits instead and rank only the rows that share those of the cut.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vireo.functions.columns import hash_key
from vireo.session import cut_lineage

#: How far around its expected place a cut is looked for at first, in standard deviations.
DEVIATIONS = 6.0

#: Keys that one task computes where many draws are made at once.
TASK_KEYS = 10_000_000

_SHIFTS = [n for four in ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)) for n in four * 4]
_SINES = [int(abs(math.sin(i + 1)) * 2**32) for i in range(64)]


def spread(df: DataFrame, rows: int, draws: int) -> DataFrame:
    """``df`` dealt out over as many tasks as ``draws`` keys for each of its ``rows`` rows need.

    Input is otherwise cut by its size, and a few megabytes of ids make one task.
    """
    tasks = -(-rows * draws // TASK_KEYS)
    return df.repartition(tasks) if draws > 1 and tasks > 1 else df


class LeadingKeys:
    """The first 64 bits of the MD5 of a seed and a text, for all texts at once and any number of seeds."""

    def __init__(self, texts: Sequence[bytes]):
        self.texts = texts
        self.longest = max(map(len, texts), default=0)
        self._blocks: dict[int, list[np.ndarray | int]] = {}

    def _block(self, start: int) -> list[np.ndarray | int]:
        """The 16 words that MD5 reads when the texts begin at byte ``start``; a word equal in all rows is one number."""
        if start not in self._blocks:
            rows = b"".join([(b"\0" * start + text + b"\x80").ljust(56, b"\0") for text in self.texts])
            words = np.zeros((16, len(self.texts)), dtype=np.uint32)
            words[:14] = np.frombuffer(rows, dtype="<u4").reshape(-1, 14).T
            words[14] = [8 * (start + len(text)) for text in self.texts]
            self._blocks[start] = [int(w[0]) if (w == w[0]).all() else w for w in words]
        return self._blocks[start]

    def of(self, seed: bytes) -> np.ndarray:
        if not self.texts:
            return np.zeros(0, dtype=np.uint64)
        if len(seed) + self.longest > 55:
            # More than one block of MD5.
            return np.array([int.from_bytes(md5(seed + text).digest()[:8], "big") for text in self.texts], dtype=np.uint64)
        block = self._block(len(seed))
        head = np.frombuffer(seed.ljust(64, b"\0"), dtype="<u4").tolist()
        first = [0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476]
        a, b, c, d = (np.full(len(self.texts), n, dtype=np.uint32) for n in first)
        for i in range(64):
            if i < 16:
                mixed, at = d ^ (b & (c ^ d)), i
            elif i < 32:
                mixed, at = c ^ (d & (b ^ c)), (5 * i + 1) % 16
            elif i < 48:
                mixed, at = b ^ c ^ d, (3 * i + 5) % 16
            else:
                mixed, at = c ^ (b | ~d), 7 * i % 16
            added = _SINES[i] + head[at]
            if isinstance(block[at], int):
                added += block[at]
            else:
                mixed += block[at]
            mixed += a
            mixed += np.uint32(added % 2**32)
            turned = mixed << np.uint32(_SHIFTS[i])
            mixed >>= np.uint32(32 - _SHIFTS[i])
            turned |= mixed
            turned += b
            a, b, c, d = d, turned, b, c
        a, b = a + np.uint32(first[0]), b + np.uint32(first[1])
        return (a.byteswap().astype(np.uint64) << np.uint64(32)) | b.byteswap()


@dataclass(frozen=True)
class Cut:
    """The last key of a draw, as MD5 digest and row id. All digests are above ``b""`` and below ``b"\xff" * 17``."""

    digest: bytes
    row_id: int = 0


def _reach(share: float, rows: int, deviations: float) -> float:
    """How far around ``share`` of the key space the cut of ``rows`` rows is looked for."""
    return deviations * (math.sqrt(share * (1 - share) / max(rows, 1)) + 1 / max(rows, 1))


def find_cuts(
    ids: DataFrame, row_id: str, draws: Sequence[tuple[str, float]], deviations: float = DEVIATIONS
) -> list[Cut]:
    """The cut of every draw: the key of its last row in shuffle order.

    A draw is a seed text and a percentage. Its rows are the first
    ``floor(percentage / 100 * n)`` by the MD5 of ``'seed:row_id'``, then
    ``row_id``. Reads ``ids`` once, or twice for many draws; only draws whose cut
    is missed, one in hundreds of millions, are looked for again in a wider range.
    """
    # With many draws, knowing the number of rows keeps the range narrow from the start.
    expected = ids.count() if len(draws) > 1 else 0
    texts = spread(ids.select(row_id), expected, len(draws)).select(
        F.col(row_id).cast("long").alias("row_id"),
        F.coalesce(F.concat(F.lit(":"), F.col(row_id).cast("string")), F.lit("")).cast("binary").alias("text"),
    )
    shares = [percent / 100 for _, percent in draws]
    middles = [min(int(share * 2**64), 2**64 - 1) for share in shares]

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = 0
        below = [0] * len(draws)
        kept: list[list[pa.RecordBatch]] = [[] for _ in draws]
        for batch in batches:
            named = batch.column(1).to_pylist()
            keys = LeadingKeys(named)
            rows += len(named)
            for i, (seed, _) in enumerate(draws):
                start = seed.encode()
                key, middle = keys.of(start), np.uint64(middles[i])
                under = key < middle
                below[i] += int(under.sum())
                away = np.where(under, middle - key, key - middle) / 2.0**64
                near = np.flatnonzero(away <= _reach(shares[i], max(rows, expected), deviations))
                # The range narrows with every batch, so about the square root of all rows is kept.
                own = [md5(start + named[n]).digest() for n in near.tolist()]
                kept[i].append(_near_cut(i, away[near], under[near], own, batch.column(0).take(pa.array(near))))
        for i, parts in enumerate(kept):
            yield _near_cut(i, [None], [None], [None], [None], rows, below[i])
            yield from parts

    scanned = cut_lineage(
        texts.mapInArrow(around, "draw int, away double, under boolean, digest binary, row_id long, n long, below long"), "cuts"
    )
    # One row per draw.
    totals = {r["draw"]: r for r in scanned.where("digest is null").groupBy("draw").agg(F.sum("n").alias("n"), F.sum("below").alias("below")).collect()}
    cuts: dict[int, Cut] = {}
    wanted = []
    for i, share in enumerate(shares):
        n = totals[i]["n"] if i in totals else 0
        take = math.floor(share * float(n))
        if take in (0, n):
            cuts[i] = Cut(b"" if take == 0 else b"\xff" * 17)
        else:
            wanted.append((i, _reach(share, n, deviations), take - totals[i]["below"]))
    if wanted:
        targets = ids.sparkSession.createDataFrame(wanted, "draw int, reach double, place long")
        near = scanned.where("digest is not null").join(F.broadcast(targets), "draw").where("away <= reach")
        # About the square root of the rows of a draw.
        by_draw = Window.partitionBy("draw")
        placed = near.withColumn("own", F.row_number().over(by_draw.orderBy("digest", F.asc_nulls_first("row_id")))).withColumn(
            "lower", F.count_if("under").over(by_draw)
        )
        for r in placed.where("own - lower = place").select("draw", "digest", "row_id").collect():
            cuts[r["draw"]] = Cut(bytes(r["digest"]), r["row_id"])
    missed = [i for i in range(len(draws)) if i not in cuts]
    if missed:
        cuts |= dict(zip(missed, find_cuts(ids, row_id, [draws[i] for i in missed], deviations * 8)))
    return [cuts[i] for i in range(len(draws))]


def _near_cut(draw, away, under, digests, row_ids, n=None, below=None) -> pa.RecordBatch:
    size = len(digests)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([draw] * size, pa.int32()),
            pa.array(away, pa.float64()),
            pa.array(under, pa.bool_()),
            pa.array(digests, pa.binary()),
            row_ids if isinstance(row_ids, pa.Array) else pa.array(row_ids, pa.int64()),
            pa.array([n] * size, pa.int64()),
            pa.array([below] * size, pa.int64()),
        ],
        ["draw", "away", "under", "digest", "row_id", "n", "below"],
    )


def up_to(cut: Cut, key: Column, row_id: str) -> Column:
    """Whether the row with this MD5 key, in hexadecimal, is drawn."""
    last = F.lit(cut.digest.hex())
    return (key < last) | ((key == last) & (F.coalesce(F.col(row_id), F.lit(cut.row_id)) <= F.lit(cut.row_id)))


def take_by_hash(
    df: DataFrame,
    key: Column,
    tiebreak: str,
    percent: Column | float,
    by: Sequence[str] = (),
    digits: int = 3,
    flag: str = "taken",
) -> DataFrame:
    """Flag the first ``floor(percent / 100 * n)`` rows of each group in (key, tiebreak) order.

    ``percent`` may be a number or a column constant within each group (for
    one pass over many samples). ``n`` is the group's row count. The cut is
    computed in doubles, so 29 per cent of 100 rows is 28.
    """
    by = list(by)
    pct = percent if isinstance(percent, Column) else F.lit(float(percent))
    keyed = df.withColumns(
        {"_h": key, "_pct": pct.cast("double")}
    ).withColumn("_b", F.substring("_h", 1, digits))
    counts = keyed.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_c"), F.first("_pct").alias("_p"))
    w_cum = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*by)
    bounds = (
        counts.withColumn("_end", F.sum("_c").over(w_cum))
        .withColumn("_n", F.sum("_c").over(w_all))
        .withColumn("_m", F.floor(F.col("_p") / 100.0 * F.col("_n").cast("double")))
        .withColumn("_start", F.col("_end") - F.col("_c"))
        .select(*by, "_b", "_start", "_end", "_m")
    )
    joined = keyed.join(bounds, [*by, "_b"])
    whole = joined.where((F.col("_end") <= F.col("_m")) | (F.col("_start") >= F.col("_m"))).withColumn(
        flag, F.col("_end") <= F.col("_m")
    )
    straddle = joined.where((F.col("_start") < F.col("_m")) & (F.col("_end") > F.col("_m")))
    w_rank = Window.partitionBy(*by, "_b").orderBy("_h", tiebreak)
    ranked = straddle.withColumn(flag, F.col("_start") + F.row_number().over(w_rank) <= F.col("_m"))
    cols = [c for c in df.columns] + [flag]
    return whole.select(*cols).unionByName(ranked.select(*cols))


def split_exact(
    df: DataFrame, row_id: str, p: float = 75.0, seed: int = 42, by: Sequence[str] = (), side: str = "side"
) -> DataFrame:
    """Seeded split: exactly ``floor(p / 100 * n)`` rows ``'train'``, the rest ``'test'``.

    Rows are ordered by the MD5 of ``'seed:row_id'``, then ``row_id``. With
    ``by``, every group is split on its own. ``row_id`` should be unique: rows
    that repeat it fall on the same side.
    """
    if not 0 <= p <= 100:
        raise ValueError("p must be between 0 and 100")
    key = hash_key([seed], row_id)
    if by:
        flagged = take_by_hash(df, key, row_id, p, by=by, flag="_train")
        return flagged.withColumn(side, F.when(F.col("_train"), "train").otherwise("test")).drop("_train")
    cut = find_cuts(df, row_id, [(str(seed), p)])[0]
    return df.withColumn(side, F.when(up_to(cut, key, row_id), "train").otherwise("test"))


def sample_exact(
    df: DataFrame, row_id: str, pct: Column | float, trial: Column | int, seed: int = 42, by: Sequence[str] = ()
) -> DataFrame:
    """Draw ``floor(pct / 100 * n)`` rows without replacement, per trial.

    The order is the MD5 of ``'seed:pct:trial:row_id'``, so every (pct, trial)
    pair gets its own reproducible draw. Rows are drawn, not keys: a repeated
    house id brings only its drawn rows. With ``by``, ``pct`` and ``trial`` may
    be columns that are constant within each group.
    """
    if by:
        pct, trial = (x if isinstance(x, Column) else F.lit(int(x)) for x in (pct, trial))
        flagged = take_by_hash(df, hash_key([seed, pct, trial], row_id), row_id, pct, by=by, flag="_drawn")
        return flagged.where("_drawn").drop("_drawn")
    cut = find_cuts(df, row_id, [(f"{seed}:{int(pct)}:{int(trial)}", pct)])[0]
    return df.where(up_to(cut, hash_key([seed, int(pct), int(trial)], row_id), row_id))


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """1-based position of every row in ``order``, with no single-task window.

    Range partitioning splits the sort key (a hot key is split too, by the
    later sort columns), each partition is sorted locally, and
    ``monotonically_increasing_id`` numbers rows within a partition. Partition
    sizes (one number per partition) give the offsets. The numbered rows are
    checkpointed first so both passes see the same partitioning.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = cut_lineage(
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumns({"_part": F.shiftright("_mid", 33), "_local": F.col("_mid").bitwiseAND((1 << 33) - 1)})
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(w), F.lit(0))).select("_part", "_offset")
    # One row per partition: bounded by the partition count, not the data.
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_mid", "_part", "_local", "_offset")
    )
