"""Vector codes: each part of a vector is replaced by the nearest entry of a small codebook.

Codebooks are learned in rounds: every part is assigned to its nearest entry,
then every entry moves to the mean of its parts. Most parts keep their entry,
and Drake and Hamerly's adaptive bounds show that without comparing all
entries. Each part carries its ``b`` closest entries, a lower bound on the
distance to each, in order, and one outer bound for all others. When entries
move, the bounds shrink by the way moved. The distance to the part's own entry
then tells how many of the bounded entries could be nearer; only those are
compared again, in exact whole numbers, and all entries only where the outer
bound fails too. ``b`` shrinks to what a batch needed.

All distances and means are whole numbers, so the codes do not depend on how
Spark deals out the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vireo.functions.columns import finite
from vireo.session import cut_lineage
from vireo.sources import table_path

PARTS = 16
ENTRIES = 64
ROUNDS = 2

#: Whole steps per unit of a component, and the largest component in steps.
STEPS = 256
MOST_STEPS = 1 << 22

#: Entries that a part keeps bounds for at first.
CLOSEST = 8

#: Share of a batch's parts whose uncertain entries the next bounds must cover.
_COVERED = 0.99

_ROWS = "vec_id long, label int, steps array<int>, code binary, near binary, bounds binary"


@dataclass(frozen=True)
class VectorCodes:
    """The coded vectors and ``codebooks[part, entry]``, in steps.

    ``rows`` has ``vec_id``, ``label``, ``code`` (a byte per part) and ``error``.
    """

    rows: DataFrame
    codebooks: np.ndarray


def in_steps(vector: Column) -> Column:
    """Components as whole steps, rounded down."""

    def step(x: Column) -> Column:
        x = x.cast("double") * STEPS
        return F.when(F.abs(x) < MOST_STEPS, F.floor(x).cast("int")).otherwise(
            F.raise_error(F.lit(f"vector components must be smaller than {MOST_STEPS // STEPS}")).cast("int")
        )

    return F.transform(vector, step)


def _ranked(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance and number of entries, packed as ``distance * 256 + number``.

    ``entries`` holds one codebook for all ``parts`` (entries x width), or the
    few entries to compare with each part (parts x entries x width).
    """
    total = np.zeros((len(parts), entries.shape[-2]), dtype=np.int64)
    for i in range(parts.shape[1]):
        apart = parts[:, i, None] - entries[..., i]
        total += apart * apart
    return total << 8


def _in_order(bounds: np.ndarray) -> np.ndarray:
    """Lower bounds that do not fall from one entry to the next."""
    return np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]


def nearest_with_bounds(parts: np.ndarray, codebook: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``b`` nearest entries of each part, and lower bounds for all but the first.

    ``bounds[:, i]`` is for entry ``near[:, i + 1]``; the last one is the outer
    bound for every entry not in ``near``. Of equally near entries the one with
    the lower number comes first.
    """
    b = min(b, len(codebook))
    ranked = np.sort(_ranked(parts, codebook) + np.arange(len(codebook)), axis=1)[:, : b + 1]
    bounds = np.full((len(parts), b), np.inf)
    bounds[:, : ranked.shape[1] - 1] = np.sqrt(ranked[:, 1:] >> 8)
    return (ranked[:, :b] & 255).astype(np.uint8), bounds


def nearest_again(
    parts: np.ndarray, codebook: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``near`` and ``bounds`` after the entries moved, and how many entries each part had to compare.

    ``moved`` is the way that each entry moved. Only entries whose bound does
    not exceed the distance to the part's own entry are compared; a count of
    ``b`` means that the outer bound failed and all entries were.
    """
    b = near.shape[1]
    shrunk = bounds.copy()
    shrunk[:, :-1] -= moved[near[:, 1:]]
    shrunk[:, -1] -= moved.max()
    shrunk = _in_order(shrunk)
    own = np.sqrt(_ranked(parts, codebook[near[:, :1]])[:, 0] >> 8)
    uncertain = (shrunk <= own[:, None]).sum(axis=1)
    near = near.copy()
    for depth in np.unique(uncertain[uncertain > 0]).tolist():
        at = np.flatnonzero(uncertain == depth)
        if depth == b:
            near[at], shrunk[at] = nearest_with_bounds(parts[at], codebook, b)
            continue
        some = near[at, : depth + 1]
        ranked = np.sort(_ranked(parts[at], codebook[some]) + some, axis=1)
        near[at, : depth + 1] = ranked & 255
        shrunk[at, :depth] = np.sqrt(ranked[:, 1:] >> 8)
    return near, _in_order(shrunk), uncertain


def _steps(column: pa.Array, parts: int) -> np.ndarray:
    """The vectors of a column as ``rows x parts x width``."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(len(column), parts, -1)


def _blobs(values: np.ndarray) -> pa.Array:
    """One binary value per row."""
    width = values[0].nbytes if len(values) else 0
    ends = np.arange(len(values) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def _assigned(batch: pa.RecordBatch, near: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    # Rounded down to single precision, so that they stay lower bounds.
    bounds = np.nextafter(bounds.astype(np.float32), np.float32(-np.inf))
    columns = [batch.column(i) for i in range(3)] + [_blobs(near[:, :, 0]), _blobs(near), _blobs(bounds)]
    return pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "steps", "code", "near", "bounds"])


def _first_assignment(rows: DataFrame, codebooks: np.ndarray, closest: int) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                steps = _steps(batch.column(2), len(codebooks))
                found = [nearest_with_bounds(steps[:, p], book, closest) for p, book in enumerate(codebooks)]
                yield _assigned(batch, np.stack([n for n, _ in found], axis=1), np.stack([x for _, x in found], axis=1))

    return rows.mapInArrow(assign, _ROWS)


def _next_assignment(rows: DataFrame, codebooks: np.ndarray, before: np.ndarray) -> DataFrame:
    moved = np.sqrt(((codebooks - before) ** 2).sum(axis=2))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Batches that needed fewer bounds wrote shorter lists.
            lengths = np.array([len(x.as_buffer()) for x in batch.column(4)]) // len(codebooks)
            for b in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == b))
                steps = _steps(part.column(2), len(codebooks))
                shape = (part.num_rows, len(codebooks), b)
                near = np.frombuffer(b"".join(part.column(4).to_pylist()), dtype=np.uint8).reshape(shape)
                bounds = np.frombuffer(b"".join(part.column(5).to_pylist()), dtype=np.float32).reshape(shape).astype(float)
                found = [
                    nearest_again(steps[:, p], book, moved[p], near[:, p], bounds[:, p]) for p, book in enumerate(codebooks)
                ]
                near, bounds, used = (np.stack(x, axis=1) for x in zip(*found))
                needed = min(b, 1 + int(np.quantile(used, _COVERED)))
                # The first bound left out holds for all entries after it.
                yield _assigned(part, near[:, :, :needed], bounds[:, :, :needed])

    return rows.mapInArrow(assign, _ROWS)


def _averaged(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                steps = _steps(batch.column(0), parts)
                codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint8).reshape(-1, parts)
                at = (codes + np.arange(parts) * entries).ravel()
                sums[:, width] += np.bincount(at, minlength=len(sums))
                for i in range(width):
                    # Sums of a batch are far below 2**53, so doubles hold them exactly.
                    sums[:, i] += np.bincount(at, steps[:, :, i].ravel(), len(sums)).astype(np.int64)
        used = np.flatnonzero(sums[:, width])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int64()), *(pa.array(sums[used, i]) for i in range(width + 1))],
            ["entry", *(f"s{i}" for i in range(width + 1))],
        )

    columns = [f"s{i}" for i in range(width + 1)]
    summed = rows.select("steps", "code").mapInArrow(totals, ", ".join(["entry long", *(f"{c} long" for c in columns)]))
    # One row per codebook entry: their number is a parameter.
    table = summed.groupBy("entry").agg(*(F.sum(c).alias(c) for c in columns)).toPandas().to_numpy(dtype=np.int64)
    moved = codebooks.reshape(-1, width).copy()
    moved[table[:, 0]] = table[:, 1:-1] // table[:, -1:]
    return moved.reshape(codebooks.shape)


def _with_errors(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                steps = _steps(batch.column(2), len(codebooks))
                codes = np.frombuffer(b"".join(batch.column(3).to_pylist()), dtype=np.uint8).reshape(len(steps), -1)
                error = ((steps - codebooks[np.arange(len(codebooks)), codes]) ** 2).sum(axis=(1, 2))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), batch.column(3), pa.array(error)], ["vec_id", "label", "code", "error"]
                )

    return rows.mapInArrow(measure, "vec_id long, label int, code binary, error long")


def code_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, closest: int = CLOSEST
) -> VectorCodes:
    """Learn codebooks from ``vectors`` and code every vector with them.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of floats) and
    ``label``; other columns are not read. Vectors that are null, or hold a
    null, NaN or infinite component, are left out; all others, repeated ones
    too, give one row each. The codebooks start as the parts of the
    ``entries`` vectors with the smallest ``vec_id`` (null comes last, and the
    smaller vector first where ids repeat); with fewer vectors they are
    smaller. Without vectors there are no rows and no codebooks.

    Vectors of different lengths, a length that ``parts`` does not divide and
    components of 16,384 or more are errors.
    """
    if not 1 <= entries <= 256 or parts < 1 or closest < 1:
        raise ValueError("entries must be from 1 to 256, parts and closest at least 1")
    whole = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: finite(x.cast("double")))
    rows = vectors.where(whole).select("vec_id", "label", in_steps(F.col("embedding")).alias("steps"))
    first = [r["steps"] for r in rows.orderBy(F.asc_nulls_last("vec_id"), "steps").limit(entries).collect()]
    if not first:
        return VectorCodes(
            rows.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")),
            np.zeros((parts, 0, 0), dtype=np.int64),
        )
    length = len(first[0])
    if any(len(vector) != length for vector in first):
        raise ValueError(f"vectors must all have {length} components")
    if not length or length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    same = F.when(F.size("steps") == length, F.col("steps")).otherwise(
        F.raise_error(F.lit(f"vectors must all have {length} components")).cast("array<int>")
    )
    rows = rows.withColumn("steps", same)
    codebooks = np.array(first, dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    rows = cut_lineage(_first_assignment(rows, codebooks, closest), "codes")
    for number in range(rounds):
        before, codebooks = codebooks, _averaged(rows, codebooks)
        rows = _next_assignment(rows, codebooks, before)
        if number < rounds - 1:
            rows = cut_lineage(rows, "codes")
    return VectorCodes(_with_errors(rows, codebooks), codebooks)


def decoded(code: bytes, codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    entries = codebooks[np.arange(len(codebooks)), np.frombuffer(code, dtype=np.uint8)]
    return (entries / STEPS).ravel()


def vector_code_report(spark, data_dir: str) -> DataFrame:
    """The code and error of every vector of ``embeddings``, with the summed error of its label.

    ``codebooks_sha256`` is the digest of all components of the codebooks.
    """
    coded = code_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    listed = ",".join(map(str, coded.codebooks.ravel().tolist()))
    rows = cut_lineage(
        coded.rows.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"), "coded"
    )
    labels = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(labels.hint("rebalance"), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        "code",
        "error",
        "label_error",
        F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256"),
    )
