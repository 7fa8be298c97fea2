"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from vireo.llm.vector_codes import code_vectors, decoded, nearest_again, nearest_with_bounds, vector_code_report

VECTORS = "vec_id long, embedding array<float>, label int, code string, near int"


def expected(rows, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks in plain Python; rows are ``(vec_id, vector, label)``."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in kept]
    width = len(kept[0][1]) // parts
    cut = [[tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for _, v, _ in kept]
    first = sorted(range(len(kept)), key=lambda n: (kept[n][0] is None, kept[n][0] or 0, kept[n][1]))[:entries]
    books = [[cut[n][p] for n in first] for p in range(parts)]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def assign():
        return [[min(range(len(books[p])), key=lambda e: (distance(c[p], books[p][e]), e)) for p in range(parts)] for c in cut]

    for _ in range(rounds):
        codes = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [c[p] for c, code in zip(cut, codes) if code[p] == e]
                if own:
                    books[p][e] = tuple(sum(x) // len(own) for x in zip(*own))
    codes = assign()
    errors = [sum(distance(c[p], books[p][code[p]]) for p in range(parts)) for c, code in zip(cut, codes)]
    return [(i, "".join(f"{e:02x}" for e in code), error) for (i, _, _), code, error in zip(kept, codes, errors)], books


def made_up(n, seed=1, dims=32):
    """Clustered vectors, with copies, ties on a coarse grid and vectors to leave out."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(dims)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], rng.choice([1, 2, None])) for i in range(n)]
    rows += [(n + i, [rng.randrange(3) / 256 for _ in range(dims)], 3) for i in range(n // 3)]
    rows += [(n * 2 + i, rows[5][1], 3) for i in range(n // 3)]
    rows += [(-1, None, 1), (-2, [None] * dims, 1), (-3, [math.nan] * dims, 1), (-4, [math.inf] + [0.0] * (dims - 1), 1)]
    return rows + [(None, rows[7][1], None), rows[3]]


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], VECTORS)


@pytest.mark.parametrize(("entries", "rounds", "closest"), [(64, 2, 8), (7, 5, 3), (1, 2, 8), (20, 3, 1), (64, 0, 8)])
def test_equals_comparing_everything(spark, entries, rounds, closest):
    rows = made_up(150)
    got = code_vectors(table(spark, rows).repartition(5), 16, entries, rounds, closest)
    want, books = expected(rows, 16, entries, rounds)
    assert [[tuple(e) for e in book] for book in got.codebooks.tolist()] == books
    found = [(r.vec_id, bytes(r.code).hex(), r.error) for r in got.rows.collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_bounds_hold_and_spare_comparisons():
    rng = np.random.default_rng(2)
    parts = np.concatenate([rng.normal(c, 5, (400, 4)) for c in rng.uniform(-90, 90, (30, 4))]).astype(np.int64)
    book = parts[:: len(parts) // 40][:40]
    near, bounds = nearest_with_bounds(parts, book, 6)
    for _ in range(6):
        moved_to = book + rng.integers(-2, 3, book.shape)
        near, bounds, used = nearest_again(parts, moved_to, np.sqrt(((moved_to - book) ** 2).sum(axis=1)), near, bounds)
        book = moved_to
        true = ((parts[:, None] - book) ** 2).sum(axis=2)
        assert (near[:, 0] == true.argmin(axis=1)).all()
        rest = np.sqrt(np.take_along_axis(true, near[:, 1:].astype(int), axis=1))
        assert (bounds[:, :-1] <= rest + 1e-9).all()
        assert used.mean() < 3


def test_decoded_vectors_are_close(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(0, 0.2, 32).tolist(), 0) for i in range(40)]
    coded = code_vectors(table(spark, vectors))
    # With as many entries as vectors, every part is stored as it is, rounded down.
    for row in coded.rows.collect():
        assert np.abs(decoded(bytes(row.code), coded.codebooks) - vectors[row.vec_id][1]).max() <= 1 / 256


def test_odd_tables(spark):
    empty = code_vectors(table(spark, []))
    assert empty.rows.count() == 0 and empty.codebooks.size == 0
    assert code_vectors(table(spark, [(1, None, 1)])).rows.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        code_vectors(table(spark, [(1, [1.0] * 17, 1)]))
    with pytest.raises(Exception, match="must all have"):
        code_vectors(table(spark, [(1, [1.0] * 16, 1), (2, [1.0] * 32, 1)])).rows.collect()
    with pytest.raises(Exception, match="smaller than"):
        code_vectors(table(spark, [(1, [1e30] * 16, 1)])).rows.collect()


def test_whole_tables(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
        want, books = expected(rows)
        digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
        labels = {i: label for i, _, label in rows}
        sums = {}
        for i, _, error in want:
            sums[labels[i]] = sums.get(labels[i], 0) + error
        got = sorted(map(tuple, vector_code_report(spark, folder).collect()))
        assert got == sorted((i, code, error, sums[labels[i]], digest) for i, code, error in want)
