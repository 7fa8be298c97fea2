"""Exact nearest neighbours against brute force, with ties, coincident points and strays."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vireo.operators import neighbors
from vireo.session import cut_lineage


def points(spark, rows, partitions=4):
    df = spark.createDataFrame(rows, "sale_id long, lat double, long double, grade double")
    return df.repartition(partitions)


def brute(rows, k):
    arr = [(r[0], r[1], r[2]) for r in rows if r[1] is not None and r[2] is not None]
    out = {}
    for qid, qx, qy in arr:
        d = sorted((float(np.sqrt((qx - x) * (qx - x) + (qy - y) * (qy - y))), cid) for cid, x, y in arr)
        out[qid] = d[:k]
    return out


def lists(df, k=15):
    got = {}
    for r in neighbors.knn_join(df, df, k).collect():
        got.setdefault(r["sale_id"], []).append((r["rank"], r["distance"], r["neighbor_id"]))
    return {q: [(d, n) for _, d, n in sorted(v)] for q, v in got.items()}


def test_equals_brute_force_on_clustered_points(spark):
    rng = np.random.default_rng(1)
    rows = []
    i = 0
    centres = [(46.5, -120.5), (46.51, -120.49), (46.9, -120.0)]
    for cx, cy in centres:
        for _ in range(300):
            rows.append((i, float(round(cx + rng.normal() * 0.01, 4)), float(round(cy + rng.normal() * 0.01, 4)), 7.0))
            i += 1
    # An apartment block: 40 rows at one point, and a few strays far away.
    rows += [(i + j, 46.5, -120.5, 8.0) for j in range(40)]
    i += 40
    rows += [(i + j, 40.0 + j, -100.0 - j, 5.0) for j in range(3)]
    got = lists(points(spark, rows))
    exp = brute(rows, 15)
    assert got.keys() == exp.keys()
    for q in exp:
        assert [n for _, n in got[q]] == [n for _, n in exp[q]], q
        assert np.allclose([d for d, _ in got[q]], [d for d, _ in exp[q]])


def test_many_regions_and_a_dense_spot_equal_brute_force(spark, monkeypatch):
    """Thousands of distinct points in a tiny spot, beside sparse ones, ties and a region of many queries."""
    monkeypatch.setattr(neighbors, "REGION_ROWS", 130)
    monkeypatch.setattr(neighbors, "TASK_POINTS", 60)
    rng = np.random.default_rng(9)
    spot = np.concatenate([rng.integers(0, 70, (2000, 2)) * 1e-7 + 46.5, rng.uniform(40, 50, (500, 2)).round(1), [[46.5, -0.0], [46.5, 0.0]]])
    rows = [(int(i), float(x), float(y), 1.0) for i, (x, y) in enumerate(spot)]
    got = lists(points(spark, rows))
    ids, xy = np.arange(len(rows)), spot
    for q in range(0, len(rows), 7):
        d = np.sqrt((xy[q, 0] - xy[:, 0]) ** 2 + (xy[q, 1] - xy[:, 1]) ** 2)
        order = np.lexsort((ids, d))[:15]
        assert got[q] == list(zip(d[order].tolist(), order.tolist())), q


def test_regions_stay_small_in_a_dense_spot():
    rng = np.random.default_rng(3)
    spot = np.concatenate([rng.normal(0, 1e-9, (30_000, 2)), rng.uniform(-90, 90, (2_000, 2))])
    axis, place = neighbors._halving(spot[::10], 5)
    regions = neighbors.Regions(axis, place, np.arange(32), np.zeros((32, 4)), np.ones(32, dtype=int))
    counts = np.bincount(regions.of(spot[:, 0], spot[:, 1]), minlength=32)
    assert counts.max() < 2_000
    merged = neighbors._merged(np.array([5, 900, 3, 2, 50, 60, 70, 1]), 15)
    assert merged.tolist() == [2, 2, 2, 2, 12, 13, 7, 7]


def test_query_points_far_outside_the_candidates(spark):
    rng = np.random.default_rng(6)
    cand = [(i, float(x), float(y), 1.0) for i, (x, y) in enumerate(rng.uniform(0, 1, (23, 2)).round(4))]
    far = [(x, y) for x in (-40.0, -2.0, 0.5, 3.0, 30.0) for y in (-25.0, 0.5, 4.0, 60.0)]
    queries = points(spark, [(100 + i, x, y, 1.0) for i, (x, y) in enumerate(far)])
    got = {}
    for r in neighbors.knn_join(queries, points(spark, cand), 15).collect():
        got.setdefault(r["sale_id"], {})[r["rank"]] = r["neighbor_id"]
    for i, (x, y) in enumerate(far):
        nearest = sorted((float(np.sqrt((x - a) * (x - a) + (y - b) * (y - b))), cid) for cid, a, b, _ in cand)[:15]
        assert [got[100 + i][k] for k in range(1, 16)] == [cid for _, cid in nearest]


def test_exactly_k_points_give_the_global_mean(spark):
    rows = [(i, 46.0 + i * 0.001, -120.0, float(i)) for i in range(15)]
    df = points(spark, rows)
    out = neighbors.neighbor_means(df, df, ["grade"]).collect()
    assert len(out) == 15
    assert all(r["grade_closest15"] == pytest.approx(7.0) for r in out)


def test_too_few_points_fail(spark):
    rows = [(i, 46.0 + i * 0.001, -120.0, 1.0) for i in range(14)]
    df = points(spark, rows)
    with pytest.raises(ValueError):
        neighbors.knn_lists(df, df, 15)


def test_coincident_points_and_stray_are_stable_under_repartitioning(spark):
    rows = [(i, 46.0, -120.0, float(i)) for i in range(20)] + [(99, 47.0, -121.0, 100.0)]
    first = lists(points(spark, rows, 1))
    second = lists(points(spark, rows, 7))
    assert first == second
    assert len(first) == 21
    # Ties at distance 0 go to the lowest ids, so rows 15..19 are outside their own lists.
    assert [n for _, n in first[19]] == list(range(15))
    assert [n for _, n in first[99]][:1] == [99]


def test_rows_without_coordinates_get_null_means(spark):
    rows = [(i, 46.0 + i * 0.001, -120.0, 1.0) for i in range(20)] + [(50, None, None, 3.0)]
    df = points(spark, rows)
    out = {r["sale_id"]: r["grade_closest15"] for r in neighbors.neighbor_means(df, df, ["grade"]).collect()}
    assert out[50] is None and len(out) == 21


def test_a_null_neighbour_value_makes_the_mean_null(spark):
    rows = [(i, 46.0 + i * 0.001, -120.0, 1.0) for i in range(20)]
    rows[0] = (0, 46.0, -120.0, None)
    df = points(spark, rows)
    out = {r["sale_id"]: r["grade_closest15"] for r in neighbors.neighbor_means(df, df, ["grade"]).collect()}
    assert out[1] is None and out[19] == pytest.approx(1.0)


def test_plan_has_no_cartesian_product(spark):
    rows = [(i, 46.0 + (i % 40) * 0.001, -120.0 + (i // 40) * 0.001, 1.0) for i in range(400)]
    df = points(spark, rows)
    plan = neighbors.knn_join(df, df, 15)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_approximate_lists_are_close(spark):
    rng = np.random.default_rng(2)
    rows = [(i, float(rng.uniform(46, 47)), float(rng.uniform(-121, -120)), 1.0) for i in range(600)]
    df = points(spark, rows)
    exp = brute(rows, 15)
    got = {}
    for r in neighbors.knn_join(df, df, 15, approx_share=0.01).collect():
        got.setdefault(r["sale_id"], []).append((r["rank"], r["distance"]))
    perfect = 0
    for q, lst in got.items():
        d = [x for _, x in sorted(lst)]
        assert len(d) == 15 and d == sorted(d)
        if np.allclose(d, [x for x, _ in exp[q]]):
            perfect += 1
        else:
            assert d[-1] <= 2 * exp[q][-1][0] + 1e-12
    assert perfect >= 0.99 * len(got)


def test_means_store_no_neighbour_lists(spark, monkeypatch):
    stored = {}

    def counting(df, name="stage"):
        table = cut_lineage(df, name)
        stored[name] = table.count()
        return table

    monkeypatch.setattr(neighbors, "cut_lineage", counting)
    rows = [(i, float(i % 30), float(i // 30), i % 7) for i in range(600)]
    df = spark.createDataFrame(rows, "sale_id long, lat double, long double, grade long")
    assert neighbors.neighbor_means(df, df, ["grade"]).count() == 600
    assert max(stored.values()) < 2 * 600


def test_cells_are_searched_by_tasks_numbered_by_their_work(spark):
    places = spark.range(20_000).select(
        F.col("id").alias("cid"), F.rand(1).alias("cx"), F.rand(2).alias("cy")
    ).localCheckpoint()
    points = places.select(F.col("cx").alias("qx"), F.col("cy").alias("qy"), F.lit(1).cast("long").alias("weight"))
    found = [neighbors.neighborhoods(points, places, k)[2] for k in (15, 300)]
    # Sixteen regions of about 1,250 candidates; eight larger ones for long lists, with more work in each.
    assert found == [2, 6]


def test_points_are_never_copied_whole_to_every_task(spark):
    df = cut_lineage(points(spark, [(i, i * 0.5, i * 0.25, 1.0) for i in range(40)]))
    plan = neighbors.neighbor_means(df, df, ["grade"], 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("steps", [7, 100_000])
def test_nearest_of_many_points_equals_brute_force(steps):
    rng = np.random.default_rng(5)
    # On a coarse grid most distances are equal, so the order of candidates decides.
    (qx, qy), (cx, cy) = (np.round(rng.random((2, n)) * steps) / steps for n in (400, 900))
    query, candidate, distance = (np.concatenate(part) for part in zip(*neighbors.nearest(qx, qy, cx, cy, 15)))
    away = np.sqrt((qx[:, None] - cx) ** 2 + (qy[:, None] - cy) ** 2)
    expected = np.argsort(away, axis=1, kind="stable")[:, :15]
    assert np.array_equal(query, np.repeat(np.arange(400), 15))
    assert np.array_equal(candidate.reshape(-1, 15), expected)
    assert np.array_equal(distance.reshape(-1, 15), np.take_along_axis(away, expected, axis=1))


def test_points_close_together_search_few_candidates():
    cx, cy = np.random.default_rng(6).random((2, 10_000))
    x, y = 0.5 + np.arange(5) / 1000, np.full(5, 0.5)
    near = neighbors._in_reach(x, y, cx, cy, 15)
    assert len(near) < 200
    assert set(near) >= set(np.concatenate([candidate for _, candidate, _ in neighbors.nearest(x, y, cx, cy, 15)]))
