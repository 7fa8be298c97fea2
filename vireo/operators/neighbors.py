"""Exact k-nearest neighbours on flat coordinates, region by region.

A cross join is quadratic and locality-sensitive hashing is approximate. Here
space is halved again and again until every region holds a few thousand
candidates, however dense a spot is, and each region is searched by one task:

1. every query point finds its k nearest candidates of its own region; the
   farthest of them is the most that its true neighbours can be away;
2. where that reach crosses into other regions, the point visits them, and the
   candidates found there become members of the point's own region too;
3. every region is searched once more with all its members.

Two exact reductions keep hot spots cheap (an apartment block puts many rows
at one point, and one point may hold a large share of the rows):

* candidates: of the rows sharing one point only the k with the lowest ids can
  ever be chosen, so only those take part;
* queries: rows sharing a point share the answer, so each distinct point is
  searched once and the lists are joined back to rows at the end.

A region with very many query points is dealt out over several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vireo.functions.columns import finite
from vireo.session import cut_lineage

#: Candidates of a region, or eight times k if that is more; query points that one task searches.
REGION_ROWS = 1000
TASK_POINTS = 20_000

#: Most regions, which bounds the table of regions that every task gets (3 MB), and points sampled for each.
MAX_REGIONS = 1 << 16
_SAMPLED = 32

#: Distances that a search holds at once.
_DISTANCES = 1 << 21

#: Points close together that look for their neighbours among the same candidates.
_GROUP = 24

#: Cells of the usual size that one task searches, and most tasks.
TASK_CELLS = 8
MAX_TASKS = 2_000

_CELL = ["region", "shard"]


def _halving(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The axis and place of each cut; the halves of region ``n`` are ``2 n`` and ``2 n + 1``."""
    axis, place = np.zeros(1 << depth, dtype=np.int8), np.zeros(1 << depth)
    parts = {1: points}
    for node in range(1, 1 << depth):
        part = parts.pop(node)
        if len(part):
            axis[node] = np.argmax(np.ptp(part, axis=0))
            values = np.sort(part[:, axis[node]])
            place[node] = values[len(values) // 2]
            if place[node] == values[-1] > values[0]:
                # Both halves get points even where most share one coordinate.
                place[node] = values[np.searchsorted(values, values[-1]) - 1]
        right = part[:, axis[node]] > place[node]
        parts[2 * node], parts[2 * node + 1] = part[~right], part[right]
    return axis, place


@dataclass
class Regions:
    """Regions of space: how to find a point's region, and what each one holds."""

    axis: np.ndarray
    place: np.ndarray
    number: np.ndarray
    boxes: np.ndarray
    shards: np.ndarray

    def of(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The region of each point."""
        node = np.ones(len(x), dtype=np.int64)
        while len(node) and node[0] < len(self.axis):
            node = 2 * node + (np.where(self.axis[node] == 0, x, y) > self.place[node])
        return self.number[node - len(self.axis)]

    def shard(self, x: np.ndarray, y: np.ndarray, region: np.ndarray) -> np.ndarray:
        """The task of a region that searches each point."""
        spread = (x.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (y.view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        return ((spread >> np.uint64(33)).astype(np.int64) % self.shards[region]).astype(np.int64)

    def within(self, x: np.ndarray, y: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every pair of a point and a region no farther away than its reach, and how far that is."""
        x0, x1, y0, y1 = self.boxes.T
        # Regions out of reach of all points are left out first.
        far = reach.max()
        near = np.flatnonzero((x0 <= x.max() + far) & (x1 >= x.min() - far) & (y0 <= y.max() + far) & (y1 >= y.min() - far))
        found = []
        step = max(1, _DISTANCES // max(1, len(near)))
        for i in range(0, len(x), step):
            px, py = x[i : i + step, None], y[i : i + step, None]
            dx = np.maximum(np.maximum(x0[near] - px, px - x1[near]), 0)
            dy = np.maximum(np.maximum(y0[near] - py, py - y1[near]), 0)
            away = np.sqrt(dx * dx + dy * dy)
            # Rounding must not hide a candidate at exactly the reach.
            point, region = np.nonzero(away <= reach[i : i + step, None] * (1 + 1e-12))
            found.append((point + i, near[region], away[point, region]))
        return tuple(np.concatenate(part) for part in zip(*found))


def _merged(counts: np.ndarray, least: int) -> np.ndarray:
    """For each of the smallest regions the one it belongs to, so that all have ``least`` candidates."""
    total = np.concatenate((np.zeros(len(counts), dtype=np.int64), counts))
    for node in range(len(counts) - 1, 0, -1):
        total[node] = total[2 * node] + total[2 * node + 1]
    node = np.ones(len(counts), dtype=np.int64)
    for level in range(len(counts).bit_length() - 2, -1, -1):
        below = (np.arange(len(counts)) + len(counts)) >> level
        halves = np.minimum(total[below], total[below ^ 1]) >= least
        node = np.where((node == below >> 1) & halves, below, node)
    return node


def _regions(points: DataFrame, candidates: DataFrame, k: int) -> Regions:
    rows = candidates.count()
    if rows < k:
        raise ValueError(f"fewer than {k} rows with coordinates to choose neighbours from")
    depth = min(MAX_REGIONS, max(1, rows // max(REGION_ROWS, 8 * k))).bit_length() - 1
    wanted = _SAMPLED << depth
    sampled = candidates.select("cx", "cy")
    if rows > wanted:
        sampled = sampled.sample(min(1.0, wanted / rows), seed=1)
    axis, place = _halving(sampled.toPandas().to_numpy(dtype=float).reshape(-1, 2) if depth else np.zeros((0, 2)), depth)
    leaves = 1 << depth
    whole = Regions(axis, place, np.arange(leaves), np.zeros((leaves, 4)), np.ones(leaves, dtype=np.int64))

    @F.pandas_udf("long")
    def leaf(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(whole.of(x.to_numpy(), y.to_numpy()))

    # One row per region.
    held = (
        candidates.groupBy(leaf("cx", "cy").alias("leaf"))
        .agg(F.count(F.lit(1)), F.min("cx"), F.max("cx"), F.min("cy"), F.max("cy"))
        .toPandas()
        .to_numpy(dtype=float)
    )
    asked = points.groupBy(leaf("qx", "qy").alias("leaf")).agg(F.count(F.lit(1))).toPandas().to_numpy(dtype=np.int64)
    at = held[:, 0].astype(int)
    counts = np.zeros(leaves, dtype=np.int64)
    counts[at] = held[:, 1]
    nodes, number = np.unique(_merged(counts, k), return_inverse=True)
    boxes = np.tile([np.inf, -np.inf, np.inf, -np.inf], (len(nodes), 1))
    for column, bound in enumerate((np.minimum, np.maximum, np.minimum, np.maximum)):
        bound.at(boxes[:, column], number[at], held[:, 2 + column])
    queries = np.zeros(len(nodes), dtype=np.int64)
    np.add.at(queries, number[asked[:, 0]], asked[:, 1])
    return Regions(axis, place, number, boxes, np.maximum(1, -(-queries // TASK_POINTS)))


def _close_together(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Positions of the points in groups of neighbours: strips along one axis, cut along the other."""
    groups = -(-len(x) // _GROUP)
    strip = np.empty(len(x), dtype=np.int64)
    strip[np.argsort(x)] = np.arange(len(x)) * math.ceil(math.sqrt(groups)) // len(x)
    return np.array_split(np.lexsort((y, strip)), groups)


def _in_reach(x: np.ndarray, y: np.ndarray, cx: np.ndarray, cy: np.ndarray, k: int) -> np.ndarray:
    """Positions of all candidates that may be among the k nearest of any of these points.

    With k candidates within r of a centre, a point h away from it has k within
    r + h, and those are within r + 2 h of the centre.
    """
    mx, my = x[len(x) // 2], y[len(y) // 2]
    h = np.sqrt((x - mx) ** 2 + (y - my) ** 2).max()
    dx, dy = cx - mx, cy - my
    away = np.sqrt(dx * dx + dy * dy)
    # Rounding must not hide a candidate at exactly that distance.
    return np.flatnonzero(away <= (np.partition(away, k - 1)[k - 1] + 2 * h) * (1 + 1e-9) + 1e-150)


def nearest(
    qx: np.ndarray, qy: np.ndarray, cx: np.ndarray, cy: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The k nearest candidates of each query point: positions of both, and distances.

    Pairs are in order of the query point, then the distance, then the
    candidate's position, which also decides between equal distances.
    """
    k = min(k, len(cx))
    step = max(_GROUP, _DISTANCES // max(1, k))
    for i in range(0, len(qx) if k else 0, step):
        x, y = qx[i : i + step], qy[i : i + step]
        candidate, distance = np.empty((len(x), k), dtype=np.int64), np.empty((len(x), k))
        for group in _close_together(x, y):
            near = _in_reach(x[group], y[group], cx, cy, k)
            dx, dy = x[group, None] - cx[near], y[group, None] - cy[near]
            away = np.sqrt(dx * dx + dy * dy)
            limit = np.partition(away, k - 1, axis=1)[:, k - 1 : k]
            chosen = away <= limit
            if np.count_nonzero(chosen) > k * len(group):
                # Of candidates at the same limit the first ones are taken.
                last = away == limit
                room = k - np.count_nonzero(away < limit, axis=1)
                chosen &= ~last | (np.cumsum(last, axis=1) <= room[:, None])
            at = np.nonzero(chosen)[1].reshape(-1, k)
            away = away[chosen].reshape(-1, k)
            order = np.argsort(away, axis=1, kind="stable")
            candidate[group], distance[group] = near[np.take_along_axis(at, order, axis=1)], np.take_along_axis(away, order, axis=1)
        yield np.repeat(np.arange(len(x)), k) + i, candidate.ravel(), distance.ravel()


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(name).to_numpy() for name in names]


def _table(**columns: np.ndarray) -> pa.Table:
    return pa.table({name: pa.array(values) for name, values in columns.items()})


def _joined(parts: list[tuple], width: int) -> list[np.ndarray]:
    return [np.concatenate(part) for part in zip(*parts)] if parts else [np.zeros(0, dtype=np.int64)] * width


def by_cell(df: DataFrame, tasks: int):
    """Rows grouped by cell, over a fixed number of tasks.

    A search is much work for few bytes. Tasks cut by size would be too few for
    small tables, and on large ones each would hold millions of rows.
    """
    return df.repartition(tasks, *_CELL).groupBy(*_CELL)


def _visits(points: DataFrame, candidates: DataFrame, regions: Broadcast, k: int, tasks: int) -> DataFrame:
    """Points whose neighbours may lie in other regions, with the region to visit.

    ``home`` and ``home_shard`` are the point's own cell, and ``gap`` is how
    far the other region is away, as a share of the point's reach.
    """

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        x, y, weight, home, shard = _columns(left, "qx", "qy", "weight", *_CELL)
        if len(x):
            reach = np.concatenate([d.reshape(-1, k)[:, -1] for _, _, d in nearest(x, y, *_columns(right, "cx", "cy"), k)])
            at, region, away = regions.value.within(x, y, reach)
            at, region, away = (part[region != home[0]] for part in (at, region, away))
        else:
            at, region, away, reach = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0), np.ones(0)
        far = reach[at]
        return _table(
            home=home[at], home_shard=shard[at], qx=x[at], qy=y[at], weight=weight[at], reach=far,
            gap=np.divide(away, far, out=np.zeros(len(far)), where=far > 0),
            region=region, shard=regions.value.shard(x[at], y[at], region),
        )

    schema = "home long, home_shard long, qx double, qy double, weight long, reach double, gap double, region long, shard long"
    places = candidates.select("cx", "cy", *_CELL)
    return by_cell(points, tasks).cogroup(by_cell(places, tasks)).applyInArrow(search, schema)


def _without_slight_visits(visits: DataFrame, rows: float) -> DataFrame:
    """Leave out visits that touch a region from afar, as long as they concern no more than ``rows`` rows.

    At a gap of one half or more, the farthest neighbour of the list found
    without the visit is at most twice as far as the true one.
    """
    visits = cut_lineage(visits, "visits")
    slight = visits.where("gap >= 0.5").groupBy(F.floor(F.col("gap") * 1000).alias("step")).agg(F.sum("weight").alias("n"))
    spared = 1001
    for step, n in sorted(slight.collect(), reverse=True):
        rows -= n
        if rows < 0:
            break
        spared = step
    return visits.where(F.floor(F.col("gap") * 1000) < spared)


def neighborhoods(
    points: DataFrame, candidates: DataFrame, k: int, approx_share: float = 0.0
) -> tuple[DataFrame, DataFrame, int]:
    """Deal points and candidates out into cells that can each be searched on their own.

    ``points`` has distinct ``qx``, ``qy`` and ``weight``, the rows at that
    point; ``candidates`` has ``cid``, ``cx``, ``cy`` and any other columns. Both
    come back with ``region`` and ``shard``, the candidates once for each cell whose
    points may need them: the k nearest of every point are in its cell. The last
    value is the number of tasks to search the cells with.
    """
    found = _regions(points, candidates, k)
    regions = candidates.sparkSession.sparkContext.broadcast(found)
    cells = int(found.shards.sum())
    # With more neighbours regions are larger, and the work in each grows with the square.
    tasks = min(MAX_TASKS, cells, math.ceil(cells * max(1, 8 * k / REGION_ROWS) ** 2 / TASK_CELLS))

    @F.pandas_udf("long")
    def region(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(regions.value.of(x.to_numpy(), y.to_numpy()))

    @F.pandas_udf("long")
    def shard(x: pd.Series, y: pd.Series, at: pd.Series) -> pd.Series:
        return pd.Series(regions.value.shard(x.to_numpy(copy=True), y.to_numpy(copy=True), at.to_numpy()))

    @F.pandas_udf("long")
    def last_shard(at: pd.Series) -> pd.Series:
        return pd.Series(regions.value.shards[at.to_numpy()] - 1)

    points = points.withColumn("region", region("qx", "qy")).withColumn("shard", shard("qx", "qy", "region"))
    own = candidates.withColumn("region", region("cx", "cy")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), last_shard("region")))
    )
    points, own = cut_lineage(points, "points"), cut_lineage(own, "candidates")
    visits = _visits(points, own, regions, k, tasks)
    columns = candidates.columns
    if approx_share > 0:
        visits = _without_slight_visits(visits, approx_share * (points.agg(F.sum("weight")).first()[0] or 0))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("cid")
        x, y, reach, home, shard = _columns(left, "qx", "qy", "reach", "home", "home_shard")
        cid, cx, cy = _columns(right, "cid", "cx", "cy")
        found = []
        for query, candidate, distance in nearest(x, y, cx, cy, k):
            near = distance <= reach[query]
            query, candidate = query[near], candidate[near]
            found.append(np.unique(np.stack((home[query], shard[query], candidate), axis=1), axis=0))
        home, shard, at = np.unique(np.concatenate(found), axis=0).T if found else np.zeros((3, 0), dtype=np.int64)
        found = right.select(columns).take(pa.array(at))
        return found.append_column("region", pa.array(home)).append_column("shard", pa.array(shard))

    schema = own.select(*columns, *_CELL).schema
    more = by_cell(visits, tasks).cogroup(by_cell(own, tasks)).applyInArrow(search, schema)
    if found.shards.max() > 1:
        # Several shards of a region may find the same candidate.
        more = more.distinct()
    return points, own.unionByName(more), tasks


def _points(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.where(finite(x) & finite(y))


def _flat(c: str, name: str) -> Column:
    # Adding zero turns -0.0 into 0.0, which is the same place.
    return (F.col(c).cast("double") + F.lit(0.0)).alias(name)


def lowest_ids(df: DataFrame, k: int, candidate_id: str, x: str, y: str, values: Sequence[str] = ()) -> DataFrame:
    """``cid``, ``cx``, ``cy`` of the k rows with the lowest ids at each point; no other can be chosen.

    Columns named in ``values`` come along as numbers, as ``value_<name>``.
    """
    at_point = Window.partitionBy("cx", "cy").orderBy("cid")
    rows = _points(df, x, y).select(
        F.col(candidate_id).cast("long").alias("cid"),
        _flat(x, "cx"),
        _flat(y, "cy"),
        *(F.col(v).cast("double").alias(f"value_{v}") for v in values),
    )
    return rows.withColumn("n", F.row_number().over(at_point)).where(F.col("n") <= k).drop("n")


def distinct_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """``qx``, ``qy`` and ``weight``, the number of rows, of each distinct point."""
    return _points(df, x, y).groupBy(_flat(x, "qx"), _flat(y, "qy")).agg(F.count(F.lit(1)).alias("weight"))


def knn_lists(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 15,
    candidate_id: str = "sale_id",
    x: str = "lat",
    y: str = "long",
    approx_share: float = 0.0,
) -> DataFrame:
    """For every distinct query point, its k nearest candidate rows.

    Output: ``_qx``, ``_qy``, ``rank`` (1..k), ``neighbor_id``, ``distance``,
    ordered within a point by ``(distance, neighbor_id)``. Fails when there are
    fewer than k candidates with finite coordinates.

    With ``approx_share > 0``, up to that share of the query rows may get an
    imperfect list, whose k-th distance is at most twice the exact one.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    points = cut_lineage(distinct_points(queries, x, y), "knn-points")
    lowest = cut_lineage(lowest_ids(candidates, k, candidate_id, x, y), "knn-candidates")
    points, members, tasks = neighborhoods(points, lowest, k, approx_share)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("cid")
        qx, qy = _columns(left, "qx", "qy")
        cid, cx, cy = _columns(right, "cid", "cx", "cy")
        query, candidate, distance = _joined(list(nearest(qx, qy, cx, cy, k)), 3)
        rank = (np.arange(len(query)) % k + 1).astype(np.int32)
        return _table(_qx=qx[query], _qy=qy[query], rank=rank, neighbor_id=cid[candidate], distance=distance.astype(float))

    schema = "_qx double, _qy double, rank int, neighbor_id long, distance double"
    return cut_lineage(by_cell(points, tasks).cogroup(by_cell(members, tasks)).applyInArrow(search, schema), "knn-lists")


def knn_join(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 15,
    query_id: str = "sale_id",
    candidate_id: str = "sale_id",
    x: str = "lat",
    y: str = "long",
    approx_share: float = 0.0,
) -> DataFrame:
    """One row per (query row, rank): ``query_id``, ``rank``, ``neighbor_id``, ``distance``.

    Query rows without finite coordinates get no rows. A query row at a point
    shared by more than k candidates may not be in its own list.
    """
    lists = knn_lists(queries, candidates, k, candidate_id, x, y, approx_share)
    rows = _points(queries, x, y).select(
        F.col(query_id), _flat(x, "_qx"), _flat(y, "_qy")
    )
    return rows.join(lists.hint("merge"), ["_qx", "_qy"]).select(query_id, "rank", "neighbor_id", "distance")


def _point_means(
    queries: DataFrame, candidates: DataFrame, values: Sequence[str], k: int, candidate_id: str, x: str, y: str
) -> DataFrame:
    """For every distinct query point, what its k nearest candidates have in ``values``.

    Output: ``_qx``, ``_qy``, ``max_distance``, and for each value its mean over
    those neighbours that have one, ``mean_<name>``, and how many do,
    ``known_<name>``. Lists of neighbours never leave the task that finds them.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    points = cut_lineage(distinct_points(queries, x, y), "knn-points")
    lowest = cut_lineage(lowest_ids(candidates, k, candidate_id, x, y, values), "knn-candidates")
    points, members, tasks = neighborhoods(points, lowest, k)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("cid")
        qx, qy = _columns(left, "qx", "qy")
        columns = [right.column(f"value_{v}") for v in values]
        known = [column.is_valid().to_numpy() for column in columns]
        numbers = [column.fill_null(0.0).to_numpy() for column in columns]
        found = [[np.zeros(0)] for _ in range(1 + 2 * len(values))]
        for _, candidate, distance in nearest(qx, qy, *_columns(right, "cx", "cy"), k):
            near = candidate.reshape(-1, k)
            found[0].append(distance.reshape(-1, k)[:, -1])
            for i, (has, number) in enumerate(zip(known, numbers)):
                count = has[near].sum(axis=1)
                found[1 + 2 * i].append(number[near].sum(axis=1) / np.maximum(count, 1))
                found[2 + 2 * i].append(count)
        farthest, *rest = (np.concatenate(part) for part in found)
        out = {"_qx": qx, "_qy": qy, "max_distance": farthest}
        for v, mean, count in zip(values, rest[::2], rest[1::2]):
            out |= {f"mean_{v}": pa.array(mean, mask=count == 0), f"known_{v}": count.astype(np.int64)}
        return _table(**out)

    schema = "_qx double, _qy double, max_distance double" + "".join(f", `mean_{v}` double, `known_{v}` long" for v in values)
    return cut_lineage(by_cell(points, tasks).cogroup(by_cell(members, tasks)).applyInArrow(search, schema), "knn-means")


def neighbor_means(
    queries: DataFrame,
    candidates: DataFrame,
    features: Sequence[str],
    k: int = 15,
    query_id: str = "sale_id",
    candidate_id: str = "sale_id",
    x: str = "lat",
    y: str = "long",
    suffix: str = "_closest15",
) -> DataFrame:
    """``queries`` with ``<feature><suffix>``: each feature's mean over the k nearest candidates.

    A mean is null when any neighbour's value is null, and for rows without
    coordinates. Means are computed once per distinct point and joined back,
    so every query row is kept exactly once.
    """
    means = _point_means(queries, candidates, features, k, candidate_id, x, y)
    per_point = means.select(
        "_qx", "_qy", *[F.when(F.col(f"known_{f}") == k, F.col(f"mean_{f}")).alias(f"{f}{suffix}") for f in features]
    )
    # There may be as many points as rows: a broadcast copy of them would fill the memory of every executor.
    keyed = queries.withColumns({"_qx": _flat(x, "_qx"), "_qy": _flat(y, "_qy")})
    return keyed.join(per_point.hint("merge"), ["_qx", "_qy"], "left").drop("_qx", "_qy")


def neighbor_summary(
    queries: DataFrame,
    candidates: DataFrame,
    value: str,
    k: int = 15,
    query_id: str = "listing_id",
    candidate_id: str = "sale_id",
    x: str = "lat",
    y: str = "long",
) -> DataFrame:
    """Per query row: mean of ``value`` over its k nearest candidates and the k-th distance."""
    means = _point_means(queries, candidates, [value], k, candidate_id, x, y)
    per_point = means.select("_qx", "_qy", F.col(f"mean_{value}").alias("mean_value"), "max_distance")
    rows = _points(queries, x, y).select(
        query_id, _flat(x, "_qx"), _flat(y, "_qy")
    )
    return rows.join(per_point.hint("merge"), ["_qx", "_qy"]).select(query_id, "mean_value", "max_distance")
