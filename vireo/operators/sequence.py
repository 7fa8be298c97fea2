"""Predecessors and as-of lookups within a key, without one task per key.

A window partitioned by the key alone puts all of a key's rows in one task;
a key holding a third of all rows would make one task sort a third of the
data. Here the window runs per (key, segment), where the segment is a coarse
slice of the order (a calendar month, say). The first row of a segment takes
its predecessor from a per-segment summary (one row per key and segment,
built by a partial aggregate), whose own window holds at most one row per
segment of one key. The result is exactly that of the single window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_key(
    df: DataFrame, key: str, order: Sequence[str], segment: Column, payload: Sequence[str], name: str = "_prev"
) -> DataFrame:
    """Add ``name``: a struct of ``payload`` from the row just before, within ``key``, in ``order``.

    ``segment`` must be non-decreasing along ``order`` within a key. Null for
    a key's first row.
    """
    rec = F.struct(*[F.col(c) for c in payload])
    seg = df.withColumn("_seg", segment)
    w = Window.partitionBy(key, "_seg").orderBy(*order)
    seg = seg.withColumn(name, F.lag(rec).over(w))
    last = seg.groupBy(key, "_seg").agg(F.max_by(rec, F.struct(*[F.col(c) for c in order])).alias("_last"))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_seg"))).select(
        key, "_seg", "_carry"
    )
    return (
        seg.join(carry, [key, "_seg"], "left")
        .withColumn(name, F.coalesce(F.col(name), F.col("_carry")))
        .drop("_carry", "_seg")
    )


def last_marked_before(
    df: DataFrame, key: str, order: Sequence[str], segment: Column, value: str, name: str = "_last"
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` at or before each row, within ``key``, in ``order``.

    An as-of lookup: rows carrying a value (say, sales) and rows asking for
    one (say, listings) are merged in one order; each row gets the latest
    value seen so far in its key.
    """
    seg = df.withColumn("_seg", segment)
    w = Window.partitionBy(key, "_seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    seg = seg.withColumn(name, F.last(value, ignorenulls=True).over(w))
    ordering = F.when(F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order]))
    last = seg.groupBy(key, "_seg").agg(F.max_by(F.col(value), ordering).alias("_seg_last"))
    w_seg = Window.partitionBy(key).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.withColumn("_carry", F.last("_seg_last", ignorenulls=True).over(w_seg)).select(
        key, "_seg", "_carry"
    )
    return (
        seg.join(carry, [key, "_seg"], "left")
        .withColumn(name, F.coalesce(F.col(name), F.col("_carry")))
        .drop("_carry", "_seg")
    )


def largest_shift(df: DataFrame, by: Sequence[str], order: str, value: str, shortest: int) -> DataFrame:
    """Where the level of each group's series changes most, and by how much.

    The series is cut into two parts of at least ``shortest`` rows so that the
    values lie closest to the mean of their part (least squares, the earliest
    of equal cuts). Output: ``by``, the series' length ``n``, ``start`` (the
    ``order`` of the later part's first row) and ``shift`` (its mean minus the
    earlier part's). Both are null for series that are too short or constant.
    A series must fit in one task.
    """
    whole = Window.partitionBy(*by)
    before = whole.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    x = F.col("_x")
    centred = df.select(*by, order, (F.col(value) - F.avg(value).over(whole)).alias("_x"), F.count(F.lit(1)).over(whole).alias("n"))
    sums = centred.select(
        *by, order, "n", F.count(F.lit(1)).over(before).alias("_n0"), F.sum(x).over(before).alias("_s0"), F.sum(x).over(whole).alias("_s"),
        F.sum(x * x).over(whole).alias("_squares"), (F.max(x).over(whole) - F.min(x).over(whole)).alias("_range"),
    )
    n0, n1 = F.col("_n0"), F.col("n") - F.col("_n0")
    s0, s1 = F.col("_s0"), F.col("_s") - F.col("_s0")
    cut = (n0 >= shortest) & (n1 >= shortest) & (F.col("_range") > 1e-9)
    rest = F.when(cut, F.greatest(F.col("_squares") - s0 * s0 / n0 - s1 * s1 / n1, F.lit(0.0)))
    cuts = sums.select(*by, "n", F.when(cut, F.struct(F.col(order).alias("start"), (s1 / n1 - s0 / n0).alias("shift"))).alias("_cut"), rest.alias("_rest"))
    best = F.col("_rest") <= F.min("_rest").over(whole) * (1 + 1e-9)
    earliest = cuts.select(*by, "n", F.when(best, F.col("_cut")).alias("_cut")).groupBy(*by, "n").agg(F.min("_cut").alias("_cut"))
    return earliest.select(*by, "n", "_cut.start", "_cut.shift")
