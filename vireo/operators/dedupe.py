"""Repeated keys and repeated rows: listing, collapsing and de-duplicating.

Counts per key come from a partial aggregate and are joined back, instead of
a window over each key, so one key holding a third of all rows is counted by
every task in parallel; AQE's skew-join handling splits its side of the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, key: str, count_name: str = "n_rows") -> DataFrame:
    """Every row whose non-null ``key`` occurs more than once, with the key's row count."""
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )
    return df.join(counts, key)


def collapse_by_key(
    df: DataFrame,
    key: str,
    order: str,
    label: str,
    features: Sequence[str] | None = None,
    count_name: str = "n_sales",
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per non-null key: first non-null value of each feature, mean label.

    "First" is the row with the smallest ``order`` (a record number) where the
    feature is non-null; ``order`` itself becomes the key's smallest record
    number. ``min_by`` aggregates partially, so a hot key is reduced on every
    partition before the shuffle.
    """
    skip = {key, order, label, *by}
    features = [c for c in (features if features is not None else df.columns) if c not in skip]
    aggs = [
        F.min(order).alias(order),
        F.avg(label).alias(label),
        F.count(F.lit(1)).alias(count_name),
    ]
    for c in features:
        aggs.append(F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c))
    return df.where(F.col(key).isNotNull()).groupBy(*by, key).agg(*aggs)


def copy_groups(df: DataFrame, row_id: str, keep_name: str = "keep_id", count_name: str = "n_copies") -> DataFrame:
    """Groups of two or more rows equal in every column but ``row_id``.

    Grouping treats null as equal to null and NaN as equal to NaN. Output: the
    other columns, the smallest ``row_id`` and the group size.
    """
    others = [c for c in df.columns if c != row_id]
    return (
        df.groupBy(*others)
        .agg(F.min(row_id).alias(keep_name), F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def drop_copies(df: DataFrame, row_id: str) -> DataFrame:
    """Keep one row of each group of copies: the one with the smallest ``row_id``."""
    others = [c for c in df.columns if c != row_id]
    kept = df.groupBy(*others).agg(F.min(row_id).alias(row_id))
    return kept.select(*df.columns)


def first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], pick: str = "min") -> DataFrame:
    """One whole row per key: the row with the smallest (or largest) ``order`` tuple."""
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    agg = F.min_by if pick == "min" else F.max_by
    best = df.groupBy(*keys).agg(agg(F.struct(*[F.col(c) for c in others]), ordering).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)
