"""Scalar column expressions: calendar parts, missing values and hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_year(date: str | Column) -> Column:
    """Day of the year, 1 to 366; null for a null date."""
    return F.dayofyear(col(date))


def finite(c: str | Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def is_missing(c: str | Column, dtype: T.DataType) -> Column:
    """True when the value is null, or NaN for floating-point columns."""
    c = col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def sale_day(date_text: str | Column) -> Column:
    """The house date text ``YYYYMMDDT000000`` read from its first eight digits."""
    return F.try_to_date(F.substring(col(date_text), 1, 8), "yyyyMMdd")


def sale_year(date_text: str | Column) -> Column:
    """The year of the house date text, from its first four digits."""
    return F.substring(col(date_text), 1, 4).try_cast("int")


def hash_key(seed_parts: list, row_id: str | Column) -> Column:
    """Lower-case hex MD5 of ``'p1:p2:...:row_id'``: a reproducible shuffle order.

    Unlike ``rand``, the order does not depend on partitioning, so splits and
    samples are the same on any cluster and in any engine that has MD5.
    """
    parts = [F.lit(str(p)) if not isinstance(p, Column) else p.cast("string") for p in seed_parts]
    return F.md5(F.concat_ws(":", *parts, col(row_id).cast("string")))
