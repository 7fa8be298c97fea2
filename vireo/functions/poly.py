"""Polynomial bases and evaluation as column expressions.

Powers are built by repeated multiplication in doubles: integer powers of a
day of year overflow 64 bits at degree 8, and ``pow`` is not bit-identical
across engines while a chain of multiplications is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vireo.functions.columns import col

# Calendar domain of a day of year; fits use x scaled from it onto [-1, 1].
DAY_DOMAIN = (1.0, 366.0)


def powers(x: str | Column, degree: int) -> list[Column]:
    """``[x**0, x**1, ..., x**degree]`` as double columns."""
    if degree < 0:
        raise ValueError("degree must be at least 0")
    base = col(x).cast("double")
    out = [F.lit(1.0)]
    for _ in range(degree):
        out.append(out[-1] * base)
    return out


def scaled_day(x: str | Column, domain: Sequence[float] = DAY_DOMAIN) -> Column:
    """Map ``x`` from ``domain`` linearly onto [-1, 1].

    Raw powers of 1..366 have condition number near 1e15 at degree 6, so a fit
    on them silently loses terms; on the scaled variable degree 10 is well
    conditioned.
    """
    lo, hi = float(domain[0]), float(domain[1])
    centre = (lo + hi) / 2.0
    half = (hi - lo) / 2.0
    return (col(x).cast("double") - F.lit(centre)) / F.lit(half)


def horner(coefficients: Sequence[float] | Column, x: str | Column, degree: int | None = None) -> Column:
    """Evaluate ``sum(c[j] * x**j)`` by Horner's rule.

    ``coefficients`` is either a list of floats (one model) or an array column
    (one model per row, as after a join to a model table).
    """
    x = col(x).cast("double")
    if isinstance(coefficients, Column):
        if degree is None:
            raise ValueError("degree is required with an array column of coefficients")
        acc = coefficients.getItem(degree)
        for j in range(degree - 1, -1, -1):
            acc = acc * x + coefficients.getItem(j)
        return acc
    coefs = [float(c) for c in coefficients]
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc
