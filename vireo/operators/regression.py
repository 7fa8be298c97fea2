"""Least squares across a cluster by tall-skinny QR (TSQR).

Rows never leave the executors. Each partition folds its Arrow batches of
``[1, x1..xp, y]`` into one upper-triangular factor per model (group), using
NumPy's QR on a few thousand rows at a time. The factors, whose size depends
only on the number of terms, are merged by a grouped QR: first within buckets
of partitions, then per model. With ``R`` the factor, its feature block ``A``
and last column ``b``, the minimum-norm least-squares coefficients are
``pinv(A) @ b``: ``A`` has the singular values of the design matrix, so this is
the answer ``pinv(X) @ y`` gives on one machine, with singular values below
``rcond`` times the largest treated as zero. Normal equations would square the
condition number; QR does not.

The same factor scores a model without touching rows: for coefficients ``c``,
``||b - A c||**2`` is the residual sum of squares and ``R[:, 0] . (b - A c)``
the residual sum, so one factor of a test set scores any number of models.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.functions.columns import is_missing

# Relative singular-value cut-off; NumPy's default (1e-15) sits at rounding noise.
DEFAULT_RCOND = 1e-12

# Partitions whose factors are merged together before the per-model merge.
MERGE_FAN_IN = 64

# Factors that a partition holds before it passes them on.
MAX_FACTORS = 4096


def _groups(keys: list[pa.Array], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys side by side, and where each group starts in it."""
    codes = np.zeros(rows, dtype=np.int64)
    for key in keys:
        own = key.dictionary_encode(null_encoding="encode")
        codes = np.unique(codes * len(own.dictionary) + own.indices.to_numpy(), return_inverse=True)[1]
    order = np.argsort(codes, kind="stable")
    return order, np.flatnonzero(np.diff(codes[order], prepend=-1))


def add_rows(factor: np.ndarray | None, blocks: list[np.ndarray]) -> np.ndarray:
    """The square triangular factor of the rows behind ``factor`` and of all blocks."""
    r = np.linalg.qr(np.vstack(blocks if factor is None else [factor, *blocks]), mode="r")
    full = np.zeros((r.shape[1], r.shape[1]))
    full[: len(r)] = r
    return full


def _fold_partitions(by: list[str], width: int, chunk_rows: int):
    """Fold the batches of a partition into a factor per group.

    ``chunk_rows`` limits the rows that wait for a factor in all groups
    together, and ``MAX_FACTORS`` the factors held.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        part = context.partitionId() if context is not None else 0
        factors: dict[tuple, np.ndarray] = {}
        waiting: dict[tuple, list[np.ndarray]] = {}
        counts: dict[tuple, int] = {}
        types: list[pa.DataType] = []
        held = 0

        def fold_waiting() -> None:
            for key, blocks in waiting.items():
                factors[key] = add_rows(factors.get(key), blocks)
            waiting.clear()

        def result() -> pa.RecordBatch:
            columns = [pa.array([key[i] for key in factors], type=t) for i, t in enumerate(types)]
            columns += [
                pa.array([part] * len(factors), type=pa.int32()),
                pa.array([r.ravel() for r in factors.values()], type=pa.list_(pa.float64())),
                pa.array([counts[key] for key in factors], type=pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=[*by, "_part", "r", "n_rows"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = [batch.column(k) for k in by]
            types = [key.type for key in keys]
            values = np.column_stack(
                [np.ones(batch.num_rows)] + [batch.column(f"_v{i}").to_numpy(zero_copy_only=False) for i in range(width - 1)]
            )
            order, starts = _groups(keys, batch.num_rows)
            names = zip(*(key.take(pa.array(order[starts])).to_pylist() for key in keys)) if by else [()]
            for key, block in zip(names, np.split(values[order], starts[1:])):
                waiting.setdefault(key, []).append(block)
                counts[key] = counts.get(key, 0) + len(block)
            held += batch.num_rows
            if held >= chunk_rows:
                fold_waiting()
                held = 0
                if len(factors) > MAX_FACTORS:
                    yield result()
                    factors.clear()
                    counts.clear()
        fold_waiting()
        if factors:
            yield result()

    return fold


def _merge_groups(width: int):
    def merge(pdf):
        import numpy as np
        import pandas as pd

        stacked = np.vstack([np.asarray(r, dtype=np.float64).reshape(width, width) for r in pdf["r"]])
        r = np.linalg.qr(stacked, mode="r")
        full = np.zeros((width, width))
        full[: r.shape[0], :] = r
        row = {c: [pdf[c].iloc[0]] for c in pdf.columns if c not in ("r", "n_rows")}
        row["r"] = [full.ravel().tolist()]
        row["n_rows"] = [int(pdf["n_rows"].sum())]
        return pd.DataFrame(row)

    return merge


def qr_factor(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    chunk_rows: int = 65_536,
) -> DataFrame:
    """Upper-triangular factor of ``[1, columns...]`` per group, one row per group.

    Output: the ``by`` columns, ``r`` (the ``w x w`` factor flattened row-major,
    ``w = len(columns) + 1``) and ``n_rows``. Rows where any column is null or
    NaN are left out. ``columns`` should end with the label.
    """
    by = list(by)
    width = len(columns) + 1
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    complete = F.lit(True)
    for c in columns:
        complete = complete & ~is_missing(c, types.get(c, T.DoubleType()))
    values = df.where(complete).select(*by, *[F.col(c).cast("double").alias(f"_v{i}") for i, c in enumerate(columns)])
    by_fields = [df.schema[k] for k in by]
    part_schema = T.StructType(
        by_fields
        + [
            T.StructField("_part", T.IntegerType()),
            T.StructField("r", T.ArrayType(T.DoubleType())),
            T.StructField("n_rows", T.LongType()),
        ]
    )
    partial = values.mapInArrow(_fold_partitions(by, width, chunk_rows), part_schema)
    return merge_factors(partial, by, width)


def merge_factors(partial: DataFrame, by: Sequence[str], width: int) -> DataFrame:
    """One factor per group from the factors of its parts (``by``, ``_part``, ``r``, ``n_rows``)."""
    by = list(by)
    by_fields = [partial.schema[k] for k in by]
    merge = _merge_groups(width)
    factor = [T.StructField("r", T.ArrayType(T.DoubleType())), T.StructField("n_rows", T.LongType())]
    # First merge within buckets of partitions, so no model ever gathers one
    # factor per partition of a very wide job in a single task.
    bucketed = partial.withColumn("_bucket", F.col("_part") % MERGE_FAN_IN).drop("_part")
    level = T.StructType([*by_fields, T.StructField("_bucket", T.IntegerType()), *factor])
    merged = bucketed.groupBy(*by, "_bucket").applyInPandas(merge, level).drop("_bucket")
    if by:
        return merged.groupBy(*by).applyInPandas(merge, T.StructType([*by_fields, *factor]))
    whole = merged.withColumn("_one", F.lit(1)).groupBy("_one")
    return whole.applyInPandas(lambda pdf: merge(pdf).drop(columns=["_one"]), T.StructType(factor))


def fit_linear(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    by: Sequence[str] = (),
    intercept: bool = True,
    rcond: float = DEFAULT_RCOND,
) -> DataFrame:
    """One least-squares model per group: ``by`` columns, ``coefficients``, ``n_rows``.

    With ``intercept`` the constant comes first in ``coefficients``. Among all
    minimisers the one of least Euclidean norm is returned (intercept
    included); columns are not rescaled, since that would change which
    solution has the least norm.
    """
    return solve_factors(qr_factor(df, [*features, label], by), by, len(features) + 2, intercept, rcond)


def solve_factors(
    factors: DataFrame, by: Sequence[str], width: int, intercept: bool = True, rcond: float = DEFAULT_RCOND
) -> DataFrame:
    """``coefficients`` and ``n_rows`` of each group from its factor of ``[1, features, label]``."""
    by = list(by)
    terms = list(range(width - 1)) if intercept else list(range(1, width - 1))

    def solve(pdf):
        import numpy as np
        import pandas as pd

        out = {k: pdf[k].tolist() for k in by}
        coefs = []
        for r in pdf["r"]:
            rr = np.asarray(r, dtype=np.float64).reshape(width, width)
            sub = np.linalg.qr(rr[:, terms + [width - 1]], mode="r")
            a, b = sub[:, :-1], sub[:, -1]
            c = np.zeros(a.shape[1]) if not np.any(a) else np.linalg.pinv(a, rcond=rcond) @ b
            coefs.append(c.tolist())
        out["coefficients"] = coefs
        out["n_rows"] = pdf["n_rows"].tolist()
        return pd.DataFrame(out)

    schema = T.StructType(
        [factors.schema[k] for k in by]
        + [T.StructField("coefficients", T.ArrayType(T.DoubleType())), T.StructField("n_rows", T.LongType())]
    )
    return factors.mapInPandas(lambda it: (solve(p) for p in it), schema)


def linear_prediction(coefs: Sequence[float] | Column, features: Sequence[str], intercept: bool = True) -> Column:
    """Intercept plus the dot product, in doubles; null when any feature is null or NaN.

    ``coefs`` are numbers, or an array column where every row has a model of its own.
    """
    terms = [coefs[i] if isinstance(coefs, Column) else F.lit(float(coefs[i])) for i in range(len(features) + intercept)]
    acc = terms.pop(0) if intercept else F.lit(0.0)
    missing = F.lit(False)
    for c, f in zip(terms, features):
        x = F.col(f).cast("double")
        acc = acc + c * x
        missing = missing | x.isNull() | F.isnan(x)
    return F.when(~missing, acc)


def error_metrics(df: DataFrame, label: str = "price", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """Row counts, mean squared error and population residual variance per group.

    Scored rows have a non-null label and prediction; the metrics are null
    when none are scored.
    """
    resid = F.when(F.col(label).isNotNull() & F.col(prediction).isNotNull(), F.col(label) - F.col(prediction))
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(resid).alias("n_scored"),
        F.avg(resid * resid).alias("mse"),
        F.var_pop(resid).alias("residual_variance"),
    )
