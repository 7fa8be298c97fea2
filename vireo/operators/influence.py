"""What a least-squares model would say without one of its rows, for every row.

Refitting the model once per row would take as many fits as there are rows.
A row's leverage, its weight in its own prediction, gives the same answer from
one fit: with residual ``e`` and leverage ``h``, the model without the row
misses it by ``e / (1 - h)``. That loses digits as ``h`` nears 1, so rows above
``REFIT_LEVERAGE`` are left out one by one for real. The leverages of all rows add
up to the number of terms at most, so there are never more than twice as many
such rows as terms, whatever the size of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.operators.regression import DEFAULT_RCOND, add_rows, linear_prediction, qr_factor
from vireo.session import cut_lineage

REFIT_LEVERAGE = 0.5


def _without(factor: np.ndarray, row: np.ndarray, rcond: float) -> np.ndarray | None:
    """The coefficients of ``factor``'s rows; None if they don't determine the prediction for ``row``."""
    u, s, vt = np.linalg.svd(factor[:, :-1], full_matrices=False)
    kept = s > rcond * s[0]
    directions = vt[kept]
    outside = row - directions.T @ (directions @ row)
    if np.linalg.norm(outside) > rcond * s[0]:
        return None
    return directions.T @ ((u[:, kept].T @ factor[:, -1]) / s[kept])


def leave_one_out(df: DataFrame, row_id: str, features: Sequence[str], label: str, rcond: float = DEFAULT_RCOND) -> DataFrame:
    """``df`` with three columns on the linear model of ``label`` with an intercept.

    * ``predicted``: the model's value for the row.
    * ``predicted_without``: the value of the model fitted to all other rows.
    * ``influence``: the root mean square, over all rows, of the difference
      between the two models' values.

    The last two are null for rows whose prediction the others don't determine.
    ``row_id`` must be unique, and features and label complete.
    """
    width = len(features) + 2
    df = cut_lineage(df, "rows")
    whole = qr_factor(df, [*features, label]).first()
    if whole is None:
        return df.withColumns({c: F.lit(None).cast("double") for c in ("predicted", "predicted_without", "influence")})
    n = whole["n_rows"]
    factor = np.reshape(whole["r"], (width, width))
    inverse = np.linalg.pinv(factor[:, :-1], rcond=rcond)
    coefficients = inverse @ factor[:, -1]

    @F.pandas_udf("double")
    def leverage(*columns: pd.Series) -> pd.Series:
        rows = np.column_stack([np.ones(len(columns[0])), *columns])
        return pd.Series(np.square(rows @ inverse).sum(axis=1))

    values = [F.col(f).cast("double") for f in features]
    scored = cut_lineage(df.withColumns({"predicted": linear_prediction(coefficients, features), "_leverage": leverage(*values)}), "leverages")
    high = scored.where(F.col("_leverage") > REFIT_LEVERAGE).select(row_id, *values, F.col(label).cast("double")).collect()
    refitted = []
    if high:
        rest = qr_factor(scored.where(F.col("_leverage") <= REFIT_LEVERAGE), [*features, label]).first()
        start = np.zeros((width, width)) if rest is None else np.reshape(rest["r"], (width, width))
        rows = np.array([[1.0, *r[1:]] for r in high])
        for i, r in enumerate(high):
            own = _without(add_rows(start, [np.delete(rows, i, axis=0)]), rows[i, :-1], rcond)
            if own is None:
                refitted.append((r[0], None, None))
            else:
                moved = np.linalg.norm(factor[:, :-1] @ (coefficients - own)) / np.sqrt(n)
                refitted.append((r[0], float(rows[i, :-1] @ own), float(moved)))
    schema = f"{row_id} {scored.schema[row_id].dataType.simpleString()}, _without double, _moved double"
    exact = scored.sparkSession.createDataFrame(refitted, schema)
    by_formula = F.col("_leverage") <= REFIT_LEVERAGE
    missed = (F.col(label) - F.col("predicted")) / (1 - F.col("_leverage"))
    return (
        scored.join(F.broadcast(exact), row_id, "left")
        .withColumn("predicted_without", F.when(by_formula, F.col(label) - missed).otherwise(F.col("_without")))
        .withColumn("influence", F.when(by_formula, F.abs(missed) * F.sqrt(F.col("_leverage") / n)).otherwise(F.col("_moved")))
        .drop("_leverage", "_without", "_moved")
    )
