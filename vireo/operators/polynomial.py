"""One-variable polynomial least squares on top of the distributed QR.

``x`` is mapped from its domain onto [-1, 1] before taking powers; the scale
is part of the model, so predictions use the same map. One factor of
``[1, t, ..., t**K, y]`` per group gives the fit of every degree up to ``K``
(the leading columns of a factor are the factor of the leading columns), and
a factor of a test set scores every degree without another pass over rows.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.functions.poly import DAY_DOMAIN, horner, powers, scaled_day
from vireo.operators.regression import DEFAULT_RCOND, qr_factor


def check_degree(degree: int) -> None:
    if int(degree) != degree or degree < 1:
        raise ValueError("polynomial degree must be a positive integer")


def power_columns(df: DataFrame, x: str, degree: int, prefix: str = "_t", domain: Sequence[float] = DAY_DOMAIN) -> DataFrame:
    """Add ``prefix1..prefixK``: powers of ``x`` scaled onto [-1, 1]."""
    t = scaled_day(x, domain)
    pw = powers(t, degree)
    return df.withColumns({f"{prefix}{j}": pw[j] for j in range(1, degree + 1)})


def poly_factors(
    df: DataFrame, x: str, y: str, degree: int, by: Sequence[str] = (), domain: Sequence[float] = DAY_DOMAIN
) -> DataFrame:
    """Factor of ``[1, t, ..., t**degree, y]`` per group (``by``, ``r``, ``n_rows``)."""
    check_degree(degree)
    cols = [f"_t{j}" for j in range(1, degree + 1)]
    return qr_factor(power_columns(df, x, degree, domain=domain), [*cols, y], by)


def _solve_and_score(width: int, rcond: float):
    """Closures for workers: sub-degree solve and factor scoring in NumPy."""

    def solve(r_flat, degree):
        import numpy as np

        r = np.asarray(r_flat, dtype=np.float64).reshape(width, width)
        sub = np.linalg.qr(r[:, list(range(degree + 1)) + [width - 1]], mode="r")
        a, b = sub[:, :-1], sub[:, -1]
        if not np.any(a):
            return np.zeros(degree + 1)
        return np.linalg.pinv(a, rcond=rcond) @ b

    def score(r_flat, coefs):
        import numpy as np

        r = np.asarray(r_flat, dtype=np.float64).reshape(width, width)
        k = len(coefs)
        resid = r[:, -1] - r[:, :k] @ np.asarray(coefs)
        return float(resid @ resid), float(r[:, 0] @ resid)

    return solve, score


def fit_polynomial(
    df: DataFrame,
    x: str,
    y: str,
    degree: int,
    by: Sequence[str] = (),
    rcond: float = DEFAULT_RCOND,
    domain: Sequence[float] = DAY_DOMAIN,
) -> DataFrame:
    """Least-squares polynomial of degree at most ``degree`` per group.

    Output: ``by`` columns, ``degree``, ``coefficients`` (ascending powers of
    the scaled variable), ``n_rows`` and ``sse`` (in-sample residual sum of
    squares). Repeated rows count each time.
    """
    by = list(by)
    degrees = [degree] if isinstance(degree, int) else list(degree)
    top = max(degrees)
    width = top + 2
    factors = poly_factors(df, x, y, top, by, domain)
    solve, score = _solve_and_score(width, rcond)

    def run(it):
        import pandas as pd

        for pdf in it:
            rows = []
            for rec in pdf.to_dict("records"):
                for k in degrees:
                    c = solve(rec["r"], k)
                    sse, _ = score(rec["r"], c)
                    row = {b: rec[b] for b in by}
                    row.update(degree=k, coefficients=[float(v) for v in c], n_rows=int(rec["n_rows"]), sse=sse)
                    rows.append(row)
            yield pd.DataFrame(rows, columns=[*by, "degree", "coefficients", "n_rows", "sse"])

    schema = T.StructType(
        [df.schema[b] for b in by]
        + [
            T.StructField("degree", T.IntegerType()),
            T.StructField("coefficients", T.ArrayType(T.DoubleType())),
            T.StructField("n_rows", T.LongType()),
            T.StructField("sse", T.DoubleType()),
        ]
    )
    return factors.mapInPandas(run, schema)


def fit_one_polynomial(df: DataFrame, x: str, y: str, degree: int, rcond: float = DEFAULT_RCOND) -> list[float]:
    """Coefficients of one polynomial (scaled variable), collected to the driver.

    Only ``degree + 1`` numbers reach the driver. Fails on empty input and
    warns when the degree is at least the row count.
    """
    check_degree(degree)
    rows = fit_polynomial(df, x, y, degree, rcond=rcond).collect()
    if not rows or rows[0]["n_rows"] == 0:
        raise ValueError("cannot fit a polynomial to empty input")
    if degree >= rows[0]["n_rows"]:
        warnings.warn("polynomial degree is at least the number of rows", stacklevel=2)
    return list(rows[0]["coefficients"])


def poly_prediction(coefficients: Sequence[float] | Column, x: str | Column, degree: int | None = None, domain: Sequence[float] = DAY_DOMAIN) -> Column:
    """Polynomial value at ``x`` (coefficients of the scaled variable), by Horner's rule."""
    return horner(coefficients, scaled_day(x, domain), degree)


def raw_coefficients(coefficients: Sequence[float], domain: Sequence[float] = DAY_DOMAIN) -> list[float]:
    """Coefficients in powers of the raw ``x`` by expanding the scaled polynomial."""
    import numpy as np

    lo, hi = float(domain[0]), float(domain[1])
    centre, half = (lo + hi) / 2.0, (hi - lo) / 2.0
    poly = np.polynomial.Polynomial(np.asarray(coefficients, dtype=np.float64))
    lin = np.polynomial.Polynomial([-centre / half, 1.0 / half])
    return list(poly(lin).coef)


def sweep_losses(
    train: DataFrame,
    test: DataFrame,
    x: str,
    y: str,
    degrees: Sequence[int],
    by: Sequence[str] = (),
    rcond: float = DEFAULT_RCOND,
    domain: Sequence[float] = DAY_DOMAIN,
) -> DataFrame:
    """Test mean squared error of every degree, from one train and one test factor per group.

    Output: ``by``, ``degree``, ``n_train``, ``n_test``, ``loss``. The loss is
    null without test rows, and where the training rows have too few distinct
    values of ``x`` for a single best polynomial of that degree.
    """
    by = list(by)
    degrees = list(degrees)
    for k in degrees:
        check_degree(k)
    top = max(degrees)
    width = top + 2
    # One pass factors both sides: the side is one more grouping key.
    both = train.select(*by, x, y).withColumn("_side", F.lit(0)).unionByName(
        test.select(*by, x, y).withColumn("_side", F.lit(1))
    )
    factors = poly_factors(both, x, y, top, [*by, "_side"], domain)
    ftrain = factors.where("_side = 0").drop("_side").withColumnsRenamed({"r": "r_train", "n_rows": "n_train"})
    ftest = factors.where("_side = 1").drop("_side").withColumnsRenamed({"r": "r_test", "n_rows": "n_test"})
    if by:
        pairs = ftrain.join(ftest, by, "full")
    else:
        # Each side is one row (or none): pair them through a constant key.
        key = F.lit(1).alias("_k")
        pairs = ftrain.select(key, "*").join(ftest.select(key, "*"), "_k", "full").drop("_k")
    complete = train.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    values = complete.groupBy(*by).agg(F.count_distinct(x).alias("n_values"))
    if by:
        pairs = pairs.join(values, by, "left")
    else:
        pairs = pairs.withColumn("n_values", F.lit(values.first()["n_values"]))
    solve, score = _solve_and_score(width, rcond)

    def run(it):
        import pandas as pd

        for pdf in it:
            rows = []
            for rec in pdf.to_dict("records"):
                r_train = rec["r_train"]
                r_test = rec["r_test"]
                n_train = 0 if r_train is None or (isinstance(r_train, float)) else int(rec["n_train"])
                n_test = 0 if r_test is None or (isinstance(r_test, float)) else int(rec["n_test"])
                for k in degrees:
                    single = n_train and n_test and rec["n_values"] > k
                    loss = score(r_test, solve(r_train, k))[0] / n_test if single else None
                    row = {b: rec[b] for b in by}
                    row.update(degree=k, n_train=n_train, n_test=n_test, loss=loss)
                    rows.append(row)
            yield pd.DataFrame(rows, columns=[*by, "degree", "n_train", "n_test", "loss"])

    schema = T.StructType(
        [train.schema[b] for b in by]
        + [
            T.StructField("degree", T.IntegerType()),
            T.StructField("n_train", T.LongType()),
            T.StructField("n_test", T.LongType()),
            T.StructField("loss", T.DoubleType()),
        ]
    )
    return pairs.mapInPandas(run, schema)


def model_scores(models: DataFrame, factors: DataFrame, model_by: Sequence[str], data_by: Sequence[str], degree: int) -> DataFrame:
    """Mean squared error of every model on every factored data set.

    ``models`` has ``coefficients``; ``factors`` has ``r`` and ``n_rows``;
    both are one small row per group. The models are dealt over as many parts
    as shuffles have partitions and every data set is sent to each part, so the
    work grows with the number of groups squared, never with rows, and is
    spread evenly.
    """
    _, score = _solve_and_score(degree + 2, DEFAULT_RCOND)
    n_parts = int(models.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64(*model_by), F.lit(n_parts)).cast("int")
    m = models.select(*model_by, "coefficients", part.alias("_part"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)))
    pairs = factors.select(*data_by, "r", "n_rows", parts.alias("_part")).join(m, "_part")

    def run(it):
        for pdf in it:
            pdf["loss"] = [
                score(r, c)[0] / n if n else None for r, c, n in zip(pdf["r"], pdf["coefficients"], pdf["n_rows"])
            ]
            yield pdf[[*model_by, *data_by, "loss"]]

    schema = T.StructType(
        [models.schema[c] for c in model_by] + [factors.schema[c] for c in data_by] + [T.StructField("loss", T.DoubleType())]
    )
    return pairs.mapInPandas(run, schema)
