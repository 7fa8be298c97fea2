"""Least squares by distributed QR against NumPy, and the hand-sized estimator cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vireo.operators import polynomial, regression


def frame(spark, cols, rows, partitions=4):
    return spark.createDataFrame([tuple(float(v) for v in r) for r in rows], ", ".join(f"{c} double" for c in cols)).repartition(partitions)


def fit(df, features, label, intercept=True):
    return list(regression.fit_linear(df, features, label, intercept=intercept).first()["coefficients"])


def test_exact_line(spark):
    df = frame(spark, ["x", "y"], [(0, 1), (1, 3), (2, 5)])
    c = fit(df, ["x"], "y")
    assert np.allclose(c, [1, 2])
    pred = df.withColumn("p", regression.linear_prediction(c, ["x"]))
    m = regression.error_metrics(pred, "y", "p").first()
    assert m["mse"] == pytest.approx(0, abs=1e-20)


def test_no_intercept(spark):
    df = frame(spark, ["x", "y"], [(1, 2), (2, 4)])
    assert np.allclose(fit(df, ["x"], "y", intercept=False), [2])


def test_collinear_gives_minimum_norm(spark):
    rows = [(a, 2 * a, 1 + 5 * a) for a in range(1, 50)]
    df = frame(spark, ["a", "b", "y"], rows)
    assert np.allclose(fit(df, ["a", "b"], "y"), [1, 1, 2], atol=1e-8)


def test_fewer_rows_than_terms(spark):
    df = frame(spark, ["x", "y"], [(1, 2)], partitions=1)
    assert np.allclose(fit(df, ["x"], "y"), [1, 1])


def test_biased_model_metrics(spark):
    # Residuals 2, 2, 2: mean squared error 4 and no spread.
    df = spark.createDataFrame([(3.0, 1.0), (4.0, 2.0), (5.0, 3.0)], "y double, p double")
    m = regression.error_metrics(df, "y", "p").first()
    assert m["mse"] == pytest.approx(4.0)
    assert m["residual_variance"] == pytest.approx(0.0, abs=1e-12)
    assert m["n_scored"] == 3


def test_matches_numpy_lstsq_and_survives_repartitioning(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(3000, 5)) * [1, 10, 100, 1000, 0.01]
    y = x @ [3, -2, 0.5, 0.01, 40] + 7 + rng.normal(size=3000)
    rows = np.column_stack([x, y]).tolist()
    cols = ["a", "b", "c", "d", "e", "y"]
    expected = np.linalg.lstsq(np.column_stack([np.ones(3000), x]), y, rcond=None)[0]
    for parts in (1, 7, 64):
        got = fit(frame(spark, cols, rows, parts), cols[:-1], "y")
        assert np.allclose(got, expected, rtol=1e-9, atol=1e-9)


def test_grouped_fits_equal_separate_fits(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g in range(3):
        for _ in range(200):
            x = rng.normal()
            rows.append((g, x, g + (g + 1) * x + rng.normal() * 0.1))
    df = spark.createDataFrame(rows, "g int, x double, y double").repartition(5)
    got = {r["g"]: r["coefficients"] for r in regression.fit_linear(df, ["x"], "y", by=["g"]).collect()}
    for g in range(3):
        sub = np.array([r for r in rows if r[0] == g])
        expected = np.linalg.lstsq(np.column_stack([np.ones(len(sub)), sub[:, 1]]), sub[:, 2], rcond=None)[0]
        assert np.allclose(got[g], expected)


def test_prediction_null_for_missing_feature(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "x double")
    out = df.select(regression.linear_prediction([1.0, 2.0], ["x"]).alias("p")).collect()
    assert out[0]["p"] == 3.0 and out[1]["p"] is None and out[2]["p"] is None


def test_power_basis_and_large_powers(spark):
    from vireo.functions.poly import powers

    row = spark.range(1).select(*[c.alias(f"p{i}") for i, c in enumerate(powers(F.lit(2), 3))]).first()
    assert list(row) == [1.0, 2.0, 4.0, 8.0]
    big = spark.range(1).select(powers(F.lit(365), 10)[10].alias("p")).first()["p"]
    assert np.isfinite(big) and big == pytest.approx(365.0**10)


def test_bad_degree_is_refused(spark):
    df = frame(spark, ["x", "y"], [(1, 1), (2, 2)])
    with pytest.raises(ValueError):
        polynomial.fit_one_polynomial(df, "x", "y", 0)


def test_polynomial_matches_numpy_for_every_degree(spark):
    rng = np.random.default_rng(11)
    days = rng.integers(1, 367, size=2000)
    temp = 10 + 8 * np.sin(days / 366 * 2 * np.pi) + rng.normal(size=2000)
    df = spark.createDataFrame([(int(d), float(t)) for d, t in zip(days, temp)], "d int, t double").repartition(6)
    train, test = df.limit(1500), df.subtract(df.limit(1500))
    tr = np.array(train.collect(), dtype=float)
    te = np.array(test.collect(), dtype=float)
    got = {r["degree"]: r["loss"] for r in polynomial.sweep_losses(train, test, "d", "t", range(1, 11)).collect()}
    for k in range(1, 11):
        coefs = np.polynomial.polynomial.polyfit((tr[:, 0] - 183.5) / 182.5, tr[:, 1], k)
        pred = np.polynomial.polynomial.polyval((te[:, 0] - 183.5) / 182.5, coefs)
        assert got[k] == pytest.approx(np.mean((te[:, 1] - pred) ** 2), rel=1e-8)


def test_fitted_polynomial_predicts_like_numpy(spark):
    rng = np.random.default_rng(5)
    days = rng.integers(1, 367, size=500)
    temp = 5 + 0.01 * days + rng.normal(size=500)
    df = spark.createDataFrame([(int(d), float(t)) for d, t in zip(days, temp)], "d int, t double")
    coefs = polynomial.fit_one_polynomial(df, "d", "t", 5)
    raw = np.polynomial.polynomial.polyfit(days.astype(float), temp, 5)
    got = df.select(polynomial.poly_prediction(coefs, "d").alias("p"), "d").collect()
    for r in got[:50]:
        assert r["p"] == pytest.approx(np.polynomial.polynomial.polyval(r["d"], raw), rel=1e-7)
    assert np.allclose(polynomial.raw_coefficients(coefs), raw, rtol=1e-5, atol=1e-9)


def test_many_groups_with_null_keys_keep_their_own_fits(spark, monkeypatch):
    """Few rows may wait and few factors be held, over two keys that may be null."""
    monkeypatch.setattr(regression, "MAX_FACTORS", 3)
    rng = np.random.default_rng(8)
    rows = []
    for a in ("x", "y", None):
        for b in (1, None, 3, 4):
            slope = float(rng.integers(1, 9))
            rows += [(a, b, x, 2.0 + slope * x, slope) for x in rng.normal(size=9).tolist()]
    df = spark.createDataFrame(rows, "a string, b int, x double, y double, slope double").repartition(3)
    factors = regression.qr_factor(df, ["x", "y"], ["a", "b"], chunk_rows=5)
    got = {(r["a"], r["b"]): (r["coefficients"], r["n_rows"]) for r in regression.solve_factors(factors, ["a", "b"], 3).collect()}
    assert len(got) == 12
    for a, b, _, _, slope in rows:
        assert np.allclose(got[a, b][0], [2.0, slope]) and got[a, b][1] == 9
