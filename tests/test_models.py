"""House preparation laws, the price model against NumPy, and experiment consistency."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from vireo.plans import listings as L
from vireo.plans import sales as S


@pytest.fixture(scope="module")
def prepared(spark, data_dir):
    return S.preprocess_train(spark, data_dir).toPandas()


def test_prepared_training_rows_are_unique_and_complete(prepared, spark, data_dir):
    assert prepared["id"].notna().all() and prepared["id"].is_unique
    assert not prepared.isna().any().any()
    assert list(prepared.columns[-3:]) == ["grade_closest15", "view_closest15", "waterfront_closest15"]


def test_prepared_test_rows_keep_every_sale(spark, data_dir):
    assert S.preprocess_test(spark, data_dir).count() == S.sales(spark, data_dir).count()


def test_price_model_matches_numpy(prepared, spark, data_dir):
    x = prepared[S.MODEL_FEATURES].to_numpy(dtype=float)
    y = prepared["price"].to_numpy(dtype=float)
    design = np.column_stack([np.ones(len(x)), x])
    u, sv, vt = np.linalg.svd(design, full_matrices=False)
    keep = sv > 1e-12 * sv[0]
    expected = vt[keep].T @ ((u[:, keep].T @ y) / sv[keep])
    got = [r["coefficient"] for r in S.ols_fit(spark, data_dir).orderBy("position").collect()]
    fitted_got = design @ np.asarray(got)
    fitted_exp = design @ expected
    assert np.allclose(fitted_got, fitted_exp, rtol=1e-6)
    assert np.linalg.norm(got) == pytest.approx(np.linalg.norm(expected), rel=1e-5)


def test_correlations_match_numpy(prepared, spark, data_dir):
    got = {r["feature"]: r["correlation"] for r in S.feature_correlation(spark, data_dir).collect()}
    y = prepared["price"].to_numpy(dtype=float)
    for f in S.MODEL_FEATURES:
        x = prepared[f].to_numpy(dtype=float)
        exp = 0.0 if x.std() == 0 or y.std() == 0 else np.mean((x - x.mean()) * (y - y.mean())) / (x.std() * y.std())
        assert got[f] == pytest.approx(exp, abs=1e-9)


def test_loss_and_variance_are_consistent(spark, data_dir):
    loss = S.mse_loss(spark, data_dir).first()
    var = S.residual_variance(spark, data_dir).first()
    assert loss["n_rows"] == S.sales(spark, data_dir).count()
    assert 0 < loss["n_scored"] <= loss["n_rows"] and loss["n_scored"] == var["n_scored"]
    assert var["residual_variance"] <= loss["mse"] * (1 + 1e-12)


def test_every_listing_is_priced_or_null(spark, data_dir):
    priced = L.price_listings(spark, data_dir)
    assert priced.count() == S.listings(spark, data_dir).count()
    assert priced.where(F.col("predicted_price").isNotNull()).count() > 0


def test_test_features_must_match_training(spark):
    a = spark.createDataFrame([(1, 2.0)], "id long, x double")
    b = spark.createDataFrame([(1, 2.0)], "id long, z double")
    with pytest.raises(ValueError):
        S.check_same_features(a, b)


def resold_houses():
    """Made-up sales of 60 houses: some sold up to four times, others twice at one place."""
    rng = np.random.default_rng(12)
    rows = []
    for house in range(60):
        lat, long = (float(v) for v in rng.uniform(0, 1, 2).round(2))
        for _ in range(int(rng.integers(1, 5)) if house % 3 == 0 else 1):
            row = {"id": house, "sale_id": len(rows), "price": float(rng.integers(100, 900)), "lat": lat, "long": long}
            rows.append(row | {a: float(rng.integers(1, 9)) for a in S.ATTRIBUTES if a not in row})
    return rows
