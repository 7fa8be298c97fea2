"""Influence, models per postal area and the proportional model against plain computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vireo.operators.influence import leave_one_out
from vireo.plans import price_models as M
from vireo.plans import sales as S


def fit(x, y):
    return np.linalg.pinv(x, rcond=1e-12) @ y


def refits(x, y):
    """Prediction and influence of every row by fitting the model again without it."""
    whole = fit(x, y)
    for i in range(len(y)):
        rest = np.delete(x, i, axis=0)
        if np.linalg.matrix_rank(rest) < np.linalg.matrix_rank(x):
            yield None, None
        else:
            own = fit(rest, np.delete(y, i))
            yield x[i] @ own, np.sqrt(np.mean(np.square(x @ (whole - own))))


def test_leaving_rows_out_equals_refitting(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(80, 4)) * [1, 100, 5, 1]
    x[:, 3] = x[:, 0] + x[:, 2]  # follows from two other columns
    x[11, 1] = 1e5  # far from all other rows
    flag = (np.arange(80) == 20).astype(float)  # only one row has it
    y = x @ [3, 0.5, 9, 1] + rng.normal(size=80)
    rows = [(i, *map(float, r), float(f), float(t)) for i, (r, f, t) in enumerate(zip(x, flag, y))]
    df = spark.createDataFrame(rows, "n long, a double, b double, c double, d double, flag double, y double").repartition(3)
    got = {r["n"]: r for r in leave_one_out(df, "n", ["a", "b", "c", "d", "flag"], "y").collect()}
    design = np.column_stack([np.ones(80), x, flag])
    expected = list(refits(design, y))
    assert expected[20] == (None, None) and expected[11][0] is not None
    for i, (without, influence) in enumerate(expected):
        assert got[i]["predicted"] == pytest.approx(design[i] @ fit(design, y), abs=1e-6)
        assert (got[i]["predicted_without"], got[i]["influence"]) == (pytest.approx(without, abs=1e-6), pytest.approx(influence, abs=1e-6))


def test_a_single_row_has_no_model_without_it(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "n long, x double, y double")
    row = leave_one_out(df, "n", ["x"], "y").first()
    assert row["predicted"] == pytest.approx(3) and row["influence"] is None and row["predicted_without"] is None


def test_influence_of_whole_tables(spark, data_dir):
    got = M.influential_sales(spark, data_dir).toPandas().set_index("sale_id")
    rows = S.preprocess_train(spark, data_dir).toPandas().set_index("sale_id").loc[got.index]
    x = np.column_stack([np.ones(len(rows)), rows[S.MODEL_FEATURES].to_numpy(dtype=float)])
    y = rows["price"].to_numpy()
    pulls = np.argsort(-got["influence"].to_numpy())
    whole = fit(x, y)
    for i in [*pulls[:10], *pulls[-5:]]:
        own = fit(np.delete(x, i, axis=0), np.delete(y, i))
        assert got["predicted_without"].iloc[i] == pytest.approx(x[i] @ own, abs=1e-2)
        assert got["influence"].iloc[i] == pytest.approx(np.sqrt(np.mean(np.square(x @ (whole - own)))), abs=1e-3)


def test_models_of_areas(spark, data_dir):
    got = {r["zipcode"]: r for r in M.price_model_by_zipcode(spark, data_dir).collect()}
    sales = S.sales(spark, data_dir)
    assert set(got) == {r[0] for r in sales.select("zipcode").distinct().collect()}
    split = S.split_sales(sales)
    train = S.prepare_train(split.where("side = 'train'")).toPandas()
    test = S.prepare_test(split.where("side = 'test'")).toPandas()
    for area, r in got.items():
        own, tested = train[train["zipcode"] == area], test[test["zipcode"] == area]
        scored = tested.dropna(subset=[*S.MODEL_FEATURES, "price"]) if len(own) else tested[:0]
        assert (r["n_train"], r["n_test"], r["n_scored"]) == (len(own), len(tested), len(scored))
        if len(scored) == 0:
            assert r["loss"] is None and r["residual_variance"] is None
            continue
        a, b = (np.column_stack([np.ones(len(d)), d[S.MODEL_FEATURES].to_numpy(dtype=float)]) for d in (own, scored))
        error = scored["price"] - b @ fit(a, own["price"].to_numpy())
        assert r["loss"] == pytest.approx(np.mean(error**2), rel=1e-4)
        assert r["residual_variance"] == pytest.approx(np.var(error), rel=1e-4)


def test_proportional_model_prices_everything_well(spark, data_dir, monkeypatch):
    got = M.flexible_price_model(spark, data_dir).toPandas().set_index("sale_id")
    split = S.split_sales(S.sales(spark, data_dir))
    assert len(got) == split.where("side = 'test'").count()
    assert np.isfinite(got["predicted_price"]).all() and (got["predicted_price"] > 0).all()
    coefficients = S.price_coefficients(S.prepare_train(split.where("side = 'train'")))
    linear = S.predict_price(S.prepare_test(split.where("side = 'test'")), coefficients).toPandas().set_index("sale_id")["prediction"].dropna()
    both = got.loc[linear.index]
    loss = np.mean((both["price"] - both["predicted_price"]) ** 2)
    assert loss <= 0.5 * np.mean((both["price"] - linear) ** 2)


def test_prices_to_be_predicted_are_not_used(spark, data_dir):
    split = S.split_sales(S.sales(spark, data_dir))
    train, test = split.where("side = 'train'"), split.where("side = 'test'")
    odd = test.withColumns({"price": F.col("price") * 3, "zipcode": F.lit(1)} | {a: F.lit(None).cast("double") for a in M.PROPORTIONAL})
    first = M.price_proportionally(train, test.withColumn("price", F.lit(1.0))).toPandas().set_index("sale_id")["predicted_price"]
    again = M.price_proportionally(train, test).toPandas().set_index("sale_id")["predicted_price"]
    assert np.allclose(first, again.loc[first.index])
    assert (M.price_proportionally(train, odd).toPandas()["predicted_price"] > 0).all()
