"""Price index, backtest and listing drift against plain computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vireo.operators.distributions import largest_gap
from vireo.operators.polynomial import sweep_losses
from vireo.plans import listings as L
from vireo.plans import market
from vireo.plans import sales as S


def test_levels_follow_chains_and_leave_out_islands():
    # 0 -> 1 -> 3 and 0 -> 3 disagree a little; 5 -> 6 is not linked to 0.
    links = [(0, 1, 2, 0.4), (1, 3, 1, 0.1), (0, 3, 1, 0.5), (5, 6, 3, 0.3)]
    got = market._levels(links)
    design = np.array([[1, 0], [1, 0], [-1, 1], [0, 1]], dtype=float)
    expected = np.linalg.lstsq(design, np.array([0.2, 0.2, 0.1, 0.5]), rcond=None)[0]
    assert got == pytest.approx({0: 0.0, 1: expected[0], 3: expected[1]})


def test_index_matches_least_squares_and_ignores_the_price_scale(spark, data_dir, monkeypatch):
    got = market.repeat_sales_index(spark, data_dir).toPandas()
    pairs = S.sale_pairs(spark, data_dir).select(
        "price", F.col("_prev.price").alias("p0"), F.col("_day").cast("string").alias("d"), F.col("_prev._day").cast("string").alias("d0")
    ).toPandas()
    quarter = {c: [int(x[:4]) * 4 + (int(x[5:7]) - 1) // 3 for x in pairs[c]] for c in ("d", "d0")}
    rows = [(a, b, np.log(p / p0)) for a, b, p, p0 in zip(quarter["d0"], quarter["d"], pairs["price"], pairs["p0"]) if a != b]
    quarters = sorted({q for a, b, _ in rows for q in (a, b)})
    assert list(zip(got["year"], got["quarter"])) == [(q // 4, q % 4 + 1) for q in quarters]
    assert got["n_pairs"].sum() == 2 * len(rows)
    design = np.zeros((len(rows), len(quarters)))
    for i, (a, b, _) in enumerate(rows):
        design[i, quarters.index(b)], design[i, quarters.index(a)] = 1, -1
    fitted = np.linalg.lstsq(design, np.array([r[2] for r in rows]), rcond=None)[0]
    linked = got["price_index"].notna().to_numpy()
    assert np.allclose(got["price_index"][linked], 100 * np.exp(fitted - fitted[0])[linked])
    sales = S.sales(spark, data_dir)
    monkeypatch.setattr(S, "sales", lambda *_: sales.withColumn("price", F.col("price") * 7))
    again = market.repeat_sales_index(spark, data_dir).toPandas()
    assert np.allclose(again["price_index"][linked], got["price_index"][linked])


def test_backtest_equals_a_model_of_the_years_before(spark, data_dir):
    got = {r["year"]: r for r in market.price_backtest(spark, data_dir).collect()}
    assert sorted(got) == [2020, 2021, 2022, 2023]
    sales = S.sales(spark, data_dir).where("date is not null")
    year = F.substring("date", 1, 4).cast("int")
    train = S.prepare_train(sales.where(year < 2022))
    priced = S.predict_price(S.prepare_test(sales.where(year == 2022)), S.price_coefficients(train)).toPandas()
    error = (priced["price"] - priced["prediction"]).dropna()
    assert got[2022]["n_train"] == train.count()
    assert (got[2022]["n_test"], got[2022]["n_scored"]) == (len(priced), len(error))
    assert got[2022]["loss"] == pytest.approx((error**2).mean(), rel=1e-6)
    assert got[2022]["mean_error"] == pytest.approx(error.mean(), rel=1e-4, abs=1)


def gap(a, b):
    values = np.union1d(a, b)
    return max(abs(np.mean(a <= v) - np.mean(b <= v)) for v in values)


def test_gaps_equal_brute_force_with_ties(spark):
    rng = np.random.default_rng(5)
    sets = {"ties": (rng.integers(0, 5, 300), rng.integers(1, 7, 200)), "apart": (np.arange(3), np.arange(5, 9)),
            "same": (np.arange(50), np.arange(50)), "spread": (rng.normal(size=900), rng.normal(0.3, 2, 700))}
    rows = [(g, float(v), first) for g, pair in sets.items() for first, side in zip((True, False), pair) for v in side]
    rows += [("ties", None, True), ("ties", float("nan"), False), ("alone", 1.0, True)]
    df = spark.createDataFrame(rows, "g string, v double, first boolean").repartition(5)
    got = {r["g"]: r["gap"] for r in largest_gap(df, ["g"], "v", F.col("first")).collect()}
    assert got.pop("alone") is None
    assert got == pytest.approx({g: gap(*pair) for g, pair in sets.items()})


def test_listing_drift_of_whole_tables(spark, data_dir):
    got = {r["feature"]: r for r in market.listing_drift(spark, data_dir).collect()}
    sold, offered = S.preprocess_train(spark, data_dir).toPandas(), L.prepare_listings_rows(spark, data_dir).toPandas()
    assert sorted(got) == sorted(S.MODEL_FEATURES)
    for f, r in got.items():
        values = offered[f].dropna().to_numpy(dtype=float)
        assert (r["n_sales"], r["n_listings"], r["n_missing"]) == (len(sold), len(values), len(offered) - len(values))
        assert r["distance"] == pytest.approx(gap(sold[f].to_numpy(dtype=float), values))


def test_polynomials_without_a_single_best_fit_have_no_loss(spark):
    """Groups with no training row, with one, with few distinct days and with enough."""
    days = {"none": [], "one": [9], "few": [5, 80, 80, 200], "enough": list(range(1, 300, 20))}
    train = [(g, d, float(d % 7)) for g, ds in days.items() for d in ds]
    schema = "g string, x int, y double"
    test = spark.createDataFrame([(g, 33, 1.0) for g in days], schema)
    got = sweep_losses(spark.createDataFrame(train, schema), test, "x", "y", range(1, 5), ["g"]).collect()
    assert len(got) == 16
    for r in got:
        assert (r["loss"] is not None) == (len(set(days[r["g"]])) > r["degree"]), r
        assert (r["n_train"], r["n_test"]) == (len(days[r["g"]]), 1)
