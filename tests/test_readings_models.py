"""Seasonal fits against NumPy, and the accuracy promises of the sketches."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.compare import duckdb_result
from vireo.plans import readings as R
from vireo.plans import sales as S
from vireo.plans.reference import reference_sql

def SCALE(days):
    """Day of year mapped onto [-1, 1], as the fits do."""
    return (np.asarray(days, dtype=float) - 183.5) / 182.5


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    return R.clean_readings(spark, data_dir).toPandas()


def polyfit(days, temps, k):
    return np.polynomial.polynomial.polyfit(SCALE(days), np.asarray(temps, dtype=float), k)


def test_poly_fit_curve_matches_numpy(spark, data_dir, clean):
    home = clean[clean["Country"] == "Tamaris"]
    coefs = polyfit(home["DayOfYear"], home["Temp"], 5)
    got = R.poly_fit(spark, data_dir).toPandas().sort_values("day_of_year")
    assert len(got) == 366
    assert np.allclose(got["fitted"], np.polynomial.polynomial.polyval(SCALE(got["day_of_year"]), coefs), rtol=1e-8)


def test_cross_group_loss_matches_numpy(spark, data_dir, clean):
    coefs = polyfit(clean["DayOfYear"], clean["Temp"], 5)
    got = {r["Country"]: r["Loss"] for r in R.cross_group_loss(spark, data_dir).collect()}
    assert "Tamaris" not in got
    for country, part in clean[clean["Country"] != "Tamaris"].groupby("Country"):
        err = part["Temp"] - np.polynomial.polynomial.polyval(SCALE(part["DayOfYear"]), coefs)
        assert got[country] == pytest.approx(round(float(np.mean(err**2)), 2), abs=0.011)


def test_poly_fit_by_country_and_matrix_diagonal(spark, data_dir, clean):
    fits = {r["Country"]: r for r in R.poly_fit_by_country(spark, data_dir).collect()}
    matrix = {(r["train_country"], r["test_country"]): r["loss"] for r in R.cross_group_loss_matrix(spark, data_dir).collect()}
    for country, part in clean.groupby("Country"):
        row = fits[country]
        assert row["n_rows"] == len(part)
        if part["DayOfYear"].nunique() >= 6:
            coefs = polyfit(part["DayOfYear"], part["Temp"], 5)
            err = part["Temp"] - np.polynomial.polynomial.polyval(SCALE(part["DayOfYear"]), coefs)
            assert row["mse"] == pytest.approx(float(np.mean(err**2)), rel=1e-6, abs=1e-9)
            assert matrix[(country, country)] == pytest.approx(row["mse"], rel=1e-6, abs=1e-9)
            grid = np.polynomial.polynomial.polyval(SCALE(np.arange(1, 367)), coefs)
            assert row["peak_day"] == int(np.argmax(grid)) + 1
        else:
            assert row["peak_day"] is None
            assert all(k[0] != country for k in matrix)
    countries = clean["Country"].nunique()
    trained = sum(1 for _, p in clean.groupby("Country") if p["DayOfYear"].nunique() >= 6)
    assert len(matrix) == trained * countries


def test_degree_sweep_matches_numpy(spark, data_dir, clean):
    split = duckdb_result(data_dir, reference_sql("train_test_split"))
    home = clean[clean["Country"] == "Tamaris"].merge(split, on="reading_id")
    # The sweep splits the home country's rows alone; rank them the same way.
    import hashlib

    home = home.assign(h=[hashlib.md5(f"42:{r}".encode()).hexdigest() for r in home["reading_id"]])
    home = home.sort_values(["h", "reading_id"]).reset_index(drop=True)
    cut = math.floor(0.75 * len(home))
    train, test = home.iloc[:cut], home.iloc[cut:]
    got = {r["degree"]: r["loss"] for r in R.degree_sweep(spark, data_dir).collect()}
    for k in range(1, 11):
        coefs = polyfit(train["DayOfYear"], train["Temp"], k)
        err = test["Temp"] - np.polynomial.polynomial.polyval(SCALE(test["DayOfYear"]), coefs)
        assert got[k] == pytest.approx(round(float(np.mean(err**2)), 2), abs=0.011)


def rank_ok(values, got, q, tol=0.01):
    s = np.sort(np.asarray(values, dtype=float))
    n = len(s)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return bool(ranks) and any(abs(r - target) <= tol * n + 1e-9 for r in ranks)


def test_temperature_quantiles_are_close_in_rank(spark, data_dir, clean):
    for r in R.approx_temp_quantiles(spark, data_dir).collect():
        temps = clean.loc[clean["Country"] == r["Country"], "Temp"]
        assert r["n"] == len(temps)
        for q, c in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            assert rank_ok(temps, r[c], q), (r["Country"], c)


def test_price_quantiles_are_close_in_rank(spark, data_dir):
    raw = S.sales(spark, data_dir).toPandas()
    raw = raw[raw["price"].notna()]
    for r in S.approx_price_quantiles(spark, data_dir).collect():
        prices = raw.loc[raw["zipcode"] == r["zipcode"], "price"]
        assert r["n"] == len(prices)
        assert rank_ok(prices, r["median"], 0.5) and rank_ok(prices, r["q90"], 0.9)


def test_distinct_city_estimates(spark, data_dir):
    raw = R.readings(spark, data_dir).toPandas()
    for r in R.approx_distinct_cities(spark, data_dir).collect():
        part = raw[raw["Country"] == r["Country"]]
        cities = part["City"].dropna().nunique()
        days = part[part["Date"].notna() & part["City"].notna()][["City", "Date"]].drop_duplicates().shape[0]
        for est, exact in ((r["n_cities"], cities), (r["n_city_days"], days)):
            if exact < 100:
                assert est == exact
            else:
                assert abs(est - exact) <= 0.05 * exact
