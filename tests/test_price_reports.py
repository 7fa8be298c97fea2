"""Prepared features, prices, residuals and reports against plain NumPy over whole tables."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from tests.compare import duckdb_result
from vireo.plans import listings as L
from vireo.plans import readings as R
from vireo.plans import sales as S
from vireo.plans.reference import reference_sql

MEANS = ["grade_closest15", "view_closest15", "waterfront_closest15"]


def nearest(frame, row_id, k=15):
    """Row number of each row with coordinates, with the row numbers and distances of its nearest rows."""
    lat, long, ids = (frame[c].to_numpy(dtype=float) for c in ("lat", "long", row_id))
    placed = np.flatnonzero(np.isfinite(lat) & np.isfinite(long))
    for i in placed:
        distance = np.sqrt((lat[i] - lat[placed]) ** 2 + (long[i] - long[placed]) ** 2)
        order = np.lexsort((ids[placed], distance))[:k]
        yield i, placed[order], distance[order]


def with_neighbour_means(frame, row_id):
    means = np.full((len(frame), 3), np.nan)
    values = frame[["grade", "view", "waterfront"]].to_numpy(dtype=float)
    for i, rows, _ in nearest(frame, row_id):
        means[i] = values[rows].mean(axis=0)
    return frame.assign(**dict(zip(MEANS, means.T)))


def repaired(data_dir, table, row_id):
    frame = duckdb_result(data_dir, f"SELECT * FROM {table}")
    for column in ("sqft_lot15", "bedrooms", "bathrooms", "floors", "sqft_living"):
        frame[column] = frame[column].astype(float).clip(lower=0)
    return with_neighbour_means(frame, row_id)


def houses(data_dir, where="true"):
    """Training rows, one for each house, of the sales that ``where`` keeps."""
    rows = duckdb_result(
        data_dir,
        f"""WITH t AS ({reference_sql("training_rows")})
            SELECT * REPLACE (avg(price) OVER (PARTITION BY id) AS price) FROM t WHERE {where}
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY sale_id) = 1""",
    )
    return with_neighbour_means(rows, "sale_id")


def correlations(frame):
    price = frame["price"].to_numpy(dtype=float)
    found = {}
    for feature in S.MODEL_FEATURES:
        x = frame[feature].to_numpy(dtype=float)
        found[feature] = np.corrcoef(x, price)[0, 1] if np.ptp(x) else 0.0
    return found


def assert_equal_numbers(got, expected, key, rtol=1e-9):
    """Both frames hold the same numbers, row for row by ``key``, in the columns of ``got``."""
    got, expected = (f.sort_values(key).reset_index(drop=True) for f in (got, expected))
    assert len(got) == len(expected)
    for column in got.columns:
        a, b = (pd.to_numeric(f[column]).to_numpy(dtype=float, na_value=np.nan) for f in (got, expected))
        np.testing.assert_allclose(a, b, rtol=rtol, atol=1e-9, err_msg=column)


@pytest.fixture(scope="module")
def trained(data_dir):
    return houses(data_dir)


@pytest.fixture(scope="module")
def sold(data_dir):
    return repaired(data_dir, "house_sales", "sale_id")


@pytest.fixture(scope="module")
def listed(data_dir):
    return repaired(data_dir, "house_listings", "listing_id")


@pytest.fixture(scope="module")
def predict(trained):
    """Prices by the smallest of the best linear models."""
    design = lambda frame: np.column_stack([np.ones(len(frame)), frame[S.MODEL_FEATURES].to_numpy(dtype=float, na_value=np.nan)])
    coefficients = np.linalg.pinv(design(trained), rcond=1e-12) @ trained["price"].to_numpy(dtype=float)
    return lambda frame: design(frame) @ coefficients


def test_prepared_rows(spark, data_dir, trained, sold, listed):
    assert_equal_numbers(S.preprocess_train(spark, data_dir).toPandas(), trained, "sale_id")
    assert_equal_numbers(S.preprocess_test(spark, data_dir).toPandas(), sold, "sale_id")
    assert_equal_numbers(L.prepare_listings(spark, data_dir).toPandas(), listed, "listing_id")


def test_prices_and_their_errors(spark, data_dir, sold, listed, predict):
    """Rows whose areas do not add up, as in no training row, magnify the rounding of the coefficients."""
    sold = sold.assign(prediction=predict(sold))
    listed = listed.assign(predicted_price=predict(listed))
    assert_equal_numbers(S.ols_predict(spark, data_dir).toPandas(), sold, "sale_id", rtol=1e-4)
    assert_equal_numbers(L.price_listings(spark, data_dir).toPandas(), listed, "listing_id", rtol=1e-4)
    scored = sold.assign(residual=sold["price"] - sold["prediction"]).dropna(subset=["residual"])
    loss = S.mse_loss(spark, data_dir).first()
    assert (loss.n_rows, loss.n_scored) == (len(sold), len(scored))
    assert loss.mse == pytest.approx((scored["residual"] ** 2).mean(), rel=1e-6)
    spread = S.residual_variance(spark, data_dir).first()
    assert spread.n_scored == len(scored)
    assert spread.residual_variance == pytest.approx(scored["residual"].var(ddof=0), rel=1e-6)
    areas = pd.DataFrame(
        [
            {
                "zipcode": zipcode,
                "n_scored": len(rows),
                "mean_residual": rows["residual"].mean(),
                "rmse": np.sqrt((rows["residual"] ** 2).mean()),
                "mean_abs_pct": (rows["residual"].abs() / rows["price"]).mean(),
            }
            for zipcode, rows in scored.groupby("zipcode")
        ]
    )
    assert_equal_numbers(S.residuals_by_zipcode(spark, data_dir).toPandas(), areas, "zipcode", rtol=1e-4)


def test_points_behind_the_scatter_views(spark, data_dir, trained):
    got = S.feature_label_pairs(spark, data_dir).toPandas()
    assert len(got) == 20 * len(trained)
    for feature, points in got.groupby("feature"):
        expected = trained[["id", "price"]].assign(value=trained[feature].astype(float))
        assert_equal_numbers(points[["id", "value", "price"]], expected, "id")


def test_report_of_the_training_part(spark, data_dir):
    kept = f"sale_id IN (SELECT sale_id FROM ({reference_sql('split_forced_train')}) WHERE side = 'train')"
    part = houses(data_dir, kept)
    rows = S.feature_report(spark, data_dir).collect()
    assert {r.n_rows for r in rows} == {len(part)}
    assert {r.feature: r.correlation for r in rows} == pytest.approx(correlations(part), abs=1e-9)


def test_approximate_neighbours_keep_their_bounds(spark, data_dir, sold):
    exact = {int(sold["sale_id"][i]): distances for i, _, distances in nearest(sold, "sale_id")}
    got = S.approx_neighbor_lists(spark, data_dir).toPandas().sort_values(["sale_id", "rank"])
    perfect = 0
    for sale_id, rows in got.groupby("sale_id"):
        assert list(rows["rank"]) == list(range(1, 16)) and rows["neighbor_sale_id"].is_unique
        distances = rows["distance"].to_numpy()
        perfect += np.array_equal(distances, exact[sale_id])
        assert distances[-1] <= 2 * exact[sale_id][-1]
    assert got["sale_id"].nunique() == len(exact) and perfect >= 0.99 * len(exact)


def test_losses_by_country_and_degree(spark, data_dir):
    clean = duckdb_result(data_dir, reference_sql("clean_readings"))
    expected = {}
    for country, rows in clean.groupby("Country"):
        order = sorted(rows.index, key=lambda i: (hashlib.md5(f"42:{rows['reading_id'][i]}".encode()).hexdigest(), rows["reading_id"][i]))
        cut = int(0.75 * len(order))
        train, test = rows.loc[order[:cut]], rows.loc[order[cut:]]
        for degree in range(1, 11):
            loss = None
            if train["DayOfYear"].nunique() > degree:
                model = np.polynomial.Polynomial.fit(train["DayOfYear"], train["Temp"], degree, domain=[1, 366])
                loss = ((test["Temp"] - model(test["DayOfYear"])) ** 2).mean()
            expected[country, degree] = (len(train), len(test), loss)
    got = {(r.Country, r.degree): (r.n_train, r.n_test, r.loss) for r in R.degree_sweep_by_country(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    assert any(loss is None for *_, loss in got.values())
    for key, (n_train, n_test, loss) in expected.items():
        assert got[key][:2] == (n_train, n_test)
        assert got[key][2] == (None if loss is None else pytest.approx(loss, rel=1e-6)), key
