"""Trends, shifts and forecasts of city temperatures against plain computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_result
from vireo.operators.sequence import largest_shift
from vireo.plans import cities, stations
from vireo.plans.reference import reference_sql


@pytest.mark.parametrize("name", ["city_trend", "station_breaks"])
def test_odd_tables(spark, odd_dir, name):
    assert_same_rows(getattr(stations, name)(spark, odd_dir).toPandas(), duckdb_result(odd_dir, reference_sql(name)))


def test_shift_of_short_constant_and_tied_series(spark):
    series = {"short": [1, 5, 5], "flat": [2] * 9, "step": [1, 1, 1, 4, 4, 4, 4], "tie": [0, 0, 3, 0, 0, 3, 0, 0]}
    rows = [(g, i, float(v)) for g, values in series.items() for i, v in enumerate(values)]
    got = {r["g"]: tuple(r)[1:] for r in largest_shift(spark.createDataFrame(rows, "g string, i int, v double"), ["g"], "i", "v", 2).collect()}
    assert got["short"] == (3, None, None) and got["flat"] == (9, None, None)
    assert got["step"] == (7, 3, pytest.approx(3))
    assert got["tie"] == (8, 2, pytest.approx(1))


def forecast(days: pd.DataFrame) -> list[tuple]:
    """One city's forecast with NumPy; ``days`` has Date and Temp."""
    season = np.polynomial.Polynomial.fit(days["Date"].dt.dayofyear, days["Temp"], 5)
    left = dict(zip(days["Date"], days["Temp"] - season(days["Date"].dt.dayofyear.to_numpy())))
    last = max(left)

    def pairs(h):
        return np.array([(a, left[d + pd.Timedelta(days=h)]) for d, a in left.items() if d + pd.Timedelta(days=h) in left]).reshape(-1, 2)

    now, later = pairs(1).T
    fading = (now @ later) / (now @ now)
    for h in range(1, 8):
        now, later = pairs(h).T
        day = last + pd.Timedelta(days=h)
        yield day.date(), h, season(day.dayofyear) + fading**h * left[last], np.sqrt(np.mean((later - fading**h * now) ** 2))


def test_forecasts_equal_numpy(spark, data_dir):
    got = stations.temperature_forecast(spark, data_dir).toPandas()
    daily = cities.daily_temperatures(spark, data_dir).toPandas()
    daily["Date"] = pd.to_datetime(daily["Date"])
    assert len(got) == 7 * len(daily.groupby(["Country", "City"]))
    for city, days in daily.groupby(["Country", "City"]):
        own = got[(got["Country"] == city[0]) & (got["City"] == city[1])].sort_values("days_ahead")
        if len(days) < 365:
            assert own["forecast"].isna().all() and own["error"].isna().all()
            continue
        for row, (day, h, value, error) in zip(own.itertuples(), forecast(days), strict=True):
            assert (row.Date, row.days_ahead) == (day, h)
            assert (row.forecast, row.error) == (pytest.approx(value, abs=1e-6), pytest.approx(error, abs=1e-6))


def test_cities_with_few_days_have_no_forecast(spark, data_dir, monkeypatch):
    daily = cities.daily_temperatures(spark, data_dir).where(F.col("Date") < "1996-03-01").withColumn("City", F.concat("City", F.month("Date")))
    monkeypatch.setattr(stations, "daily_temperatures", lambda *_: daily)
    got = stations.temperature_forecast(spark, data_dir).toPandas()
    assert got["forecast"].isna().all() and got["error"].isna().all()
    assert (got.groupby(["Country", "City"]).size() == 7).all()
