"""Hand-sized cases for the cleaning rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vireo.operators import cleaning, dedupe
from vireo.sources.schemas import SALES_SCHEMA


def readings(spark, rows):
    schema = "reading_id long, Country string, City string, Date date, Year int, Month int, Day int, Temp double, recorded_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def reading(i, temp=10.0, date=dt.date(2020, 5, 1), month=5, day=1):
    # A made-up reading for the test.
    return (i, "C", "X", date, 2020, month, day, temp, dt.datetime(2020, 5, 2, 8))


def test_outlier_boundary(spark):
    rows = [reading(i, t) for i, t in enumerate([49.9, 50.0, -50.0, float("nan"), float("inf"), -72.8, None])]
    kept = cleaning.filter_outliers(readings(spark, rows)).collect()
    assert [r["Temp"] for r in kept] == [49.9]


def test_calendar_rules(spark):
    rows = [reading(1, date=dt.date(2020, 12, 31), month=12, day=31), reading(2, month=2, day=31), reading(3, month=13), reading(4, day=0), reading(5, date=None)]
    df = readings(spark, rows)
    kept = {r["reading_id"]: r["DayOfYear"] for r in cleaning.filter_calendar(df).collect()}
    assert kept == {1: 366, 2: 122, 5: None}
    clean = {r["reading_id"] for r in cleaning.clean_readings(df).collect()}
    assert clean == {1, 2}


def test_missing_required_column_fails(spark):
    df = readings(spark, [reading(1)]).drop("Temp")
    try:
        cleaning.clean_readings(df)
    except ValueError as e:
        assert "Temp" in str(e)
    else:
        raise AssertionError("expected a failure")


def sale(i, **kw):
    # A made-up sale for the test; keyword arguments plant the fault under test.
    base = dict(
        sale_id=i, id=100 + i, date="20200101T000000", price=100.0, bedrooms=1, bathrooms=1.0, sqft_living=40,
        sqft_lot=100, floors=1.0, waterfront=0, view=0, condition=3, grade=7, sqft_above=40, sqft_basement=0,
        yr_built=1950, yr_renovated=0, zipcode=1, lat=46.0, long=-120.0, sqft_living15=40, sqft_lot15=100,
    )
    base.update(kw)
    return tuple(base[f.name] for f in SALES_SCHEMA.fields)


def sales(spark, rows):
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_room_area_boundary(spark):
    df = sales(spark, [sale(1, sqft_living=40), sale(2, sqft_living=39)])
    kept = [r["sale_id"] for r in cleaning.filter_room_area(df).collect()]
    assert kept == [1]


def test_renovation_rule_and_repair(spark):
    df = sales(spark, [sale(1, yr_renovated=0), sale(2, yr_renovated=1950), sale(3, yr_renovated=1990)])
    assert sorted(r["sale_id"] for r in cleaning.filter_rules(df).collect()) == [1, 2]
    repaired = {r["sale_id"]: r["yr_renovated"] for r in cleaning.repair_invalid(df).collect()}
    assert repaired == {1: 0, 2: 1950, 3: 0}


def test_repair_keeps_null(spark):
    df = sales(spark, [sale(1, bedrooms=-1), sale(2, bedrooms=None), sale(3, bedrooms=2)])
    assert [r["bedrooms"] for r in cleaning.repair_invalid(df).orderBy("sale_id").collect()] == [0, None, 2]


def test_repeat_sale_collapses_to_mean_price_and_first_features(spark):
    df = sales(spark, [sale(1, id=7, price=100.0, grade=7), sale(2, id=7, price=300.0, grade=9)])
    row = dedupe.collapse_by_key(df, "id", "sale_id", "price").first()
    assert row["price"] == 200.0 and row["grade"] == 7 and row["sale_id"] == 1 and row["n_sales"] == 2


def test_first_non_null_feature(spark):
    df = sales(spark, [sale(1, id=7, view=None), sale(2, id=7, view=3)])
    assert dedupe.collapse_by_key(df, "id", "sale_id", "price").first()["view"] == 3


def test_reasons_in_rule_order(spark):
    df = sales(
        spark,
        [
            sale(1),
            sale(2, price=float("nan")),
            sale(3, id=None),
            sale(4, sqft_lot15=0, yr_renovated=2000),
            sale(5, yr_renovated=2000, bedrooms=0),
            sale(6, bathrooms=0.0, floors=0.0),
            sale(7, floors=-1.0),
            sale(8, sqft_living=0),
            sale(9, sqft_living=39),
        ],
    )
    got = {r["sale_id"]: r["reason"] for r in df.select("sale_id", cleaning.sale_reason(df).alias("reason")).collect()}
    assert got == {
        1: None, 2: "missing_value", 3: "missing_id", 4: "bad_lot", 5: "bad_renovation",
        6: "bad_rooms", 7: "bad_floors", 8: "bad_living", 9: "small_rooms",
    }


def test_constant_feature_has_zero_correlation(spark):
    from vireo.operators.stats import correlation_with

    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert correlation_with(df, ["x"], "y").first()["correlation"] == 0.0


def test_one_row_group_has_null_sample_std(spark):
    from vireo.operators.stats import mean_std

    df = spark.createDataFrame([("a", 1, 3.0)], "Country string, Month int, Temp double")
    assert mean_std(df, ["Country", "Month"], "Temp").first()["TempStd"] is None


def test_group_filter_modes_partition_the_input(spark):
    df = readings(spark, [reading(1), (2, "C ", "X", dt.date(2020, 1, 1), 2020, 1, 1, 1.0, dt.datetime(2020, 1, 2))])
    keep = cleaning.filter_group(df, "Country", "C").count()
    drop = cleaning.filter_group(df, "Country", "C", "exclude").count()
    assert (keep, drop) == (1, 1)
    assert cleaning.filter_group(df, "Country", "C").where(F.col("reading_id") == 1).count() == 1
