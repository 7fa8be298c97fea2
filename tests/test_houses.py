"""House histories: batches in any order, and odd tables."""

from __future__ import annotations

import datetime

import pytest

from tests.compare import assert_same_rows, duckdb_result
from vireo.plans import houses
from vireo.plans.reference import reference_sql

SCHEMA = "id long, day date, is_sale boolean, record_id long, bedrooms long, bathrooms double, sqft_living long, grade long, yr_renovated long"


def day(n):
    return datetime.date(2020, 1, 1) + datetime.timedelta(n)


def test_late_and_repeated_batches_change_nothing(spark, scratch):
    rows = [
        (1, day(0), False, 1, 3, None, 90, 7, 0),
        (1, day(5), True, 1, None, 2.0, None, 7, 0),
        (1, day(5), False, 9, 8, 8.0, 800, 8, 8),  # a sale on the same day counts instead
        (1, day(9), False, 2, 3, 2.0, 90, 7, 0),
        (1, day(12), True, 3, 4, 2.0, 90, 7, 2020),
        (2, day(3), True, 4, None, None, None, None, None),
    ]
    expected = {
        (1, day(0), day(4), 1, 3, None, 90, 7, 0),
        (1, day(5), day(11), 2, 3, 2.0, 90, 7, 0),
        (1, day(12), None, 1, 4, 2.0, 90, 7, 2020),
        (2, day(3), None, 1, None, None, None, None, None),
    }
    for i, batches in enumerate([[rows], [rows[3:], rows[:3], rows[3:]], [[r] for r in reversed(rows)]]):
        for batch in batches:
            history = houses.merge_house_records(spark, spark.createDataFrame(batch, SCHEMA), f"{scratch}/{i}")
        assert {tuple(r) for r in history.collect()} == expected


@pytest.mark.parametrize("name", ["house_history", "time_to_sale"])
def test_odd_tables(spark, odd_dir, name):
    assert_same_rows(getattr(houses, name)(spark, odd_dir).toPandas(), duckdb_result(odd_dir, reference_sql(name)))
