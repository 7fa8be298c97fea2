"""Jobs whose keys are nearly all different: rows are dealt out by key before they are summed up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from tests.compare import sums_before_shuffle
from vireo.plans import readings
from vireo.sources import read_slices
from vireo.streaming import tables

DAY = dt.date(2020, 1, 31)


def test_resent_readings_are_dealt_out_by_day_first(spark, data_dir):
    assert not sums_before_shuffle(readings.resent_readings(spark, data_dir))


def test_merged_rows_are_dealt_out_by_slice_first(spark, scratch, monkeypatch):
    stored = []
    monkeypatch.setattr(tables, "write_slices", lambda df, path, slices: stored.append(df))
    batch = spark.createDataFrame([(1, DAY, 1)], "id long, day date, seen int")
    tables.upsert_latest(spark, scratch, batch, ["id", "day"], ["seen"], tables.month_number("day"))
    assert not sums_before_shuffle(stored[0])


def test_large_slice_is_merged_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 3)
    for seen in (2, 1, 3):
        days = [DAY, DAY + dt.timedelta(days=seen)]
        batch = spark.createDataFrame([(i, day, seen) for i in range(10) for day in days], "id long, day date, seen int")
        tables.upsert_latest(spark, scratch, batch, ["id", "day"], ["seen"], tables.month_number("day"))
    found = read_slices(spark, scratch, batch.schema).collect()
    expected = [Row(id=i, day=DAY + dt.timedelta(days=n), seen=n or 3) for i in range(10) for n in range(4)]
    assert sorted(found) == sorted(expected)
