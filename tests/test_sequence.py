"""Segmented predecessor and as-of lookups equal the single-window answers."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from vireo.operators.sequence import last_marked_before, previous_in_key


def rows():
    rng = random.Random(4)
    out = []
    for i in range(600):
        # One hot key holds most rows, spread over many months.
        key = 1 if i % 5 else rng.randint(2, 20)
        day = dt.date(2019, 1, 1) + dt.timedelta(days=rng.randint(0, 700))
        value = None if rng.random() < 0.6 else float(i)
        out.append((key, day, i, value))
    return out


def test_previous_in_key_equals_lag(spark):
    df = spark.createDataFrame(rows(), "k long, d date, r long, v double").repartition(6)
    got = previous_in_key(df, "k", ["d", "r"], F.trunc("d", "month"), ["r"]).select("r", F.col("_prev.r").alias("p"))
    w = Window.partitionBy("k").orderBy("d", "r")
    exp = df.select("r", F.lag("r").over(w).alias("p"))
    assert sorted(got.collect()) == sorted(exp.collect())


def test_last_marked_before_equals_running_last(spark):
    df = spark.createDataFrame(rows(), "k long, d date, r long, v double").repartition(6)
    got = last_marked_before(df, "k", ["d", "r"], F.trunc("d", "month"), "v").select("r", "_last")
    w = Window.partitionBy("k").orderBy("d", "r").rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select("r", F.last("v", ignorenulls=True).over(w).alias("_last"))
    assert sorted(got.collect()) == sorted(exp.collect())
