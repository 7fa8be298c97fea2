"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["house_sales", "house_listings", "city_readings"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.hour == v.minute == v.second == 0 and v.microsecond == 0:
        # Engines hand dates to pandas as dates or as midnight timestamps.
        return v.date()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns (by name), same row count, and equal rows up to float tolerance."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    a = sorted((tuple(_norm(v) for v in r) for r in got[cols].itertuples(index=False)), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected[cols].itertuples(index=False)), key=_key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if x is None or y is None:
                assert x is None and y is None, (c, ra, rb)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            else:
                assert x == y or str(x) == str(y), (c, ra, rb)


def sums_before_shuffle(df) -> bool:
    """Whether a task sums up rows by key before a shuffle, which holds every key it meets in memory."""
    steps = df._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffles = [i for i, step in enumerate(steps) if "Exchange" in step]
    assert shuffles
    return any("Aggregate" in step for step in steps[shuffles[0] :])
