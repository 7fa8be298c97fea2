"""Country names and city series on made-up readings and on odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_result
from vireo.plans import cities
from vireo.plans.reference import all_reference_sql
from vireo.sources import read_readings


def test_names_ignore_case_and_outer_space_only(spark):
    typed = ["Éire"] * 2 + ["ÉIRE ", "\tÉIRE\n", "Eire", "Two Words", "TwoWords", "b", "B"]
    got = {r["Country"]: r["standard_name"] for r in cities.standard_names(spark.createDataFrame([(c,) for c in typed], "Country string")).collect()}
    # "ÉIRE" and "Éire" have two rows each, so the first in code point order wins.
    assert got == {"Éire": "Éire", "ÉIRE ": "Éire", "\tÉIRE\n": "Éire", "Eire": "Eire", "Two Words": "Two Words", "TwoWords": "TwoWords",
                   "b": "B", "B": "B"} | {t: "ÉIRE" for t in ("Éire", "ÉIRE ", "\tÉIRE\n")}


def test_stored_readings_keep_their_names(spark, data_dir, scratch):
    path = cities.write_unified_readings(spark, data_dir, f"{scratch}/readings")
    stored = read_readings(spark, path)
    assert stored.count() == read_readings(spark, f"{data_dir}/city_readings.parquet").count()
    assert cities.standard_names(stored).where("Country <> standard_name").count() == 0


@pytest.mark.parametrize("name", ["unify_country_names", "fill_missing_days", "heat_waves"])
def test_odd_tables(spark, odd_dir, name):
    got = getattr(cities, name)(spark, odd_dir).toPandas()
    assert_same_rows(got, duckdb_result(odd_dir, all_reference_sql()[name]))
