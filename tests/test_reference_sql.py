"""Every query with reference SQL returns the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_result
from vireo.plans import cities, houses, listings, readings, sales, stations
from vireo.plans.reference import all_reference_sql
from vireo.streaming import jobs

QUERIES = {
    **{n: getattr(readings, n) for n in [
        "clean_readings", "filter_outliers", "filter_calendar", "day_of_year", "filter_group",
        "seasonal_series", "monthly_std", "group_mean_std", "pivot_stats", "distinct_groups",
        "ingest_readings", "readings_quarantine", "save_group_stats", "temperature_anomalies",
        "hottest_days", "city_climatology", "resent_readings", "late_readings", "city_coverage",
        "missing_day_runs", "train_test_split", "polynomial_features", "csv_scan_dates", "result_sink",
    ]},
    **{n: getattr(sales, n) for n in [
        "ingest_house_sales", "select_features", "drop_incomplete", "filter_rules", "filter_room_area",
        "repair_invalid", "duplicate_rows", "collapse_duplicates", "sort_by_key", "validate_house_sales",
        "rekeyed_sales", "split_forced_train", "sample_exact", "zipcode_price_stats", "resale_price_changes",
        "knn_self_join", "neighbor_mean", "csv_scan",
    ]},
    **{n: getattr(cities, n) for n in ["unify_country_names", "fill_missing_days", "heat_waves"]},
    **{n: getattr(stations, n) for n in ["city_trend", "station_breaks"]},
    **{n: getattr(houses, n) for n in ["house_history", "time_to_sale"]},
    **{n: getattr(listings, n) for n in ["listings_previously_sold", "house_latest_state", "listing_comparables"]},
    **{n: getattr(jobs, n) for n in [
        "merge_readings", "stream_dedupe_readings", "arrivals_by_day", "stream_clean_readings",
        "stream_group_stats", "incremental_group_stats",
    ]},
}


def test_every_sql_has_a_query():
    assert set(all_reference_sql()) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_dir, name):
    got = QUERIES[name](spark, data_dir).toPandas()
    expected = duckdb_result(data_dir, all_reference_sql()[name])
    assert_same_rows(got, expected)
