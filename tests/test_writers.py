"""Jobs that store their results: outputs exist, reruns replace, merges are idempotent."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows
from vireo.plans import listings as L
from vireo.plans import readings as R
from vireo.plans import sales as S


def test_sales_validation_writes_clean_and_quarantine(spark, data_dir, scratch):
    counts = S.write_validated_sales(spark, data_dir, scratch)
    clean = spark.read.parquet(f"{scratch}/clean").count()
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert clean == counts[None]
    assert bad.count() == sum(v for k, v in counts.items() if k is not None)
    assert clean + bad.count() == S.sales(spark, data_dir).count()
    assert bad.where("reason is null").count() == 0


def test_readings_quarantine_writes_both_sides(spark, data_dir, scratch):
    counts = R.write_readings_quarantine(spark, data_dir, scratch)
    clean = spark.read.parquet(f"{scratch}/clean")
    assert clean.count() == R.clean_readings(spark, data_dir).count() == counts[None]
    assert "DayOfYear" in clean.columns


def test_group_stats_overwrite_on_rerun(spark, data_dir, scratch):
    R.write_group_stats(spark, data_dir, scratch)
    R.write_group_stats(spark, data_dir, scratch)
    stats = spark.read.parquet(f"{scratch}/stats")
    assert stats.count() == R.save_group_stats(spark, data_dir).count()
    assert spark.read.parquet(f"{scratch}/pivot_mean").count() == spark.read.parquet(f"{scratch}/pivot_std").count()
    assert any(name.startswith("Country=") for name in os.listdir(f"{scratch}/stats"))


def test_stored_polynomial_predicts_the_same(spark, data_dir, scratch):
    from vireo.operators.polynomial import poly_prediction

    R.write_poly_model(spark, data_dir, scratch)
    model = spark.read.parquet(scratch).first()
    clean = R.clean_readings(spark, data_dir)
    direct = R.poly_predict(spark, data_dir).orderBy("reading_id").collect()
    stored = clean.select("reading_id", poly_prediction(list(model["coefficients"]), "DayOfYear").alias("p"))
    stored = stored.orderBy("reading_id").collect()
    assert [r["prediction"] for r in direct] == [r["p"] for r in stored]


def test_house_state_merge_is_idempotent(spark, data_dir, scratch):
    table = os.path.join(scratch, "houses")
    first = L.merge_house_state(spark, data_dir, table).toPandas().sort_values("id").reset_index(drop=True)
    second = L.merge_house_state(spark, data_dir, table).toPandas().sort_values("id").reset_index(drop=True)
    assert first.equals(second)
    direct = L.house_latest_state(spark, data_dir).toPandas().sort_values("id").reset_index(drop=True)
    assert first[direct.columns].equals(direct)


def test_priced_listings_and_coefficients_are_stored(spark, data_dir, scratch):
    paths = L.write_priced_listings(spark, data_dir, scratch)
    assert spark.read.parquet(paths["coefficients"]).count() == 21
    assert spark.read.parquet(paths["listings"]).count() == S.listings(spark, data_dir).count()


def test_feature_report_writes_one_folder_per_feature(spark, data_dir, scratch):
    paths = S.write_feature_report(spark, data_dir, scratch)
    assert spark.read.parquet(paths["correlation"]).count() == len(S.MODEL_FEATURES)
    folders = [n for n in os.listdir(paths["points"]) if n.startswith("feature=")]
    assert len(folders) == len(S.MODEL_FEATURES)


def test_deduplicated_sales_keep_smallest_record(spark, data_dir, scratch):
    S.write_deduplicated_sales(spark, data_dir, scratch)
    kept = spark.read.parquet(scratch)
    groups = S.rekeyed_sales(spark, data_dir)
    removed = sum(r["n_copies"] - 1 for r in groups.collect())
    assert kept.count() == S.sales(spark, data_dir).count() - removed
    keep_ids = {r["keep_sale_id"] for r in groups.collect()}
    assert keep_ids <= {r["sale_id"] for r in kept.select("sale_id").collect()}


def test_loss_tables_are_stored_and_replaced(spark, data_dir, scratch):
    for write, query in ((R.write_degree_sweep, R.degree_sweep), (R.write_cross_group_loss, R.cross_group_loss)):
        path = f"{scratch}/{query.__name__}"
        write(spark, data_dir, path)
        write(spark, data_dir, path)
        assert sorted(spark.read.parquet(path).collect()) == sorted(query(spark, data_dir).collect())


def test_csv_keeps_microseconds(spark, scratch):
    from vireo.sources import CSV_TEXT_AS_IS, csv_scan

    rows = spark.sql("select timestamp_ntz'2020-01-02 08:00:00.123456' as at")
    rows.write.options(**CSV_TEXT_AS_IS).csv(f"{scratch}/csv")
    assert csv_scan(spark, f"{scratch}/csv", rows.schema).collect() == rows.collect()


@pytest.mark.parametrize(
    "write, query",
    [
        (S.write_house_sales, S.ingest_house_sales),
        (S.write_price_model, S.ols_fit),
        (R.write_readings, R.ingest_readings),
        (R.write_clean_readings, R.clean_readings),
        (L.write_prepared_listings, L.prepare_listings),
    ],
)
def test_stored_tables_equal_their_queries(spark, data_dir, scratch, write, query):
    write(spark, data_dir, f"{scratch}/table")
    expected = query(spark, data_dir)
    stored = spark.read.parquet(f"{scratch}/table").select(expected.columns)
    assert_same_rows(stored.toPandas(), expected.toPandas(), rel=1e-6)
