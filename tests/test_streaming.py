"""Streaming jobs survive restarts, and merges are idempotent."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from vireo.operators import cleaning
from vireo.plans import readings as R
from vireo.sources import read_readings, table_path
from vireo.streaming import jobs, tables


@pytest.fixture()
def raw(spark, data_dir):
    return read_readings(spark, table_path(data_dir, "city_readings"))


def land_files(raw, folder, parts, which):
    """Write the readings as ``parts`` files in reading_id order; land the chosen ones."""
    bounds = raw.approxQuantile("reading_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in which:
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col("reading_id") > lo
        if hi is not None:
            cond &= F.col("reading_id") <= hi
        raw.where(cond).coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))


def test_clean_stream_resumes_without_loss_or_repeats(spark, raw, scratch):
    src = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    ck = os.path.join(scratch, "ck")
    land_files(raw, src, 4, [0, 1])
    jobs.run_clean_readings(spark, src + "/*", out, ck, files_per_batch=1)
    first = spark.read.parquet(f"{out}/clean").count()
    land_files(raw, src, 4, [2, 3])
    jobs.run_clean_readings(spark, src + "/*", out, ck, files_per_batch=1)
    jobs.run_clean_readings(spark, src + "/*", out, ck, files_per_batch=1)
    got = spark.read.parquet(f"{out}/clean").drop("batch")
    expected = cleaning.clean_readings(raw)
    assert 0 < first < got.count()
    assert_same_rows(got.select(*expected.columns).toPandas(), expected.toPandas())
    rejected = spark.read.parquet(f"{out}/quarantine").count()
    assert rejected + got.count() == raw.count()


def test_group_stats_stream_equals_batch(spark, raw, scratch):
    src = os.path.join(scratch, "landing")
    land_files(raw, src, 3, [0])
    out, ck = os.path.join(scratch, "stats"), os.path.join(scratch, "ck")
    jobs.run_group_stats(spark, src + "/*", out, ck, files_per_batch=1)
    land_files(raw, src, 3, [1, 2])
    jobs.run_group_stats(spark, src + "/*", out, ck, files_per_batch=1)
    from vireo.sources import read_latest

    got = read_latest(spark, out).select("Country", "Month", "n", "TempMean", "TempStd")
    expected = R.group_stats_with_counts(cleaning.clean_readings(raw))
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_dedupe_stream_keeps_first_arrival_across_batches(spark, raw, scratch):
    src = os.path.join(scratch, "landing")
    land_files(raw, src, 5, range(5))
    out, ck = os.path.join(scratch, "kept"), os.path.join(scratch, "ck")
    jobs.run_dedupe_readings(spark, src + "/*", out, ck, files_per_batch=2)
    got = spark.read.parquet(out).drop("batch").select(*jobs.DEDUPE_COLUMNS)
    dated = raw.where(F.col("Date").isNotNull())
    firsts = dated.groupBy("Country", "City", "Date").agg(F.min("reading_id").alias("reading_id"))
    expected = (
        raw.join(firsts.select("reading_id"), "reading_id")
        .unionByName(raw.where(F.col("Date").isNull()))
        .select(*jobs.DEDUPE_COLUMNS)
    )
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_watermark_stream_matches_its_batch_rule(spark, raw, scratch):
    src = os.path.join(scratch, "landing")
    land_files(raw, src, 4, range(4))
    out, ck = os.path.join(scratch, "closed"), os.path.join(scratch, "ck")
    jobs.run_watermark_stats(spark, src + "/*", out, ck, files_per_batch=1, allowance_days=7)
    got = spark.read.parquet(out).select(*jobs.WATERMARK_COLUMNS)
    expected = jobs.watermark_stats_batch(raw, allowance_days=7)
    assert got.count() > 0
    assert_same_rows(got.toPandas(), expected.toPandas(), rel=1e-9)


def test_merge_is_idempotent_and_independent_of_batching(spark, raw, scratch):
    one, two = os.path.join(scratch, "one"), os.path.join(scratch, "two")
    for batch in jobs.reading_batches(raw, 1):
        jobs.merge_readings_batch(spark, one, batch)
    parts = jobs.reading_batches(raw, 3)
    for batch in parts + parts[1:2]:
        jobs.merge_readings_batch(spark, two, batch)
    a, b = jobs.merged_readings(spark, one).toPandas(), jobs.merged_readings(spark, two).toPandas()
    assert_same_rows(a, b)


def test_merge_leaves_other_months_alone(spark, raw, scratch):
    table = os.path.join(scratch, "table")
    rows = raw.where("Date is not null")
    jobs.merge_readings_batch(spark, table, rows)
    before = jobs.merged_readings(spark, table)
    day = rows.agg(F.max("Date")).first()[0]
    late = rows.where(F.col("Date") == day).withColumns({"Temp": F.lit(1.5), "recorded_at": F.lit("2030-01-01").cast("timestamp_ntz")})
    jobs.merge_readings_batch(spark, table, late)
    jobs.merge_readings_batch(spark, table, late.limit(0))
    after = jobs.merged_readings(spark, table)
    changed = after.exceptAll(before)
    assert {(r["Date"], r["Temp"]) for r in changed.collect()} == {(day, 1.5)}
    assert after.count() == before.count()
    files = set(after.inputFiles()) - set(before.inputFiles())
    assert 0 < len(files) < len(set(after.inputFiles()))
    empty = jobs.merged_readings(spark, os.path.join(scratch, "none"))
    assert (empty.columns, empty.count()) == (jobs.MERGE_COLUMNS, 0)


def test_incremental_stats_equal_full_recompute_and_ignore_repeats(spark, raw, scratch):
    path = os.path.join(scratch, "stats")
    parts = jobs.reading_batches(raw, 2)
    assert jobs.fold_batch_into_stats(spark, path, "b0", parts[0])
    assert jobs.fold_batch_into_stats(spark, path, "b1", parts[1])
    assert not jobs.fold_batch_into_stats(spark, path, "b1", parts[1])
    got = jobs.stored_stats(spark, path).select("Country", "Month", "n", "TempMean", "TempStd")
    expected = R.group_stats_with_counts(cleaning.clean_readings(raw))
    assert_same_rows(got.toPandas(), expected.toPandas(), rel=1e-9, abs_tol=1e-9)


def test_moments_merge_matches_direct(spark):
    a = spark.createDataFrame([("x", 1.0), ("x", 2.0), ("y", 5.0)], "g string, v double")
    b = spark.createDataFrame([("x", 4.0), ("z", 7.0), ("z", 9.0)], "g string, v double")
    merged = tables.combine_moments(tables.moments(a, ["g"], "v"), tables.moments(b, ["g"], "v"), ["g"])
    got = {r["g"]: (r["n"], r["mean"], r["m2"]) for r in merged.collect()}
    assert got["x"][0] == 3 and got["x"][1] == pytest.approx(7 / 3) and got["x"][2] == pytest.approx(4.666666666666667)
    assert got["y"] == (1, 5.0, 0.0) and got["z"][0] == 2 and got["z"][2] == pytest.approx(2.0)


@pytest.mark.parametrize(
    "job", ["arrivals_by_day", "stream_group_stats", "stream_watermark_stats", "stream_clean_readings", "stream_dedupe_readings"]
)
def test_a_table_of_several_files_streams_like_one_file(spark, raw, data_dir, scratch, job):
    raw.repartition(3).write.parquet(table_path(scratch, "city_readings"))
    got, expected = (getattr(jobs, job)(spark, folder) for folder in (scratch, data_dir))
    assert expected.count()
    assert_same_rows(got.toPandas(), expected.toPandas())
