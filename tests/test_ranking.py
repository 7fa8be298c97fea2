"""Exact-size splits and samples: sizes, determinism and agreement with a global rank."""

from __future__ import annotations

import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F

from vireo.operators import ranking


def ids(spark, n, partitions=3):
    return spark.range(1, n + 1).withColumnRenamed("id", "row_id").repartition(partitions)


@pytest.mark.parametrize("p,train", [(75, 7), (0, 0), (100, 10)])
def test_split_sizes(spark, p, train):
    out = ranking.split_exact(ids(spark, 10), "row_id", p)
    sides = {r["side"]: r["count"] for r in out.groupBy("side").count().collect()}
    assert sides.get("train", 0) == train and sides.get("test", 0) == 10 - train


def test_float_floor_of_the_cut(spark):
    out = ranking.split_exact(ids(spark, 100), "row_id", 29)
    assert out.where("side = 'train'").count() == 28


def test_split_equals_global_md5_rank_and_survives_repartitioning(spark):
    n = 5000
    expected = {
        r[0]
        for r in duckdb.sql(
            f"""SELECT id FROM range(1, {n + 1}) t(id)
                QUALIFY row_number() OVER (ORDER BY md5('42:' || CAST(id AS VARCHAR)), id) <= floor(0.75 * {n})"""
        ).fetchall()
    }
    for parts, digits in ((1, 1), (9, 3)):
        flagged = ranking.take_by_hash(
            ids(spark, n, parts), F.md5(F.concat_ws(":", F.lit("42"), F.col("row_id").cast("string"))), "row_id", 75, digits=digits
        )
        got = {r["row_id"] for r in flagged.where("taken").collect()}
        assert got == expected
        split = ranking.split_exact(ids(spark, n, parts), "row_id")
        assert {r["row_id"] for r in split.where("side = 'train'").collect()} == expected


def test_cuts_are_exact_for_many_draws_and_any_search_range(spark):
    n = 700
    draws = [(f"7:{p}", p) for p in (0, 0.1, 1, 29, 50, 99.9, 100)]
    for deviations in (6.0, 0.01):
        for (seed, p), cut in zip(draws, ranking.find_cuts(ids(spark, n, 5), "row_id", draws, deviations)):
            order = sorted((hashlib.md5(f"{seed}:{i}".encode()).digest(), i) for i in range(1, n + 1))
            taken = [key for key in order if key <= (cut.digest, cut.row_id)]
            assert len(taken) == int(p / 100 * n)


def test_a_split_joins_nothing_and_shuffles_no_rows(spark):
    plan = ranking.split_exact(ids(spark, 100), "row_id")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Window" not in plan and plan.count("Exchange") <= 1


def test_repeated_ids_are_split_together_and_an_empty_table_stays_empty(spark):
    twice = ids(spark, 50).unionByName(ids(spark, 50))
    sides = ranking.split_exact(twice, "row_id", 50).groupBy("row_id").agg(F.count_distinct("side").alias("n"))
    assert sides.where("n > 1").count() == 0
    assert ranking.split_exact(ids(spark, 0), "row_id").count() == 0


def test_grouped_samples_are_exact_per_group(spark):
    df = ids(spark, 1000).withColumn("g", (F.col("row_id") % 3).cast("int"))
    grid = df.crossJoin(spark.createDataFrame([(10, 0), (10, 1), (55, 0)], "pct int, trial int"))
    drawn = ranking.sample_exact(grid, "row_id", F.col("pct"), F.col("trial"), by=["g", "pct", "trial"])
    counts = {(r["g"], r["pct"], r["trial"]): r["count"] for r in drawn.groupBy("g", "pct", "trial").count().collect()}
    sizes = {0: 333, 1: 334, 2: 333}
    for (g, pct, trial), c in counts.items():
        assert c == int(pct / 100 * sizes[g])
    # Different trials draw different rows.
    a = {r["row_id"] for r in drawn.where("pct = 10 and trial = 0").collect()}
    b = {r["row_id"] for r in drawn.where("pct = 10 and trial = 1").collect()}
    assert a != b


def test_global_position_is_gapless_with_a_hot_key(spark):
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.lit(5)).alias("k"), F.col("id").alias("row_id")
    )
    out = ranking.global_position(df, [F.col("k").asc_nulls_last(), F.col("row_id")]).collect()
    pos = sorted(r["position"] for r in out)
    assert pos == list(range(1, 3001))
    first_null = min(r["position"] for r in out if r["k"] is None)
    assert first_null == 2001


def test_leading_keys_equal_md5_for_every_length():
    texts = [b"", b":0", b":-17", b":7000000001", b":" + b"9" * 40]
    keys = ranking.LeadingKeys(texts)
    for seed in (b"", b"42", b"42:10:0", b"42:100:9", b"s" * 60):
        assert keys.of(seed).tolist() == [int.from_bytes(hashlib.md5(seed + text).digest()[:8], "big") for text in texts]
    assert ranking.LeadingKeys([]).of(b"42").tolist() == []


def test_many_draws_over_few_ids_are_dealt_out_to_tasks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "TASK_KEYS", 1000)
    ids = spark.range(500).coalesce(1)
    assert ranking.spread(ids, 500, 10).rdd.getNumPartitions() == 5
    assert ranking.spread(ids, 500, 1).rdd.getNumPartitions() == 1
    draws = [(str(n), 30.0) for n in range(10)]
    for (seed, _), cut in zip(draws, ranking.find_cuts(ids, "id", draws)):
        order = sorted((hashlib.md5(f"{seed}:{i}".encode()).digest(), i) for i in range(500))
        assert (cut.digest, cut.row_id) == order[149]
