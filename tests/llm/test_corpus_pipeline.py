"""The stages in a row on a small table."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, in_a_language, run, without_benchmark
from tests.llm.rows import documents
from vireo.session import cut_lineage


def test_each_stage_keeps_the_columns(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = docs
    for _, stage in STAGES[:-1]:
        kept = cut_lineage(stage(spark, kept, data_dir), "stage")
        assert kept.columns == docs.columns
    assert 0.5 * docs.count() < kept.count() < docs.count()


def test_odd_rows_pass_through_every_stage(spark, odd_dir):
    assert run(spark, odd_dir).count() > 0


def test_stages_leave_the_clean_part_of_the_corpus(spark, scratch):
    rng = random.Random(21)
    leaked = "a made-up question that nobody should have seen before the test"
    clean = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(8)]
    texts = [f"{text}\nthe same footer below every page" for text in clean]
    texts += [f"{clean[0]} again", None, "12 + 3", f"{clean[1][::-1]} {leaked}"]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert {r.doc_id: r.decoded for r in run(spark, scratch).collect()} == dict(enumerate(clean))


def test_an_empty_corpus_stays_empty(spark, scratch, data_dir):
    documents(spark, ["some words"]).limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{data_dir}/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")
    assert run(spark, scratch).count() == 0


def test_unlabelled_documents_stay(spark, data_dir):
    docs = documents(spark, ["some words", None, "12 + 3", "", "漢字"])
    assert sorted(r.doc_id for r in in_a_language(spark, docs, data_dir).collect()) == [0, 4]


def test_only_the_leaking_rows_of_an_id_go(spark, data_dir):
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").where("length(text) >= 20")
    leak = f"before {items.first().text} after"
    docs = documents(spark, [leak, "clean", "also clean", leak, "clean too"], [None, None, 1, 1, 2])
    assert sorted(r.text for r in without_benchmark(spark, docs, data_dir).collect()) == ["also clean", "clean", "clean too"]
