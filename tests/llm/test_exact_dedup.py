"""Exact duplicates against a plain grouping in Python."""

from __future__ import annotations

import hashlib
import random
import string

import pytest

from tests.llm.rows import ODD_TEXTS, documents, prose
from vireo.llm.exact_dedup import duplicate_documents, exact_duplicates

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, max(ids), len(ids), i == max(ids), digest) for i in ids]
    return sorted(out)


@pytest.mark.parametrize("log2_bits", [16, 20])
def test_groups_equal_a_plain_grouping(spark, log2_bits):
    rng = random.Random(1)
    texts = [prose(rng, 5, 6) for _ in range(200)] + ["Élan VITAL", "Élan vital", "élan vital"] + ODD_TEXTS * 2
    texts += ["hot"] * 300
    got = exact_duplicates(documents(spark, texts), log2_bits)
    assert sorted(map(tuple, got.collect())) == expected(enumerate(texts))


def test_repeated_and_null_ids_keep_one_row(spark):
    rows = exact_duplicates(documents(spark, ["a", "A", "a", "b"], [7, 7, None, None])).collect()
    assert len(rows) == 4
    assert [r.doc_id for r in rows if r.kept and r.group_size == 3] == [7]
    assert {r.keep_id for r in rows if r.group_size == 3} == {7}


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_clashing_column_names(spark):
    docs = documents(spark, ["a", "a"]).selectExpr("*", "1 as hash", "2 as row", "3 as group_size", "4 as stays")
    assert {r.group_size for r in exact_duplicates(docs).collect()} == {2}


def test_whole_table(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, duplicate_documents(spark, data_dir).collect())) == expected(map(tuple, rows))
