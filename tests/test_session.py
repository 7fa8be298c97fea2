"""Intermediate tables: kept while they are needed, deleted when a job has stored its result."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pytest

from vireo.session import cut_lineage, freeing_intermediates


def folder(df):
    return os.path.dirname(urlparse(df.inputFiles()[0]).path)


def test_only_tables_of_the_block_are_deleted(spark, scratch):
    before = cut_lineage(spark.range(3))
    with freeing_intermediates():
        outer = cut_lineage(before)
        with freeing_intermediates():
            inner = folder(cut_lineage(outer))
            assert os.path.exists(inner)
        assert not os.path.exists(inner)
        freed = folder(outer)
        outer.write.parquet(f"{scratch}/result")
    assert not os.path.exists(freed)
    assert spark.read.parquet(f"{scratch}/result").count() == before.count() == 3
    assert os.path.exists(folder(cut_lineage(before)))


def test_failed_jobs_leave_nothing_behind(spark):
    made = []
    with pytest.raises(ValueError, match="no result"), freeing_intermediates():
        made.append(folder(cut_lineage(spark.range(3))))
        raise ValueError("no result")
    assert not os.path.exists(made[0])
