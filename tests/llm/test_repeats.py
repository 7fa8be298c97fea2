"""Repeated strings and passages against tables of every window."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, documents, prose
from vireo.llm import repeats, segments
from vireo.llm.byte_dedup import repeated_strings, shares_prefix, without_repeated_bytes
from vireo.llm.phrase_dedup import repeated_passages, without_repeated_passages
from vireo.llm.repeats import maybe_repeated, repeat_filter
from vireo.llm.suffixes import sorted_byte_rotations


def strings_expected(rows, n=100):
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed = np.zeros(len(data) + 1, dtype=bool)
        for i in range(len(data) - n + 1):
            window = data[i : i + n]
            if window in seen:
                removed[i : i + n] = True
            seen.add(window)
        starts = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
        kept = bytes(b for b, r in zip(data, removed) if not r)
        out.append((doc_id, len(data), int(removed.sum()), starts, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def passages_expected(rows, n=35):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    count = {}
    for w in words.values():
        for i in range(len(w) - n + 1):
            count[tuple(w[i : i + n])] = count.get(tuple(w[i : i + n]), 0) + 1
    out = []
    for doc_id, w in words.items():
        removed = set()
        for i in range(len(w) - n + 1):
            if count[tuple(w[i : i + n])] > 1:
                removed.update(range(i, i + n))
        kept = " ".join(x for i, x in enumerate(w) if i not in removed)
        out.append((doc_id, len(w), len(removed), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def shared_passages(seed):
    rng = random.Random(seed)
    passages = [prose(rng, rng.randrange(20, 90)) for _ in range(15)]
    texts = []
    for _ in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.4 else prose(rng, rng.randrange(1, 60)) for _ in range(6)]
        cut = [p[rng.randrange(len(p) // 3) :] if rng.random() < 0.5 else p for p in parts]
        texts.append(" ".join(cut))
    texts += texts[:10] + ["ab" * 400, "ab" * 300, "the same words again " * 60]
    return texts + ODD_TEXTS * 2


@pytest.mark.parametrize("anchor_bytes", [1 << 24, 3000])
def test_strings_and_passages(spark, monkeypatch, anchor_bytes):
    monkeypatch.setattr(segments, "ANCHOR_BYTES", anchor_bytes)
    texts = shared_passages(anchor_bytes)
    docs = documents(spark, texts)
    got = without_repeated_bytes(docs, 18).selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256)")
    assert sorted(map(tuple, got.collect())) == strings_expected(enumerate(texts))
    got = without_repeated_passages(docs, 18).selectExpr("doc_id", "n_words", "n_removed", "sha2(kept, 256)")
    assert sorted(map(tuple, got.collect())) == passages_expected(list(enumerate(texts)))


def test_rewrapped_passages_repeat_around_a_frequent_phrase(spark, monkeypatch):
    monkeypatch.setattr(segments, "ANCHOR_BYTES", 3000)
    rng = random.Random(6)
    phrase = " ".join(f"common{i}" for i in range(25))
    texts = [f"{prose(rng, 5)} {phrase} {prose(rng, 5)}" for _ in range(60)]
    texts += [re.sub(r"\s", lambda _: rng.choice([" ", "  ", "\n", "\r\n"]), t) for t in texts[:30]]
    # Small batches, so that the segments of one anchor arrive in several.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        got = without_repeated_passages(documents(spark, texts), 18)
        got = got.selectExpr("doc_id", "n_words", "n_removed", "sha2(kept, 256)").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got)) == passages_expected(list(enumerate(texts)))


def test_common_prefixes_equal_a_comparison():
    rng = np.random.default_rng(2)
    text = np.concatenate([rng.integers(97, 100, 400), np.tile(rng.integers(97, 100, 50), 4)]).astype(np.uint8)
    order = sorted_byte_rotations(text, 20)
    twice = np.concatenate((text, text)).tobytes()
    rotation = [twice[i : i + 20] for i in order]
    assert rotation == sorted(rotation)
    expected = [False] + [a == b for a, b in zip(rotation, rotation[1:])]
    assert shares_prefix(text, order, 20).tolist() == expected


def test_rows_that_repeat_are_one_document(spark):
    text = prose(random.Random(4), 80)
    docs = documents(spark, [text, text, text + " end"], [1, 1, None])
    assert [r.n_removed for r in without_repeated_bytes(docs).orderBy("doc_id").collect()][0] == 0
    once = documents(spark, [text, text], [1, 1])
    assert {r.n_removed for r in without_repeated_bytes(once).collect()} == {0}
    assert {r.n_removed for r in without_repeated_passages(once).collect()} == {0}


def test_empty_table(spark):
    assert without_repeated_bytes(documents(spark, [])).count() == 0
    assert without_repeated_passages(documents(spark, [])).count() == 0


def test_whole_table(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, repeated_strings(spark, data_dir).collect())) == strings_expected(rows)
    assert sorted(map(tuple, repeated_passages(spark, data_dir).collect())) == passages_expected(rows)


def test_filters_report_what_occurs_often_enough(spark):
    rng = np.random.default_rng(5)
    hashes = rng.integers(-(2**63), 2**63 - 1, 300)
    counts = np.arange(300) % 7 + 1
    rows = spark.createDataFrame([(int(h),) for h in np.repeat(hashes, counts)], "hash long").repartition(3)

    def column(batch):
        yield batch.column(0).to_numpy().view(np.uint64)

    filters = repeat_filter(rows, column, 20, (2, 5)).value
    for number, least in enumerate((2, 5)):
        reported = maybe_repeated(filters, hashes.view(np.uint64), number)
        assert reported[counts >= least].all()
        assert reported[counts < least].mean() < 0.05


@pytest.mark.parametrize("log2_bits", [20, 32, 33, 40])
def test_hashes_are_stored_where_they_are_looked_up(log2_bits):
    """Also in filters of more than 32 bits, which are too large to build here."""
    hashes = np.random.default_rng(3).integers(0, 2**64, 500, dtype=np.uint64)
    packed = repeats._packed([hashes], log2_bits)
    stored = {(b << 16) + int(o) for b, part in zip(*(c.to_pylist() for c in packed.columns)) for o in np.frombuffer(part, dtype=np.uint16)}
    assert stored == {int(h) >> (64 - log2_bits) for h in hashes}
