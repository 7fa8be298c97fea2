"""Sketched near duplicates against a comparison of all pairs of true shingle sets."""

from __future__ import annotations

import random

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents, edited, prose
from tests.llm.test_ngram_join import LOWER
from vireo.llm import blocks
from vireo.llm.set_sketch import band_keys, may_be_similar, registers, similar_groups, sketched_documents, sketched_duplicates


def shingles(text):
    words = [w for w in (text or "").translate(LOWER).replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def expected(rows):
    """(doc_id, n_shingles, component_id) by comparing every pair."""
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and 100 * common >= 80 * (len(a) + len(sets[j]) - common) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (doc_id, _), x in zip(rows, label):
        least[x] = min(doc_id, least.get(x, doc_id))
    return sorted((d, len(s), least[x]) for (d, _), s, x in zip(rows, sets, label))


def near_copies(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(14):
        base = prose(rng, rng.choice([2, 6, 12, 60, 150, 900]))
        length = len(base.split())
        texts += [base, base.upper().replace("É", "é")]
        texts += [edited(rng, base, rng.randrange(1, max(2, length // 12))) for _ in range(rng.choice([1, 3, 12]))]
        texts.append(" ".join(base.split()[: int(length * rng.uniform(0.7, 0.95))]))
    rng.shuffle(texts)
    return texts


def test_components_equal_all_pairs(spark, monkeypatch):
    texts = near_copies(1) + ODD_TEXTS * 2
    got = sketched_duplicates(documents(spark, texts), log2_bits=20)
    assert sorted(tuple(r)[:3] for r in got.collect()) == expected(list(enumerate(texts)))
    # A filter that reports everything, and blocks cut into many shards, change nothing.
    monkeypatch.setattr(blocks, "BLOCK_ITEMS", 300)
    texts = near_copies(2)
    got = sketched_duplicates(documents(spark, texts), log2_bits=19)
    assert sorted(tuple(r)[:3] for r in got.collect()) == expected(list(enumerate(texts)))


def pair(rng, size, common):
    items = np.unique(rng.integers(0, 2**64, 3 * size, dtype=np.uint64))
    rng.shuffle(items)
    return np.sort(items[:size]), np.sort(items[size - common : 2 * size - common])


def test_pairs_at_the_threshold_meet_and_pass():
    rng = np.random.default_rng(3)
    for size in (9, 90, 900, 40_000):
        for _ in range(60 if size < 1000 else 4):
            a, b = pair(rng, size, -(-size * 8 // 9))
            sketches = registers([a, b])
            assert (band_keys(sketches[:1]) == band_keys(sketches[1:])).any()
            assert may_be_similar(sketches[0], len(a), sketches[1:], np.array([len(b)])).all()
            assert len(set(similar_groups(sketches, [a, b], np.arange(2)))) == 1


def test_dissimilar_pairs_are_ruled_out():
    rng = np.random.default_rng(4)
    for common in (0, 20, 50):
        a, b = pair(rng, 100, common)
        sketches = registers([a, b])
        assert not may_be_similar(sketches[0], len(a), sketches[1:], np.array([len(b)])).any()


def test_registers_merge():
    a, b = pair(np.random.default_rng(5), 50_000, 10_000)
    one, other, both = registers([a, b, np.union1d(a, b)])
    assert (np.maximum(one, other) == both).all()


def test_repeated_ids_and_empty_table(spark):
    assert sketched_duplicates(documents(spark, [])).count() == 0
    got = sketched_duplicates(documents(spark, ["a b c", "a b c", None, "a b c"], [4, 4, None, 2])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.stays) for r in got) == [
        (0, 0, True), (2, 2, True), (4, 2, False), (4, 2, False)]


def test_whole_table(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    want = [(*r, r[0] == r[2]) for r in expected([tuple(r) for r in rows])]
    assert sorted(map(tuple, sketched_documents(spark, data_dir).collect())) == want
