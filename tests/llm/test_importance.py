"""Importance resampling against plain Python over whole tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import xxhash

from tests.llm.rows import ODD_TEXTS, documents, prose
from vireo.llm.importance import GramTable, documents_like_benchmark, resample, word_grams, xxhash64

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def grams(text):
    w = words(text)
    return [" ".join(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)]


def bucket(gram):
    return zlib.crc32(gram.encode()) % 10000


def expected(rows, target, percent=5, min_words=20):
    s = Counter(bucket(g) for _, text in rows for g in grams(text))
    t = Counter(bucket(g) for text in target for g in grams(text))
    all_s, all_t = s.total() + 10000, t.total() + 10000
    out = []
    for doc_id, text in rows:
        own = grams(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in map(bucket, own))
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(own), weight, score, None, len(words(text)) >= min_words])
    can = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, r in enumerate(can[: percent * len(can) // 100], 1):
        r[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=str)


def test_equals_plain_python(spark):
    rng = random.Random(4)
    texts = [prose(rng, rng.choice([3, 19, 20, 80, 300]), 90) for _ in range(120)] + ODD_TEXTS
    texts += ["don't-stop 12.5% É{a}ß A B", "z" * 70 + " " + "y" * 33, texts[0], texts[0]]
    ids = list(range(len(texts) - 2)) + [None, 3]
    target = [prose(rng, 200, 30), None, ""]
    got = resample(documents(spark, texts, ids).repartition(4), documents(spark, target), percent=20)
    assert sorted(map(tuple, got.collect()), key=str) == expected(list(zip(ids, texts)), target, 20)


def test_empty_tables(spark):
    none, some = documents(spark, []), documents(spark, ["a few words"] * 3)
    assert resample(none, some).count() == 0
    assert resample(some, none).where("rank is null").count() == 3


def test_hashes_equal_the_library():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 5000).astype(np.uint8)
    starts = rng.integers(0, 4000, 600)
    ends = starts + np.concatenate([np.arange(100), rng.integers(0, 900, 500)])
    want = [xxhash.xxh64_intdigest(data[s:e].tobytes()) for s, e in zip(starts, ends)]
    assert xxhash64(data, starts, ends).tolist() == want


def test_equal_hashes_do_not_merge_different_grams(monkeypatch):
    """With one hash for all n-grams, only their bytes tell them apart."""
    monkeypatch.setattr("vireo.llm.importance.xxhash64", lambda data, starts, ends: np.zeros(len(starts), dtype=np.uint64))
    text = b"a b a b abcdefgh1 abcdefgh2 abcdefgh1 abcdefgh"
    joined, starts, ends, _, n = word_grams(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]))
    table = GramTable(joined, starts, ends)
    found = {slot: joined[s:e].tobytes().decode() for slot, s, e in zip(table.slots.tolist(), starts, ends)}
    want = Counter(grams(text.decode()))
    assert n.tolist() == [8]
    assert {found[i]: int(table.counts[i]) for i in found} == want
    assert all(table.buckets[i] == bucket(gram) for i, gram in found.items())


def test_whole_table(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()]
    assert sorted(map(tuple, documents_like_benchmark(spark, data_dir).collect()), key=str) == expected(rows, target)
