"""Near duplicates against a comparison of all pairs of true shingle sets."""

from __future__ import annotations

import random
import re
import string

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents, edited, prose
from vireo.llm import blocks, ngram_join
from vireo.llm.ngram_join import (
    FURTHER,
    InvertedLists,
    least_overlap,
    least_shared,
    linked_groups,
    near_duplicates,
    one_of_each,
    similar_documents,
)
from vireo.session import cut_lineage

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """(doc_id, n_shingles, component_id) by comparing every pair."""
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and 100 * common >= 75 * (len(a) + len(sets[j]) - common) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (doc_id, _), x in zip(rows, label):
        least[x] = min(doc_id, least.get(x, doc_id))
    return sorted((d, len(s), least[x]) for (d, _), s, x in zip(rows, sets, label))


def near_copies(seed=3):
    rng = random.Random(seed)
    texts = []
    for group in range(12):
        base = prose(rng, rng.choice([6, 12, 60, 150, 400]))
        texts += [base] + [edited(rng, base, rng.randrange(1, 8)) for _ in range(rng.choice([1, 3, 12]))]
        texts.append(base.upper().replace("É", "é"))
        texts.append(" ".join(base.split()[: int(len(base.split()) * rng.uniform(0.6, 0.9))]))
    rng.shuffle(texts)
    return texts


def test_components_equal_all_pairs(spark):
    texts = near_copies() + ODD_TEXTS * 2
    got = near_duplicates(documents(spark, texts), log2_bits=18)
    assert sorted(tuple(r)[:3] for r in got.collect()) == expected(list(enumerate(texts)))


def test_a_full_filter_and_small_shards_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ITEMS", 500)
    texts = near_copies(4)
    got = near_duplicates(documents(spark, texts), log2_bits=16)
    assert sorted(tuple(r)[:3] for r in got.collect()) == expected(list(enumerate(texts)))


def test_search_finds_every_partner():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 300).astype(np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, int(n), replace=False), rng.integers(0, 2**63, int(m)).astype(np.uint64)]))
            for n, m in zip(rng.integers(150, 300, 60), rng.integers(0, 60, 60))]
    index = InvertedLists(sets)
    found = 0
    for i, s in enumerate(sets):
        common = np.array([len(np.intersect1d(s, o)) for o in sets])
        union = np.array([len(s) + len(o) for o in sets]) - common
        partners = [j for j in np.flatnonzero(100 * common >= 75 * union).tolist() if j != i]
        assert index.search(i) == partners
        found += len(partners)
    assert found


def test_sets_just_short_of_the_threshold_stay_apart():
    """Large sets one shingle short of a link, where shorter hashes would collide."""
    rng = np.random.default_rng(6)
    for _ in range(20):
        a, b = (np.unique(rng.integers(0, 2**64, 20_100, dtype=np.uint64))[:20_000] for _ in range(2))
        # 17,142 of 20,000 in common are 74.99 % of the union, one more is enough.
        for common, groups in ((17_142, 2), (17_143, 1)):
            near = np.sort(np.concatenate([rng.permutation(a)[:common], b[common:]]))
            assert len(set(linked_groups([a, near]))) == groups


def test_chains_connect():
    sets = [np.arange(i * 10, i * 10 + 100, dtype=np.uint64) for i in range(20)]
    assert len(set(linked_groups(sets))) == 1


def test_one_of_each_group_stays(spark):
    rng = random.Random(8)
    base = prose(rng, 200)
    docs = documents(spark, [base, edited(rng, base, 2), base, base, None, "", "x"], [5, 3, 3, 3, None, 1, 2])
    rest = one_of_each(docs.selectExpr("*", "5 as text_key")).collect()
    assert {r.text_key for r in rest} == {5}
    kept = [(r.doc_id, r.text) for r in rest]
    assert len(kept) == 4 and {i for i, _ in kept} == {3, None, 1, 2}


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_whole_table(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, similar_documents(spark, data_dir).collect())) == expected([tuple(r) for r in rows])


def test_whole_sets_are_stored_only_for_documents_that_meet(spark, monkeypatch):
    stored = []

    def keeping(df, name):
        stored.append(cut_lineage(df, name))
        return stored[-1]

    monkeypatch.setattr(blocks, "cut_lineage", keeping)
    monkeypatch.setattr(ngram_join, "cut_lineage", keeping)
    rng = random.Random(9)
    letters = string.ascii_lowercase
    texts = [" ".join("".join(rng.choices(letters, k=8)) for _ in range(600)) for _ in range(300)]
    texts.append(texts[0] + " more")
    # The filter has fewer bits than there are shingles, so all of them seem to repeat.
    assert near_duplicates(documents(spark, texts), log2_bits=16).where("component_id <> doc_id").count() == 1
    assert sum(table.where("body is not null").count() for table in stored if "body" in table.columns) < 30


def test_partners_share_as_many_looked_up_shingles_as_required():
    rng = np.random.default_rng(11)
    for size in [1, 2, 4, 5, 20, 64, 300, 1000]:
        for other in range(-(-size * 75 // 100), size + 1, max(1, size // 40)):
            common = -(-75 * (size + other) // 175)
            if common > other:
                continue
            pool = rng.permutation(size + other - common)
            # The order of lookups is that of the numbers; both sets hold the first ``common`` of the pool.
            a, b = np.sort(pool[:size]), np.sort(np.concatenate([pool[:common], pool[size:]]))
            looked_up = [s[: len(s) - least_overlap(len(s)) + 1 + len(s) // FURTHER] for s in (a, b)]
            assert len(np.intersect1d(*looked_up)) >= max(least_shared(len(a)), least_shared(len(b)))


def test_documents_that_share_a_passage_do_not_meet(spark):
    sets = spark.createDataFrame(
        [(b"a", 9, 2, [1, 2, 3]), (b"b", 9, 2, [1, 2, 4]), (b"c", 9, 2, [3, 5, 6])],
        "set_key binary, n_items long, least long, shared array<long>",
    )
    assert {bytes(r.set_key) for r in blocks.block_members(sets).collect()} == {b"a", b"b"}
    assert {bytes(r.set_key) for r in blocks.block_members(sets.drop("least")).collect()} == {b"a", b"b", b"c"}
