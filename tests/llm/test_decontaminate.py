"""Edited benchmark passages against a full edit-distance table. All texts are made up."""

from __future__ import annotations

import random

from tests.llm.rows import ODD_TEXTS, documents, prose
from vireo.llm import decontaminate
from vireo.llm.decontaminate import benchmark_passages, closest, leaked_passages, plain


def distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row), row.index(min(row))


def changed(rng, text, edits):
    for _ in range(edits if len(text) > edits else 0):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "q", text[i] + "q"]) + text[i + 1 :]
    return text


def test_bit_parallel_distance():
    rng = random.Random(1)
    for _ in range(300):
        pattern = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 90)))
        text = changed(rng, pattern, 5) if rng.random() < 0.5 else "".join(rng.choice("abc") for _ in range(rng.randrange(60)))
        assert closest(pattern, text) == distance(pattern, text)


def items_table(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


def test_finds_every_passage_within_the_budget(spark, monkeypatch):
    rng = random.Random(2)
    items = [prose(rng, rng.randrange(8, 50), 10**6) for _ in range(8)]
    texts, expected = [], set()
    for doc in range(40):
        text = prose(rng, 20, 10**6)
        if doc % 4:
            item = rng.randrange(len(items))
            passage = changed(rng, plain(items[item]), rng.randrange(9))
            text = f"{text} {passage.upper().replace('É', 'é')}\n\n{text}"
        texts.append(text)
        for number, item in enumerate(map(plain, items)):
            if distance(item, plain(text))[0] <= len(item) // 20:
                expected.add((doc, number, distance(item, plain(text))[0]))
    docs, benchmark = documents(spark, texts + ODD_TEXTS), items_table(spark, [*items, None, "", "short item"])
    rows = benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in rows} == expected and expected
    for r in rows:
        assert distance(plain(items[r.item_id]), plain(texts[r.doc_id])[r.start : r.end])[0] == r.edits
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 2000)
    assert sorted(benchmark_passages(docs, benchmark).collect()) == sorted(rows)


def test_empty_tables(spark):
    docs, benchmark = documents(spark, ["a text"]), items_table(spark, ["a text of some length here"])
    assert benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_whole_table_has_every_exact_copy(spark, data_dir):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{data_dir}/{name}.parquet").collect()]
    found = {(r.doc_id, r.item_id) for r in leaked_passages(spark, data_dir).collect()}
    items = [(i, plain(item)) for i, item in read("benchmark")]
    texts = [(row[0], plain(row[1])) for row in read("documents")]
    exact = {(doc, i) for doc, text in texts for i, item in items if item in text}
    assert exact and exact <= found


def test_short_items_are_searched_when_asked(spark):
    docs = documents(spark, ["he said: so be it, then", "nothing"])
    items = spark.createDataFrame([(1, "So be it"), (2, "")], "item_id long, text string")
    assert benchmark_passages(docs, items).count() == 0
    found = benchmark_passages(docs, items, min_chars=5).collect()
    assert [(r.doc_id, r.item_id, r.edits) for r in found] == [(0, 1, 0)]
