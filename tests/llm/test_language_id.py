"""The network's gradients, its predictions on held-out documents, and odd texts."""

from __future__ import annotations

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents
from vireo.llm.language_id import ByteTagger, document_languages, identify_languages, learn_languages


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    tagger = ByteTagger.new(["a", "b", "c"], rng, 4)
    weights = {n: getattr(tagger, n).astype(np.float64) for n in ("inputs", "states", "out", "bias")}
    for name, weight in weights.items():
        setattr(tagger, name, weight)
    data, labels = rng.integers(0, 5, (6, 7)).astype(np.uint8), rng.integers(0, 3, 6)
    for weight, gradient in zip(weights.values(), tagger.gradients(data, labels)[1]):
        for _ in range(5):
            at = tuple(rng.integers(0, n) for n in np.array(weight.shape))
            old, sides = weight[at], []
            for change in (1e-3, -1e-3):
                weight[at] = old + change
                sides.append(tagger.gradients(data, labels)[0])
            weight[at] = old
            assert abs((sides[0] - sides[1]) / 2e-3 - gradient[at]) < 1e-4


def test_probabilities_do_not_depend_on_neighbours():
    tagger = ByteTagger.new(["a", "b"], np.random.default_rng(2))
    texts = [b"x" * 500, b"", b"hello", bytes(range(256))]
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    together = tagger.probabilities(np.frombuffer(b"".join(texts), np.uint8), offsets)
    for text, row in zip(texts, together):
        alone = tagger.probabilities(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0]
        assert np.allclose(alone, row, atol=1e-6) and abs(row.sum() - bool(text)) < 1e-5


def test_held_out_documents(spark, data_dir):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    rows = document_languages(spark, data_dir).collect()
    assert len(rows) == len(langs) and all(0 <= r.score <= 1 for r in rows)
    judged = [r.lang_pred == langs[r.doc_id] for r in rows if r.held_out and langs[r.doc_id]]
    assert len(judged) > 20 and np.mean(judged) > 0.95


def test_odd_texts_and_missing_labels(spark):
    nothing = identify_languages(documents(spark, ["some text"]), learn_languages(documents(spark, ["some text"])))
    assert [(r.lang_pred, r.score) for r in nothing.collect()] == [("und", 0.0)]
    texts = ["the cat sat on the mat " * 5, "el gato y el perro están aquí " * 5] * 10
    docs = documents(spark, texts, langs=["en", "es"] * 10)
    odd = documents(spark, [*ODD_TEXTS, "123 456 !?", "漢"]).withColumnRenamed("source", "place")
    rows = {r.doc_id: r for r in identify_languages(odd, learn_languages(docs)).collect()}
    assert {i for i, r in rows.items() if r.lang_pred == "und"} == {0, 1, 2, 9, 10}
    assert identify_languages(odd.limit(0), learn_languages(docs)).count() == 0


def test_columns_of_any_name_pass_through(spark):
    docs = documents(spark, ["some words", None]).selectExpr("*", "7 as has_letter")
    got = identify_languages(docs, learn_languages(docs)).collect()
    assert [(r.has_letter, r.lang_pred) for r in got] == [(7, "und")] * 2
