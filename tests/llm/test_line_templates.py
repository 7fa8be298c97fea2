"""Recurring lines go and everything else stays. All lines are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tests.llm.rows import ODD_TEXTS, documents, prose
from vireo.llm.line_templates import documents_without_boilerplate, without_recurring_lines


def body(rng):
    return " ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(30))


def texts_by_id(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_templates_with_variable_fields(spark):
    rng = random.Random(1)
    bodies = [body(rng) for _ in range(12)]
    names = ["Ada", "Bo", "Cy", "Di", "Ed", "Flo"]
    long = "Posted in the forum by {} on the evening of the first day of the week that was chosen"
    texts = [f"Page {i} of {i * 7} here\n{b}\n" + (long.format(names[i]) if i < 6 else "") for i, b in enumerate(bodies)]
    got = texts_by_id(without_recurring_lines(documents(spark, texts)))
    assert got == {i: f"{b}\n" if i >= 6 else b for i, b in enumerate(bodies)}


def test_short_lines_with_a_changing_name_go(spark):
    rng = random.Random(13)
    bodies = [body(rng) for _ in range(12)]
    names = ["Ada", "Bo", "Cy", "Di", "Ed", "Flo"]
    lines = [f"Photo and text by {names[i % 6]} with thanks" if i < 6 else f"Seen by {i} and {names[i % 6]} {body(rng)[:8]} there" for i in range(12)]
    got = texts_by_id(without_recurring_lines(documents(spark, [f"{b}\n{x}" for b, x in zip(bodies, lines)])))
    assert got == {i: b if i < 6 else f"{b}\n{lines[i]}" for i, b in enumerate(bodies)}


def plain_templates(line):
    """The templates of a line as tuples, with None for what may vary."""
    tokens = re.split(" +", re.sub("[0-9]+", "0", line.strip(" ")))
    n = len(tokens)
    if not line.strip():
        return []
    if n < 6:
        return [tuple(tokens)]
    if n < 15:
        return [(*tokens[:i], None, *tokens[i + 1 :]) for i in range(3, n)]
    half = 3 + (n - 3) // 2
    return [(n, *tokens[:half], None), (n, *tokens[:3], None, *tokens[half:])]


def test_ordinary_documents_lose_exactly_the_recurring_templates(spark, data_dir):
    docs = texts_by_id(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    having = defaultdict(set)
    for doc_id, text in docs.items():
        for line in (text or "").split("\n"):
            for template in plain_templates(line):
                having[template].add(doc_id)
    got, ordinary, losing = texts_by_id(documents_without_boilerplate(spark, data_dir)), 0, 0
    for doc_id, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not any(len(having[t]) >= 5 for t in plain_templates(x))]
        if 2 * (sum(map(len, lines)) - sum(map(len, kept))) <= sum(map(len, lines)):
            ordinary += 1
            losing += len(kept) < len(lines)
            assert got[doc_id] == (None if text is None else "\n".join(kept)), doc_id
    assert ordinary > len(docs) / 2 and losing


def test_rare_and_blank_lines_stay(spark):
    rng = random.Random(2)
    rare = ["only four times seen\nRare.", ""]
    texts = [f" \t\r\n{body(rng)}\n\u3000\n" + rare[i >= 4] for i in range(9)]
    assert texts_by_id(without_recurring_lines(documents(spark, texts))) == dict(enumerate(texts))


def test_short_lines_and_lines_without_blanks_go(spark):
    rng = random.Random(8)
    bodies = [body(rng) for _ in range(9)]
    texts = [f"The end.\n{b}\n版权所有，未经许可不得转载。\nTop" for b in bodies]
    assert texts_by_id(without_recurring_lines(documents(spark, texts))) == dict(enumerate(bodies))


def test_copies_are_left_for_the_duplicate_search(spark):
    text = "\n".join(body(random.Random(i)) for i in range(4))
    rows = without_recurring_lines(documents(spark, [text] * 8)).collect()
    assert [(r.text, r.n_dropped) for r in rows] == [(text, 0)] * 8


def test_short_texts_lose_boilerplate_that_outweighs_them(spark):
    rng = random.Random(6)
    header, footer = body(rng), [body(rng) for _ in range(3)]
    own = [" ".join(rng.choices("abcdefgh", k=9)) for _ in range(12)]
    texts = ["\n".join([header, line, "", *footer]) for line in own]
    assert texts_by_id(without_recurring_lines(documents(spark, texts))) == {i: f"{line}\n" for i, line in enumerate(own)}


@pytest.mark.parametrize("copies", [5, 40])
def test_edited_copies_keep_their_lines(spark, copies):
    rng = random.Random(7)
    lines = [body(rng) for _ in range(20)]
    texts = []
    for i in range(copies):
        changed = list(lines)
        changed[(i * 7 + 3) % 20] = body(rng)
        texts.append("\n".join(changed))
    assert texts_by_id(without_recurring_lines(documents(spark, texts))) == dict(enumerate(texts))


def test_odd_rows_keep_their_columns(spark):
    texts = ODD_TEXTS * 6 + [prose(random.Random(3), 40)]
    docs = documents(spark, texts).selectExpr("*", "1 as place", "2 as flags", "3 as doc", "4 as `a.b`")
    got = without_recurring_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    rows = {r.doc_id: r for r in got.collect()}
    assert {i: r.text for i, r in rows.items()} == dict(enumerate(texts))
    assert rows[0].n_lines == 0 and rows[9].n_lines == 4
    assert without_recurring_lines(docs.limit(0)).count() == 0


def test_repeated_ids_keep_their_own_text(spark):
    rng = random.Random(5)
    texts = [f"the same footer line\n{body(rng)}" for _ in range(6)]
    got = without_recurring_lines(documents(spark, texts + texts[:1], [1, 1, None, None, 2, 3, 1])).collect()
    assert sorted(r.text for r in got) == sorted(t.split("\n")[1] for t in texts + texts[:1])


def test_whole_table(spark, data_dir):
    docs = texts_by_id(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    for row in documents_without_boilerplate(spark, data_dir).collect():
        lines = iter(docs[row.doc_id].split("\n"))
        assert all(line in lines for line in row.text.split("\n")) or row.n_dropped == row.n_lines


def test_boilerplate_of_ordinary_documents_goes_from_copies_too(spark):
    """A footer that ordinary documents have also leaves a group of copies, whose own lines stay."""
    rng = random.Random(11)
    footer = " ".join(rng.choices("abcdefgh", k=9))
    copied = "\n".join(body(rng) for _ in range(3))
    texts = [f"{copied}\n{footer}"] * 8 + [f"{body(rng)}\n{footer}" for _ in range(6)]
    got = texts_by_id(without_recurring_lines(documents(spark, texts)))
    assert got == {i: t.removesuffix(f"\n{footer}") for i, t in enumerate(texts)}
