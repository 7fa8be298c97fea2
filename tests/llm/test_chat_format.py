"""Formatted conversations restore what went in. All turns are made up for the tests."""

from __future__ import annotations

import random

from vireo.llm.chat_format import CONTROL_STRINGS, conversation_digests, format_conversations, read_back, under_mask

SCHEMA = "conv_id long, turn long, role string, text string"


def check(spark, turns):
    expected = {}
    for conv_id, _, role, text in sorted(turns, key=lambda t: tuple((x is not None, x if x is not None else 0) for x in t)):
        expected.setdefault(conv_id, []).append((role or "", text or ""))
    rows = format_conversations(spark.createDataFrame(turns, SCHEMA)).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert read_back(row.formatted) == expected[row.conv_id]
        assert under_mask(row.formatted, row.loss) == [t for role, t in expected[row.conv_id] if role == "assistant"]


def test_round_trip(spark):
    rng = random.Random(1)
    pieces = [*CONTROL_STRINGS, "\\", "\n", "<", "|", ">", "é", "😀", "text", "<|en", "d|>"]
    say = lambda: rng.choice([None, "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))])
    turns = [(c, t, rng.choice(["user", "assistant", "a\nb\\", None]), say()) for c in range(80) for t in range(rng.randrange(1, 9))]
    turns += [(None, 0, "user", "x"), (None, 1, "assistant", "y"), (5, 0, "user", "again"), (5, 0, "user", "again")]
    turns += [(1000, t, "assistant", f"long {t}") for t in range(12000)]
    check(spark, turns)


def test_no_control_string_is_left_inside_texts(spark):
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]")]
    row = format_conversations(spark.createDataFrame(turns, SCHEMA)).first()
    assert "</s>" not in row.formatted and "INST]" in row.formatted and "[INST]" not in row.formatted


def test_digests_and_empty_table(spark, data_dir):
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    got = conversation_digests(format_conversations(turns))
    assert got.agg({"n_turns": "sum"}).first()[0] == turns.count()
    assert format_conversations(turns.limit(0)).count() == 0
