"""Small document tables that the tests build. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list, ids: list | None = None, langs: list | None = None) -> DataFrame:
    """A documents table with one row per text; ids count from 0 unless given."""
    ids = list(range(len(texts))) if ids is None else ids
    langs = [None] * len(texts) if langs is None else langs
    rows = [(i, t, lang, "made-up", None if t is None else len(t)) for i, t, lang in zip(ids, texts, langs)]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(rng: random.Random, words: int, vocabulary: int = 500) -> str:
    """Random words, with a line feed or a tab between some of them."""
    return "".join(f"w{rng.randrange(vocabulary)}é" + rng.choice("      \n\t") for _ in range(words)).strip()


def edited(rng: random.Random, text: str, changes: int) -> str:
    """The text with some words replaced by new ones."""
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


ODD_TEXTS = [None, "", " \n\t ", "one", "one two three", "É é ß 漢字 😀", "a\x00b", "same " * 300, "x" * 5000, "\n\n\n"]
