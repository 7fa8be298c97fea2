"""From raw documents to token ids, in stages that each hand Parquet to the next.

``run`` applies all stages. A stage takes ``(spark, docs, data_dir)`` and
returns what it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.llm.decontaminate import keyed_passages
from vireo.llm.language_id import UNKNOWN, has_letter, identify_languages, learn_languages
from vireo.llm.line_templates import without_recurring_lines
from vireo.llm.ngram_join import one_of_each
from vireo.llm.piece_tokens import encode_pieces
from vireo.session import freeing_intermediates, scratch_path
from vireo.sources import table_path


def in_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language: null texts and texts without a letter.

    That needs no name for the language, so all others stay even where no
    labelled document teaches one.
    """
    tagger = learn_languages(docs)
    if not tagger.languages:
        return docs.where(has_letter())
    return identify_languages(docs, tagger).where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that recur across documents; ``n_chars`` follows the new text."""
    cleaned = without_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a whole benchmark item, exact or slightly edited."""
    leaks = keyed_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    leaked = leaks.select(F.col("doc_id").alias("leaked_id"), F.col("text_key").alias("leaked_key")).distinct()
    same = docs["doc_id"].eqNullSafe(leaked["leaked_id"]) & (F.xxhash64(docs["text"]) == leaked["leaked_key"])
    return docs.join(leaked, same, "left_anti")


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, the bytes each stands for, and the decoded text."""
    return encode_pieces(docs)


STAGES = [
    ("language", in_a_language),
    ("boilerplate lines", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("token ids", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``data_dir``.

    Each stage stores its result under the shared folder and frees its
    intermediate tables before the next one starts. Rows with a null or repeated
    ``doc_id`` are documents of their own, told apart by their text. An empty
    table gives an empty result.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        kept = scratch_path(spark, f"corpus-{number}")
        with freeing_intermediates():
            stage(spark, docs, data_dir).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return docs
