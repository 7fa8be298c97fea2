"""Exact duplicates: a two-pass Bloom filter keeps unique texts out of the shuffle.

The first pass hashes every text and finds the hashes that may repeat; the
second sends only those rows to a grouping. All other rows pass straight
through as groups of one.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.llm.repeats import LOG2_BITS, maybe_repeated, repeat_filter
from vireo.session import cut_lineage
from vireo.sources import table_path


def _hash_column(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    yield batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)


def exact_duplicates(docs: DataFrame, log2_bits: int = LOG2_BITS) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (``doc_id`` of the
    row of its group that stays), ``group_size``, ``kept`` and
    ``text_sha256``, the digest of the lower-cased text in UTF-8.

    The row with the largest ``doc_id`` stays; a null ``doc_id`` is smaller
    than any other, and of rows that repeat a ``doc_id`` exactly one stays. A
    null text equals an empty one. Other columns of ``docs`` are not read.
    """
    lowered = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    digests = cut_lineage(
        docs.select(
            "doc_id", F.sha2(lowered, 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row")
        ).withColumn("hash", F.xxhash64("text_sha256")),
        "digests",
    )
    seen = repeat_filter(digests.select("hash"), _hash_column, log2_bits)

    @F.pandas_udf("boolean")
    def may_repeat(hashes: pd.Series) -> pd.Series:
        return pd.Series(maybe_repeated(seen.value, hashes.to_numpy().view(np.uint64)))

    marked = digests.withColumn("may_repeat", may_repeat("hash"))
    alone = marked.where(~F.col("may_repeat")).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    again = marked.where("may_repeat").select("doc_id", "row", "text_sha256")
    groups = again.groupBy("text_sha256").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "row")).alias("stays")
    )
    # Dealing the groups out on their own lets Spark split the rows of a very
    # large group over several tasks of the join.
    return alone.unionByName(
        again.join(groups.hint("rebalance"), "text_sha256").select(
            "doc_id",
            F.col("stays.doc_id").alias("keep_id"),
            "group_size",
            (F.col("row") == F.col("stays.row")).alias("kept"),
            "text_sha256",
        )
    )


def duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Exact duplicates among all ``documents``."""
    return exact_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
