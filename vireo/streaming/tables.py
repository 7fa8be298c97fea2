"""Idempotent merges into versioned Parquet tables (upserts without a table format).

Each merge reads the newest complete version, combines it with the batch and
writes the next version; a failed merge leaves the previous one readable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.sources.sinks import latest_version, read_latest, read_slices, write_slices, write_version

#: Rows that one task merges into a sliced table.
TASK_ROWS = 500_000


def month_number(date: str) -> Column:
    """Calendar months counted through the years, for slicing a table by month."""
    return F.year(date) * 12 + F.month(date)


def _rows_by_slice(df: DataFrame) -> dict[int, int]:
    """How many rows each slice has; one entry per slice, so few."""
    return {r["slice"]: r["count"] for r in df.groupBy("slice").count().collect()}


def upsert_latest(
    spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str], order: Sequence[str], part: Column
) -> None:
    """Merge ``batch`` into the sliced table at ``path``: per key the row with the largest ``order`` wins.

    Merging the same batch twice, or splitting it differently, gives the same
    table, because the result depends only on the union of rows merged.
    ``part``, an integer that follows from the keys, says in which slice a row
    lies. Only the slices that the batch touches are read and written.
    """
    schema = batch.schema
    batch = batch.withColumn("slice", part)
    arrived = _rows_by_slice(batch)
    if not arrived:
        return
    stored = read_slices(spark, path, schema, arrived).withColumn("slice", part)
    held = {s: n + arrived[s] for s, n in _rows_by_slice(stored).items()}
    sizes = list((arrived | held).values())
    # Dealt out by slice, rows are merged and stored by the same task; only a very large slice takes several.
    shards = -(-max(sizes) // TASK_ROWS)
    rows = stored.unionByName(batch).withColumn("shard", F.pmod(F.xxhash64(*keys), F.lit(shards)))
    rows = rows.repartition(-(-sum(sizes) // TASK_ROWS), "slice", "shard")
    others = [c for c in schema.names if c not in keys]
    best = rows.groupBy("slice", "shard", *keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    write_slices(best.select(*keys, "slice", *[F.col(f"_row.{c}").alias(c) for c in others]), path, arrived)


def replace_keys(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str]) -> int:
    """Replace the rows of the keys present in ``updates`` and insert new keys."""
    current = read_latest(spark, path)
    if current is None:
        return write_version(updates, path)
    updates = updates.persist()
    kept = current.join(updates.select(*keys), list(keys), "left_anti")
    version = write_version(kept.unionByName(updates.select(*current.columns)), path)
    updates.unpersist()
    return version


# ---------------------------------------------------------------- mergeable moments

def moments(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Count, mean and sum of squared deviations per group: a mergeable summary."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(value).alias("mean"),
        (F.var_pop(value) * F.count(F.lit(1))).alias("m2"),
    )


def combine_moments(a: DataFrame, b: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pairwise merge of two moment tables (Chan, Golub and LeVeque's update)."""
    left = a.select(*by, F.col("n").alias("na"), F.col("mean").alias("ma"), F.col("m2").alias("qa"))
    right = b.select(*by, F.col("n").alias("nb"), F.col("mean").alias("mb"), F.col("m2").alias("qb"))
    j = left.join(right, list(by), "full").fillna(0, ["na", "nb"])
    na, nb = F.col("na").cast("double"), F.col("nb").cast("double")
    n = na + nb
    delta = F.coalesce(F.col("mb"), F.lit(0.0)) - F.coalesce(F.col("ma"), F.lit(0.0))
    mean: Column = (
        F.when(F.col("na") == 0, F.col("mb"))
        .when(F.col("nb") == 0, F.col("ma"))
        .otherwise(F.col("ma") + delta * nb / n)
    )
    m2 = (
        F.when(F.col("na") == 0, F.col("qb"))
        .when(F.col("nb") == 0, F.col("qa"))
        .otherwise(F.col("qa") + F.col("qb") + delta * delta * na * nb / n)
    )
    return j.select(*by, (F.col("na") + F.col("nb")).alias("n"), mean.alias("mean"), m2.alias("m2"))


def present_moments(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """``n``, ``TempMean`` and the sample ``TempStd`` (null for one row) from moments."""
    std = F.when(F.col("n") > 1, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (F.col("n") - 1)))
    return df.select(*by, "n", F.col("mean").alias("TempMean"), std.alias("TempStd"))


def merge_moments_batch(
    spark: SparkSession, path: str, batch_id: str, batch: DataFrame, by: Sequence[str], value: str
) -> bool:
    """Fold one batch's moments into the stored table, once per ``batch_id``.

    The stored table lives at ``path/stats`` and the id of the batch that made
    each version at ``path/log``, both versioned in step. A batch already in
    the log is ignored. Returns whether the batch was merged.
    """
    stats_path, log_path = f"{path}/stats", f"{path}/log"
    version = latest_version(spark, log_path)
    current = None
    if version is not None:
        # Entries above the latest complete version come from a merge that failed.
        merged = spark.read.schema("batch_id string, version int").parquet(log_path).where(F.col("version") <= version)
        if not merged.where(F.col("batch_id") == batch_id).isEmpty():
            return False
        current = spark.read.parquet(f"{stats_path}/version={version}")
    fresh = moments(batch, by, value)
    combined = fresh if current is None else combine_moments(current, fresh, by)
    new_version = 0 if version is None else version + 1
    combined.write.mode("overwrite").parquet(f"{stats_path}/version={new_version}")
    log = spark.createDataFrame([(batch_id,)], "batch_id string")
    log.coalesce(1).write.mode("overwrite").parquet(f"{log_path}/version={new_version}")
    return True


def read_moments(spark: SparkSession, path: str) -> DataFrame | None:
    version = latest_version(spark, f"{path}/log")
    if version is None:
        return None
    return spark.read.parquet(f"{path}/stats/version={version}")
