"""Streaming jobs over the daily readings, and their whole-table results.

The readings stream is a file source over a folder (a table's files landing
over time). Each ``run_*`` job processes what is available and returns; run
again, it resumes from its checkpoint. The ``(spark, data_dir)`` functions
run a job over the stored readings into a fresh folder under the shared
checkpoint folder and return the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.operators import cleaning, ranking
from vireo.session import scratch_path
from vireo.sources import READINGS_SCHEMA, read_latest, read_readings, read_slices, table_path
from vireo.sources.sinks import path_exists
from vireo.streaming import tables

GROUP = ["Country", "Month"]


def readings_stream(spark: SparkSession, folder: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The readings arriving as Parquet files in ``folder`` (optionally filtered by name)."""
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def stored_readings(data_dir: str) -> str:
    """Where to stream the stored readings from, whether they are one file or a folder of files.

    A stream takes a single file only from a pattern, so this is one that fits just the table.
    """
    return table_path(data_dir, "city_reading[s]")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_dir(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id:012d}"


# ---------------------------------------------------------------- cleaning

def run_clean_readings(
    spark: SparkSession, folder: str, out: str, checkpoint: str, glob: str | None = None,
    files_per_batch: int | None = None, limit: float = 50.0,
) -> None:
    """Append each batch's clean rows to ``out/clean`` and rejects to ``out/quarantine``.

    Each micro-batch writes to folders named by its id with overwrite, so a
    batch replayed after a crash replaces its own output: no row is lost or
    repeated.
    """
    stream = readings_stream(spark, folder, glob, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        judged = batch.withColumn("reason", cleaning.reading_reason(batch, limit)).persist()
        usable = cleaning.with_day_of_year(judged.where(F.col("reason").isNull()).drop("reason"))
        usable.write.mode("overwrite").parquet(_batch_dir(f"{out}/clean", batch_id))
        judged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            _batch_dir(f"{out}/quarantine", batch_id)
        )
        judged.unpersist()

    _run(stream.writeStream.foreachBatch(write), checkpoint)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batch folders of a streamed table (empty with ``schema`` if none yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stream_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table produced by streaming the stored readings through the cleaner."""
    out = scratch_path(spark, "stream-clean")
    run_clean_readings(spark, stored_readings(data_dir), out, f"{out}/_checkpoint")
    schema = cleaning.with_day_of_year(spark.createDataFrame([], READINGS_SCHEMA)).schema
    return read_batches(spark, f"{out}/clean", schema).select(*schema.names)


# ---------------------------------------------------------------- running statistics

def run_group_stats(
    spark: SparkSession, folder: str, out: str, checkpoint: str, glob: str | None = None,
    files_per_batch: int | None = None, limit: float = 50.0,
) -> None:
    """Keep country-month statistics of clean readings current in ``out``.

    No watermark: a reading is counted however late it comes. The state is
    one aggregation buffer per (Country, Month), so it stays small; each
    batch's changed groups replace their rows in a versioned table.
    """
    stream = readings_stream(spark, folder, glob, files_per_batch)
    clean = cleaning.clean_readings(stream, limit)
    agg = clean.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"), F.avg("Temp").alias("TempMean"), F.stddev_samp("Temp").alias("TempStd")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.replace_keys(batch.sparkSession, out, batch, GROUP)

    _run(agg.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def stream_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-month statistics maintained by the streaming job over the stored readings."""
    out = scratch_path(spark, "stream-stats")
    run_group_stats(spark, stored_readings(data_dir), f"{out}/stats", f"{out}/_checkpoint")
    return read_latest(spark, f"{out}/stats").select("Country", "Month", "n", "TempMean", "TempStd")


def run_arrivals_by_day(
    spark: SparkSession, folder: str, out: str, checkpoint: str, glob: str | None = None,
    files_per_batch: int | None = None, limit: float = 50.0, max_days: int = 1,
) -> None:
    """Daily windows on arrival time per country: readings, late readings, clean readings."""
    stream = readings_stream(spark, folder, glob, files_per_batch)
    usable = cleaning.reading_reason(stream, limit).isNull()
    late = F.col("Date").isNotNull() & (F.datediff(F.to_date("recorded_at"), F.col("Date")) > max_days)
    agg = stream.groupBy(F.window("recorded_at", "1 day").alias("w"), "Country").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(late.cast("long")).alias("n_late"),
        F.sum(usable.cast("long")).alias("n_clean"),
    )
    shaped = agg.select(
        F.to_date(F.col("w.start")).alias("arrival_day"), "Country", "n_readings",
        F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"), F.coalesce("n_clean", F.lit(0)).cast("bigint").alias("n_clean"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.replace_keys(batch.sparkSession, out, batch, ["arrival_day", "Country"])

    _run(shaped.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings received per arrival day and country over the stored readings stream."""
    out = scratch_path(spark, "stream-arrivals")
    run_arrivals_by_day(spark, stored_readings(data_dir), f"{out}/days", f"{out}/_checkpoint")
    return read_latest(spark, f"{out}/days").select("arrival_day", "Country", "n_readings", "n_late", "n_clean")


# ---------------------------------------------------------------- de-duplication

DEDUPE_COLUMNS = ["reading_id", "Country", "City", "Date", "Temp", "recorded_at"]


def run_dedupe_readings(
    spark: SparkSession, folder: str, out: str, checkpoint: str, glob: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Append the first arrival (smallest reading_id) of each (Country, City, Date).

    Within a micro-batch each new key keeps its smallest reading_id (a
    partial aggregate). Keys already kept by earlier batches are removed by
    an anti-join with the output itself, which is the store of seen keys.
    Only the months that the batch has and only earlier batches are read, so a
    replayed batch sees exactly the keys it saw the first time and overwrites
    its own folder. Rows without a date pass unchanged.
    """
    from vireo.operators.dedupe import first_by_key

    stream = readings_stream(spark, folder, glob, files_per_batch).select(*DEDUPE_COLUMNS)
    keys = ["Country", "City", "Date"]
    seen_keys = "Country string, City string, Date date"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        dated = batch.where(F.col("Date").isNotNull())
        firsts = first_by_key(dated, keys, ["reading_id"], pick="min")
        fresh = firsts
        if path_exists(session, out):
            months = [r[0] for r in dated.select(tables.month_number("Date")).distinct().collect()]
            stored = session.read.schema(f"{seen_keys}, batch long, month int").parquet(out)
            seen = stored.where((F.col("batch") < batch_id) & F.col("month").isin(months)).select(*keys)
            fresh = firsts.join(seen, keys, "left_anti")
        kept = fresh.unionByName(batch.where(F.col("Date").isNull())).withColumn("month", tables.month_number("Date"))
        kept.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(_batch_dir(out, batch_id))
        batch.unpersist()

    _run(stream.writeStream.foreachBatch(write), checkpoint)


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored readings streamed through the city-day de-duplicator."""
    out = scratch_path(spark, "stream-dedupe")
    run_dedupe_readings(spark, stored_readings(data_dir), f"{out}/kept", f"{out}/_checkpoint")
    schema = T.StructType([READINGS_SCHEMA[c] for c in DEDUPE_COLUMNS])
    return read_batches(spark, f"{out}/kept", schema).select(*DEDUPE_COLUMNS)


# ---------------------------------------------------------------- watermarked monthly statistics

WATERMARK_COLUMNS = ["Country", "month_start", "n", "TempMean", "TempStd"]


def run_watermark_stats(
    spark: SparkSession, folder: str, out: str, checkpoint: str, glob: str | None = None,
    files_per_batch: int | None = None, allowance_days: int = 7, limit: float = 50.0,
    disorder_hours: int = 24,
) -> None:
    """Country statistics per calendar month of the reading day, closed by a watermark.

    Event time is arrival (``recorded_at``); the watermark trails the latest
    arrival by ``disorder_hours`` to absorb arrivals that are slightly out of
    order. A month closes when the watermark passes the month's end plus
    ``allowance_days``; its row is then emitted once and its state dropped.
    A reading that arrived after that point is dropped, by a rule on its own
    timestamps, so the result does not depend on how arrivals are batched as
    long as arrivals are out of order by less than ``disorder_hours``. State
    holds only open months.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    stream = readings_stream(spark, folder, glob, files_per_batch)
    clean = cleaning.clean_readings(stream, limit).withColumn("month_start", F.trunc("Date", "month"))
    closes = F.date_add(F.add_months("month_start", 1), allowance_days)
    timed = (
        clean.withColumn("_close", F.to_timestamp(closes))
        .withColumn("_arrival", F.col("recorded_at").cast("timestamp"))
        .select("Country", "month_start", "Temp", "_arrival", "_close")
        .withWatermark("_arrival", f"{int(disorder_hours)} hours")
    )
    schema = T.StructType(
        [
            T.StructField("Country", T.StringType()),
            T.StructField("month_start", T.DateType()),
            T.StructField("n", T.LongType()),
            T.StructField("TempMean", T.DoubleType()),
            T.StructField("TempStd", T.DoubleType()),
        ]
    )

    def fold(key, batches, state):
        import math

        import numpy as np
        import pandas as pd

        if state.hasTimedOut:
            n, mean, m2 = state.get
            state.remove()
            std = math.sqrt(max(m2, 0.0) / (n - 1)) if n > 1 else None
            yield pd.DataFrame([{"Country": key[0], "month_start": key[1], "n": n, "TempMean": mean, "TempStd": std}])
            return
        n, mean, m2 = state.get if state.exists else (0, 0.0, 0.0)
        close_ms = None
        watermark = state.getCurrentWatermarkMs()
        for pdf in batches:
            if pdf.empty:
                continue
            close = pdf["_close"].iloc[0]
            close_ms = int(pd.Timestamp(close).value // 1_000_000)
            if close_ms <= watermark:
                # The month is already closed: these readings are too late.
                continue
            on_time = pdf[pd.to_datetime(pdf["_arrival"]) <= pd.Timestamp(close)]
            if on_time.empty:
                continue
            v = on_time["Temp"].to_numpy(dtype=np.float64)
            nb, mb = len(v), float(v.mean())
            qb = float(((v - mb) ** 2).sum())
            total = n + nb
            delta = mb - mean
            mean = mean + delta * nb / total
            m2 = m2 + qb + delta * delta * n * nb / total
            n = total
        if n and close_ms is not None and close_ms > watermark:
            state.update((int(n), float(mean), float(m2)))
            state.setTimeoutTimestamp(close_ms)
        return
        yield

    emitted = timed.groupBy("Country", "month_start").applyInPandasWithState(
        fold, schema, "n long, mean double, m2 double", "append", GroupStateTimeout.EventTimeTimeout
    )
    _run(emitted.writeStream.format("parquet").option("path", out), checkpoint)


def stream_watermark_stats(spark: SparkSession, data_dir: str, allowance_days: int = 7) -> DataFrame:
    """Monthly country statistics emitted as each month closes over the stored readings stream."""
    out = scratch_path(spark, "stream-watermark")
    run_watermark_stats(spark, stored_readings(data_dir), f"{out}/closed", f"{out}/_checkpoint", allowance_days=allowance_days)
    return spark.read.parquet(f"{out}/closed").select(*WATERMARK_COLUMNS)


def watermark_stats_batch(readings: DataFrame, allowance_days: int = 7, limit: float = 50.0) -> DataFrame:
    """The same statistics computed over a whole table, for months closed by its last arrival."""
    clean = cleaning.clean_readings(readings, limit).withColumn("month_start", F.trunc("Date", "month"))
    close = F.to_timestamp(F.date_add(F.add_months("month_start", 1), allowance_days))
    on_time = clean.where(F.col("recorded_at") <= close)
    last = readings.agg(F.max("recorded_at")).first()[0]
    grouped = on_time.groupBy("Country", "month_start").agg(
        F.count(F.lit(1)).alias("n"), F.avg("Temp").alias("TempMean"), F.stddev_samp("Temp").alias("TempStd")
    )
    closed = F.to_timestamp(F.date_add(F.add_months("month_start", 1), allowance_days)) < F.lit(last)
    return grouped.where(closed).select(*WATERMARK_COLUMNS)


# ---------------------------------------------------------------- batch merges

MERGE_COLUMNS = ["Country", "City", "Date", "reading_id", "Temp", "recorded_at"]


def reading_batches(readings: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split readings into ``n_batches`` contiguous ranges of reading_id.

    The range bounds come from a quantile sketch (``n_batches - 1`` numbers),
    so no global sort is needed.
    """
    if n_batches <= 1:
        return [readings]
    probs = [i / n_batches for i in range(1, n_batches)]
    bounds = sorted(set(readings.approxQuantile("reading_id", probs, 0.001)))
    edges = [None, *bounds, None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("reading_id") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("reading_id") <= F.lit(hi))
        out.append(readings.where(cond))
    return out


def merge_readings_batch(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Upsert one batch keyed by (Country, City, Date): latest recorded_at, then larger reading_id, wins."""
    rows = batch.where(F.col("Date").isNotNull()).select(*MERGE_COLUMNS)
    tables.upsert_latest(spark, table, rows, ["Country", "City", "Date"], ["recorded_at", "reading_id"], tables.month_number("Date"))


def merged_readings(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a table that :func:`merge_readings_batch` keeps."""
    return read_slices(spark, table, T.StructType([READINGS_SCHEMA[c] for c in MERGE_COLUMNS]))


def merge_readings(spark: SparkSession, data_dir: str, n_batches: int = 4) -> DataFrame:
    """The readings merged batch by batch, in ascending reading_id, into a keyed table."""
    table = scratch_path(spark, "merged-readings")
    raw = read_readings(spark, table_path(data_dir, "city_readings"))
    for batch in reading_batches(raw, n_batches):
        merge_readings_batch(spark, table, batch)
    return merged_readings(spark, table)


def incremental_group_stats(spark: SparkSession, data_dir: str, limit: float = 50.0) -> DataFrame:
    """Statistics of the older half stored first, then the newer half merged in."""
    path = scratch_path(spark, "incremental-stats")
    raw = read_readings(spark, table_path(data_dir, "city_readings"))
    ids = raw.select("reading_id")
    middle = ranking.global_position(ids, [F.col("reading_id")]).where(F.col("position") == ids.count() // 2).first()
    older = F.lit(False) if middle is None else F.col("reading_id") <= middle["reading_id"]
    for batch_id, part in (("old", raw.where(older)), ("new", raw.where(~older))):
        tables.merge_moments_batch(spark, path, batch_id, cleaning.clean_readings(part, limit), GROUP, "Temp")
    return tables.present_moments(tables.read_moments(spark, path), GROUP).select(
        "Country", "Month", "n", "TempMean", "TempStd"
    )


def fold_batch_into_stats(spark: SparkSession, path: str, batch_id: str, readings: DataFrame, limit: float = 50.0) -> bool:
    """Merge one batch of raw readings into stored statistics; a repeated batch id is ignored."""
    return tables.merge_moments_batch(spark, path, batch_id, cleaning.clean_readings(readings, limit), GROUP, "Temp")


def stored_stats(spark: SparkSession, path: str) -> DataFrame:
    return tables.present_moments(tables.read_moments(spark, path), GROUP)


__all__ = [
    "arrivals_by_day",
    "incremental_group_stats",
    "merge_readings",
    "stream_clean_readings",
    "stream_dedupe_readings",
    "stream_group_stats",
    "stream_watermark_stats",
]
