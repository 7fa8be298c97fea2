"""Table writers: whole-table overwrite, partitioned reports, and versioned tables.

A versioned table is a folder of ``version=N`` sub-folders; readers take the
highest complete version. Merges write a new version instead of rewriting
files in place, so a failed merge leaves the previous version readable.

A sliced table is for merges that touch a small part of a large table. Its rows
lie in slices, calendar months for example, and a version is a short list that says
which merge stored each slice last. A merge writes only the slices it changes.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` to ``path``, replacing what a previous run stored there."""
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> str:
    """Write one output folder per value of ``by``, replacing earlier results."""
    df.write.mode("overwrite").partitionBy(*by).format(fmt).save(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``; any other trouble is an error."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def _versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    found = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("version=") and fs.exists(done):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Number of the newest complete version under ``path``, or None."""
    versions = _versions(spark, path)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of a versioned table, or None if there is none."""
    version = latest_version(spark, path)
    if version is None:
        return None
    return spark.read.parquet(f"{path}/version={version}")


def write_version(df: DataFrame, path: str) -> int:
    """Store ``df`` as the next version of the table at ``path``."""
    spark = df.sparkSession
    current = latest_version(spark, path)
    version = 0 if current is None else current + 1
    df.write.mode("overwrite").parquet(f"{path}/version={version}")
    return version


def _live_slices(spark: SparkSession, path: str) -> dict[int, int]:
    """The merge that stored each slice last; one entry per slice, so few."""
    live = read_latest(spark, f"{path}/slices")
    return {} if live is None else {r["slice"]: r["merge"] for r in live.collect()}


def read_slices(spark: SparkSession, path: str, schema: T.StructType, only: Collection[int] | None = None) -> DataFrame:
    """The rows of a sliced table, or of some of its slices; empty where nothing is stored."""
    live = _live_slices(spark, path)
    folders = [f"{path}/rows/merge={merge}/slice={part}" for part, merge in live.items() if only is None or part in only]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def write_slices(df: DataFrame, path: str, slices: Collection[int]) -> None:
    """Replace ``slices`` of a sliced table by the rows of ``df``, whose column ``slice`` says where each belongs.

    Rows are stored where they are: each partition of ``df`` writes a file for every slice it has rows of.
    """
    spark = df.sparkSession
    latest = latest_version(spark, f"{path}/slices")
    merge = 0 if latest is None else latest + 1
    df.write.mode("overwrite").partitionBy("slice").parquet(f"{path}/rows/merge={merge}")
    live = _live_slices(spark, path) | dict.fromkeys(slices, merge)
    write_version(spark.createDataFrame(sorted(live.items()), "slice int, merge int").coalesce(1), f"{path}/slices")
