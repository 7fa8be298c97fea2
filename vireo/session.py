"""Session helpers: the shared folder used to cut lineage and hold job state."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Intermediate tables written in the innermost ``freeing_intermediates`` block.
_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut lineage there and streaming jobs keep their progress
    there. On a cluster a machine-local fallback would not survive the loss
    of an executor, so an unset setting is an error; in local mode a fresh
    temporary folder is used.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        # One machine runs every task in local mode, so its own temporary
        # folder is shared by all of them.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vireo-"))
        path = sc.getCheckpointDir()
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every node can reach"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/vireo-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as Parquet under the shared folder and read it back.

    The plan runs once (a reliable ``checkpoint`` of an unpersisted plan runs
    it twice), the files outlive any executor, and later stages read only the
    columns they need. Iterative jobs call this once per round so lineage
    stays short.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    written = _intermediates.get()
    if written is not None:
        written.append(path)
    return spark.read.parquet(path)


@contextmanager
def freeing_intermediates() -> Iterator[None]:
    """Delete the tables that ``cut_lineage`` wrote inside the block when it ends.

    For jobs that store their result: DataFrames made inside cannot be read
    afterwards. Large inputs need it, since intermediate tables otherwise stay
    under the shared folder. Also a decorator for functions that return no
    DataFrame. Blocks may be nested; each frees its own tables.
    """
    written: list[str] = []
    outer = _intermediates.set(written)
    try:
        yield
    finally:
        _intermediates.reset(outer)
        if written:
            context = SparkSession.active().sparkContext
            for path in written:
                folder = context._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
