"""Readers with declared schemas and presence checks on required columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.sources.schemas import (
    ATTRIBUTE_NAMES,
    LISTINGS_SCHEMA,
    READINGS_SCHEMA,
    SALES_SCHEMA,
)


# CSV options that keep values exactly as stored: no trimming, NaN spelled out,
# timestamps to the microsecond.
CSV_TEXT_AS_IS = {
    "header": True,
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_columns(columns: Iterable[str], required: Iterable[str], what: str) -> None:
    """Raise ``ValueError`` naming every required column that is absent."""
    present = set(columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def _read_declared(
    spark: SparkSession, path: str, schema: T.StructType, required: list[str], what: str, fmt: str
) -> DataFrame:
    # The footer (or header) tells which columns exist; the declared schema
    # then fixes their types without inference.
    if fmt == "parquet":
        present = spark.read.parquet(path).columns
        require_columns(present, required, what)
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return csv_scan(spark, path, schema, required=required, what=what)
    raise ValueError(f"unsupported format {fmt!r}")


def read_readings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw daily readings; fails when Day, Month or Temp is absent."""
    return _read_declared(
        spark, path, READINGS_SCHEMA, ["Day", "Month", "Temp"], "city readings", fmt
    )


def read_sales(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw house sales; fails when price or any house attribute is absent."""
    return _read_declared(
        spark, path, SALES_SCHEMA, ["price", *ATTRIBUTE_NAMES], "house sales", fmt
    )


def read_listings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw house listings; fails when any house attribute is absent."""
    return _read_declared(
        spark, path, LISTINGS_SCHEMA, list(ATTRIBUTE_NAMES), "house listings", fmt
    )


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    required: Iterable[str] = (),
    what: str = "csv input",
) -> DataFrame:
    """Read a CSV with a header, with a declared schema or, if none, inferred types.

    Declared date columns are read as text and parsed with ``try_to_date`` so
    an unparseable value becomes null instead of failing the job.
    """
    reader = spark.read.options(**CSV_TEXT_AS_IS)
    header = reader.csv(path).columns
    require_columns(header, required, what)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    as_text = T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.DateType) else f.dataType)
            for f in schema.fields
        ]
    )
    df = reader.schema(as_text).csv(path)
    dates = [f.name for f in schema.fields if isinstance(f.dataType, T.DateType)]
    if dates:
        df = df.withColumns({d: F.try_to_date(F.col(d)) for d in dates})
    return df


def csv_scan_dates(spark: SparkSession, path: str, date_columns: Iterable[str]) -> DataFrame:
    """Read a CSV with inferred types and parse the named columns as dates."""
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    return df.withColumns({c: F.try_to_date(F.col(c).cast("string")) for c in date_columns})
