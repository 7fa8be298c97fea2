"""Declared schemas, readers and writers for the readings, sales and listings tables."""

from vireo.sources.readers import (
    CSV_TEXT_AS_IS,
    csv_scan,
    csv_scan_dates,
    read_listings,
    read_readings,
    read_sales,
    require_columns,
    table_path,
)
from vireo.sources.schemas import LISTINGS_SCHEMA, READINGS_SCHEMA, SALES_SCHEMA
from vireo.sources.sinks import read_latest, read_slices, write_partitioned, write_slices, write_table, write_version

__all__ = [
    "CSV_TEXT_AS_IS",
    "LISTINGS_SCHEMA",
    "READINGS_SCHEMA",
    "SALES_SCHEMA",
    "csv_scan",
    "csv_scan_dates",
    "read_latest",
    "read_listings",
    "read_readings",
    "read_sales",
    "read_slices",
    "require_columns",
    "table_path",
    "write_partitioned",
    "write_slices",
    "write_table",
    "write_version",
]
