"""End-to-end jobs over the readings, sales and listings tables.

Each public function of the form ``name(spark, data_dir, ...)`` reads the raw
tables stored as ``<data_dir>/<table>.parquet`` and returns a lazy DataFrame;
``write_*`` functions store results under a caller-given folder.
"""
