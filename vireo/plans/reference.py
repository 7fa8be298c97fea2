"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<name>.sql`` file is a plain SELECT over the raw tables, named for
what it computes; ``{other}`` inside a file stands for the SELECT of
``other.sql``. The tests run these in DuckDB and compare with the Spark jobs.
Queries with fitted models, sketches or streams that no SQL states exactly
have none.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Queries whose result is stated by another query's SQL.
SAME_RESULT = {
    "stream_clean_readings": "clean_readings",
    "stream_group_stats": "save_group_stats",
    "incremental_group_stats": "save_group_stats",
    "result_sink": "save_group_stats",
    "csv_scan": "ingest_house_sales",
    "csv_scan_dates": "ingest_readings",
}

# SQL files that are building blocks rather than queries of their own.
FRAGMENTS = {"complete_sales", "daily_temperatures", "training_rows"}


def reference_sql(name: str) -> str:
    """The SELECT for ``name`` with every ``{fragment}`` expanded."""
    text = (SQL_DIR / f"{SAME_RESULT.get(name, name)}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()
    return re.sub(r"\{(\w+)\}", lambda m: reference_sql(m.group(1)), body)


def all_reference_sql() -> dict[str, str]:
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in FRAGMENTS)
    out = {n: reference_sql(n) for n in names}
    out.update({alias: reference_sql(alias) for alias in SAME_RESULT})
    return out
