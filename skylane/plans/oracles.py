"""Reference SQL that states, in plain SQL, the rows each report must return.

One file per report in ``sql/``, named after the report, written for DuckDB
over the Parquet tables registered as views ``flights``, ``airports`` and
``flight_feed``. The tests run each report and its SQL over the same tables and
compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
