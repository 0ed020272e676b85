"""Reference SQL (DuckDB dialect) stating what a query returns, kept beside the queries.

Each ``sql/<query>.sql`` file computes one query's result over the input
tables registered as views under their own names.  The SQL is an independent
statement of the result, used to test the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
