"""Reference SQL for the named queries, written independently for DuckDB over
the same tables (each registered as a view under its table name).  The SQL
states what a query returns; tests compare the Spark result with it."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str | None:
    p = SQL_DIR / f"{name}.sql"
    return p.read_text() if p.exists() else None


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
