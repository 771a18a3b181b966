"""The reports, grouped by subject, and their reference SQL.

Each report is a function of DataFrames. Many also have a reference query in
``sql/<report>.sql``: an independent DuckDB formulation over the six tables
(registered as views under their own names), written with plain joins and
distinct counts. The test suite compares each report with it.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    """Names of the reports that have a reference query."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The DuckDB reference query of report ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()
