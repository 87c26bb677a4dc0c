"""Plain SQL statements of the reports, for cross-checking in another engine.

Each `sql/<report>.sql` file, beside the module holding the report's code,
states one report's result over the store's tables registered under their own
names, written independently of the Spark plans. They use DuckDB's dialect and
exact integer arithmetic for percentages.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
SQL_DIRS = (_HERE / "plans" / "sql", _HERE / "sources" / "sql", _HERE / "streaming" / "sql")


def _files() -> dict[str, Path]:
    return {p.stem: p for d in SQL_DIRS for p in d.glob("*.sql")}


def statement(report: str) -> str:
    """The SQL text stating `report`."""
    return _files()[report].read_text()


def reports() -> list[str]:
    """Names of the reports that have a SQL statement."""
    return sorted(_files())
