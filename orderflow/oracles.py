"""Expected-result SQL for the queries whose result plain SQL can state.

Each statement lives in ``orderflow/plans/sql/<query>.sql`` and runs in DuckDB
over the landed tables registered as views under their table names.  The test
suite compares every job with its statement; the JSON order jobs are checked
against a plain-Python reading instead.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def load() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLES: dict[str, str] = load()
