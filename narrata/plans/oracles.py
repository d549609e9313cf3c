"""SQL that states the expected result of jobs where SQL can state it exactly.

Each ``sql/<job>.sql`` file computes the job's result over views named after
the input tables; the test suite runs it on DuckDB and compares.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def result_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
