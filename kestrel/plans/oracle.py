"""Reference SQL for jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is DuckDB SQL over the raw tables registered as
views under their own names; tests run it beside the Spark job and compare
the rows."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
