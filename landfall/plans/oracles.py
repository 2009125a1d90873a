"""DuckDB statements of what some report jobs return, used to test them.

Each ``sql/NAME.sql`` file states the result of the job ``NAME`` in plain
SQL over the tables registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_statements() -> dict[str, str]:
    """Job name -> DuckDB SQL for every statement shipped with the library."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
