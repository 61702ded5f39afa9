"""DuckDB statements that state the result of some jobs independently of Spark.

Each ``sql/<job>.sql`` file runs over views named after the input tables
and returns what the job of that name returns, for the default ``as_of``.
The tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Statement text by job name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
