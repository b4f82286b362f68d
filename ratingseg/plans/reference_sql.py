"""DuckDB reference SQL for the jobs whose result SQL can state.

Each file in sql/ is named after the job it checks and reads the tables as
views under their own names (ratings, users, movies, rating_lines, ...).
The SQL is a plain, unoptimised statement of the result (cross joins and
correlated subqueries included); it is a test oracle, never the way the job
runs.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load(name: str) -> str:
    return (SQL_FOLDER / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_FOLDER.glob("*.sql"))
