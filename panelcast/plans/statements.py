"""DuckDB statements of what the deterministic queries return.

``sql/stages.sql`` restates the panel and feature stages as named steps; each
``sql/<query>.sql`` selects one query's result from them. :func:`sql_for` joins the
two into one statement over the raw tables registered as views under their names.
Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_for(name: str) -> str:
    stages = (SQL_DIR / "stages.sql").read_text()
    tail = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH\n{stages}\n{tail}"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "stages")


def all_sql() -> dict[str, str]:
    return {name: sql_for(name) for name in names()}
