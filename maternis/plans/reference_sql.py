"""SQL statements (DuckDB dialect) stating what some jobs return, kept beside the plans.

They run over the raw tables registered as views under their table names and
serve as independent checks of the DataFrame plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """The statement of ``name``; ``{{other}}`` includes another statement (used as a CTE body)."""
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for other in names():
        marker = "{{" + other + "}}"
        if marker in text:
            text = text.replace(marker, statement(other))
    return text


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
