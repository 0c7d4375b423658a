"""Reference SQL (DuckDB dialect) stating what several queries return.

Each file reads the input tables as views under their table names. The SQL is a
plain single-machine statement of the result, kept to test the Spark jobs against.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def read_sql(name: str) -> str:
    """The text of ``<name>.sql``."""
    return (_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
