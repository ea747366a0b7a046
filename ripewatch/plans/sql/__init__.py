"""Plain SQL statements of what some jobs compute, usable as independent checks.

Each ``<job>.sql`` is a single query over the tables registered as views under
their own names (``readings``, ``reading_changes``, ...), written for DuckDB.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stating the result of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
