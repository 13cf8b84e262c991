"""DuckDB statements that state what the queries return, used to test them.

Each ``<query>.sql`` file computes the same result as the query of that name
over the raw tables registered as views under their table names, with the
default parameters (reporting date 2026-12-15, worklist limit 2000, ten
leaders, 2000 recent events).  They are plain SQL restatements of the rules,
kept next to the jobs so a change to a rule updates both.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The statement for ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
