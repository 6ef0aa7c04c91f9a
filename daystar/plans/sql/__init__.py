"""Reference SQL for the named queries, written for DuckDB over the landed
tables (registered as views under their table names).

Each file states, in a deliberately direct (often brute-force) way, what the
query of the same name returns; the tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
