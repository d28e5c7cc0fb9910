"""DuckDB statements that state what some jobs return, used to test them.

Each ``sql/NAME.sql`` file runs over the raw tables registered as views under
their own names (``casts``, ``reactions``, ...) and returns the rows the job
``NAME`` must return.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The statement stored in ``sql/<name>.sql``."""
    return resources.files("feedlens.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all stored statements."""
    return sorted(p.name[:-4] for p in resources.files("feedlens.plans").joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))
