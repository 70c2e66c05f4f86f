"""SQL statements of what jobs over a table folder return.

Each ``<job>.sql`` file states, in plain SQL over views named like the
tables, the rows that the job of the same name in
:mod:`dispatchlake.plans.over_tables` returns.  Tests run them with DuckDB.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def sql_text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
