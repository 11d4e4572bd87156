"""Plain-SQL statements of what some queries return, kept beside the jobs.

Each `<query>.sql` file in this package states a query's result in portable
SQL over the raw tables (registered as views under their table names).  They
are test oracles: the Spark jobs are checked against them on small data.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of `<name>.sql` from this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
