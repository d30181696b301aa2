"""Reference SQL of the queries whose result plain SQL can state, for checking the Spark jobs.

Each file in `sql/` is DuckDB SQL over the parking tables registered as views under
their own names, with the job's default parameters written in.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
