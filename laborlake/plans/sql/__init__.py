"""Reference SQL for the reports, one file per report, named after it.

Each file states, in plain DuckDB-dialect SQL over the landed tables (one
view per table, under the table's name), what the report of the same name
returns.  The test suite runs them to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
