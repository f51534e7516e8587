"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named after the job it states and reads the landed tables as
views under their own names.  The tests run it next to the Spark job and
compare the results.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
