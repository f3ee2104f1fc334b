"""DuckDB statements that state independently what some jobs return.

Each ``<job>.sql`` file is written against the tables registered as views
under their own names; the test suite compares the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    return {n: load(n) for n in names()}
