"""DuckDB statements that state what some jobs return, over views named after the tables.

They serve as independent checks of the Spark plans; `load(name)` returns one.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
