"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file sits beside the job module and reads the source tables
as views named after them; ``tests/`` runs it and compares the job's rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
