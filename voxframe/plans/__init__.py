"""Composite jobs built from the operators, and table-level jobs over a folder
of parquet tables (``voxframe.plans.jobs``)."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """SQL (DuckDB dialect) stating what the table-level job ``name`` returns,
    over views named after the tables; None when the job has no such statement."""
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return f.read_text(encoding="utf-8") if f.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference SQL statement."""
    d = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
