"""Plain SQL statements of what the operators compute, one file per result.

Each file states a result in the direct join-then-group form over the source tables, with
the default parameters, in the DuckDB dialect. The test suite runs them with DuckDB over the
same Parquet files and compares the rows with the Spark operators' output, which checks the
operators' rewrites (aggregating before joins, partial top-k, null-aware anti joins).
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stored as ``name.sql`` beside this module."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """The names of all stored statements."""
    return sorted(
        entry.name[: -len(".sql")]
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
