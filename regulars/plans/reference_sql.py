"""Reference SQL of the analyses, written for DuckDB over the raw tables.

Each ``sql/<name>.sql`` states what the analysis of the same name returns,
with plain joins and distinct counts instead of the array-based Spark plan,
so comparing the two checks the Spark plan independently. The tables are
expected as views named like the star tables (``order_lines``, ``shoppers``,
``products``, ``stores``, ``currency_rates``).
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the analyses that have reference SQL."""
    folder = resources.files("regulars.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text of one analysis."""
    return resources.files("regulars.plans").joinpath("sql", f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in names()}
