"""Helpers to run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

STAR_TABLES = ("order_lines", "shoppers", "products", "stores", "currency_rates")


def duck(src: str, tables: dict[str, list[tuple]] | None = None) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the star tables of ``src`` as views (UTC session)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STAR_TABLES:
        path = os.path.join(src, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, oracle_rows, ordered: bool = False, rel: float = 1e-9):
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in oracle_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs oracle {len(right)}"
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: widths differ {a} vs {b}"
        assert all(same_value(x, y, rel) for x, y in zip(a, b)), f"row {i} differs:\n spark  {a}\n oracle {b}"


def check_against_sql(df, sql: str, src: str, ordered: bool = False, rel: float = 1e-9):
    """Compare a Spark DataFrame with reference SQL run by DuckDB over ``src``."""
    con = duck(src)
    result = con.execute(sql)
    oracle_cols = [d[0] for d in result.description]
    oracle_rows = result.fetchall()
    assert df.columns == oracle_cols, f"columns differ: {df.columns} vs {oracle_cols}"
    assert_same_rows(df.collect(), oracle_rows, ordered=ordered, rel=rel)
