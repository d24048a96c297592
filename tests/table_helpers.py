"""Helpers of the tests: table folders, DuckDB queries and comparable rows."""

from __future__ import annotations

import math
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """Folder of one test data set (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(DATA_ROOT, name)


def duck(folder: str, sql: str) -> list[tuple]:
    """Run DuckDB SQL with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "__int__") and type(v).__name__ in ("Decimal",):
        return round(float(v), 6)
    return v


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted, comparable tuples."""
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(folder: str, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in duck(folder, sql)), key=repr)
