"""Comparison of job results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os
from decimal import Decimal


def duck(root: str):
    """A DuckDB connection with one view per Parquet table of ``root``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def sql_rows(root: str, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in duck(root).sql(sql).fetchall()]


def _key(row):
    return tuple((x is not None, repr(type(x)), x if x is not None else 0) for x in row)


def assert_same(df, root: str, sql: str, ordered: bool = False):
    actual, expected = rows_of(df), sql_rows(root, sql)
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert a == e, (a, e)
