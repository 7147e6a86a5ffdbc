"""Helpers to compare Spark results with plain-SQL results computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLE_NAMES = ["fact_sales", "dim_customer_info", "dim_product_info", "csv_lines"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _sort_key(row):
    # Floats are coarsened for ordering only; the comparison below uses a tolerance.
    return tuple((0, "") if v is None else
                 (1, round(v, 3)) if isinstance(v, float) else
                 (1, v) if isinstance(v, (int, Decimal)) else (2, str(v)) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare_rows(expected, actual) -> str | None:
    """None when both row lists hold the same rows in any order, else a description."""
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    if len(e) != len(a):
        missing = [r for r in e if r not in a][:3]
        extra = [r for r in a if r not in e][:3]
        return f"{len(e)} expected rows, {len(a)} actual; missing {missing}; extra {extra}"
    for re_, ra in zip(e, a):
        if len(re_) != len(ra) or not all(_same(x, y) for x, y in zip(re_, ra)):
            return f"first difference: expected {re_}, actual {ra}"
    return None
