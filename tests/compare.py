"""Comparing a Spark result with a DuckDB reference statement over the same tables."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ("fact_sales", "dim_customers", "dim_products", "customer_updates", "lineitem", "orders", "customer", "part", "events")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        if not Path(f"{tables_dir}/{name}.parquet").exists():
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str, ordered: bool = False) -> None:
    """The DataFrame has the statement's column names and the same rows (as a multiset,
    or in the same order when ``ordered``); doubles are compared to 9 decimals."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        e = [tuple(_norm(v) for v in r) for r in expected]
        assert g == e, _first_difference(g, e)
    else:
        g, e = normalise(got), normalise(expected)
        assert g == e, _first_difference(g, e)


def _first_difference(g, e) -> str:
    for i, (a, b) in enumerate(zip(g, e)):
        if a != b:
            return f"first difference at row {i}: spark={a} duckdb={b}"
    return "rows differ"
