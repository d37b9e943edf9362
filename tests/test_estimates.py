"""Approximate queries stay within their stated error of the exact answers (computed by DuckDB)."""

from __future__ import annotations

import pytest

from ledgerlens import jobs
from tests.compare import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_customers_by_month(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, exact = duckdb_rows(
        "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_key) FROM fact_sales "
        "WHERE order_date IS NOT NULL GROUP BY 1", tables)
    got = {r["order_month"]: r["approx_customers"] for r in jobs.approx_customers_by_month(spark, tables).collect()}
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        allowed = 5 if n < 100 else 0.05 * n
        assert abs(got[month] - n) <= allowed, (month, got[month], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_are_values_with_close_ranks(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, rows = duckdb_rows(
        "SELECT p.category, f.sales_amount FROM fact_sales f LEFT JOIN dim_products p "
        "ON f.product_key = p.product_key WHERE f.sales_amount IS NOT NULL", tables)
    by_cat: dict = {}
    for cat, v in rows:
        by_cat.setdefault(cat, []).append(v)
    out = jobs.approx_order_value_quantiles(spark, tables).collect()
    assert {r["category"] for r in out} == set(by_cat)
    for r in out:
        values = sorted(by_cat[r["category"]])
        n = len(values)
        assert r["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["category"], col, v, lo, hi, target)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_products_thresholds(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, counts = duckdb_rows("SELECT product_key, count(*) FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1",
                            tables)
    n = sum(c for _, c in counts)
    got = {r["product_key"]: r["est_lines"] for r in jobs.approx_top_products(spark, tables).collect()}
    for key, c in counts:
        if c > 0.01 * n:
            assert key in got
        if c <= 0.005 * n:
            assert key not in got
        if key in got:
            assert abs(got[key] - c) <= 0.001 * n
