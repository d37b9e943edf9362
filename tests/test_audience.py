"""Stored summaries of each day's customers, against exact counts."""

from __future__ import annotations

from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import audience
from tests.compare import duckdb_rows


def close(estimate, exact, of):
    return abs(estimate - exact) <= max(5, 0.05 * of)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarters(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    found = {(r[0], r[1]): (r[2], r[3]) for r in jobs.customers_in_period(spark, tables).collect()}
    exact = {(a, b): (any_, both) for a, b, any_, both in duckdb_rows(audience.CUSTOMERS_BY_QUARTERS_SQL, tables)[1]}
    assert found.keys() == exact.keys()
    for (a, b), (any_, both) in exact.items():
        assert close(found[a, b][0], any_, any_)
        assert close(found[a, b][1], both, exact[a, a][0] + exact[b, b][0] - both)


def test_new_days_are_added(spark, data_root, tmp_path):
    """Lines are delivered in two parts by load time; the second run reads only what is new."""
    source, target = f"{data_root}/sf0.001/fact_sales.parquet", tmp_path / "fact_sales.parquet"
    target.mkdir()
    copy = lambda name, where: duckdb.execute(f"COPY (SELECT * FROM '{source}' WHERE {where}) TO '{target}/{name}.parquet' (FORMAT PARQUET)")
    copy("first", "loaded_at < '2023-01-01'")
    before = jobs.customer_days(spark, str(tmp_path)).count()
    assert jobs.customer_days(spark, str(tmp_path)).count() == before
    copy("second", "loaded_at >= '2023-01-01'")
    days = jobs.customer_days(spark, str(tmp_path))
    new = days.count() - before
    assert 0 < new < before
    first, last = date(2022, 11, 17), date(2023, 3, 2)
    lines = spark.read.parquet(source)
    buyers = lambda a, b: lines.where(F.col("order_date").between(F.lit(a), F.lit(b))).select("customer_key").dropna().distinct()
    exact = buyers(first, last).count()
    assert close(audience.customers_between(days, first, last), exact, exact)
    year = (date(2019, 1, 1), date(2019, 12, 31))
    both = buyers(first, last).intersect(buyers(*year)).count()
    assert close(audience.customers_in_both(days, (first, last), year), both, exact)
