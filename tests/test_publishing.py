"""Published tables, column checks, the customer report's figures and exact ranks."""

from __future__ import annotations

import shutil
from datetime import date

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators.ranking import rank_with_running_sum
from ledgerlens.sources.publish import published
from ledgerlens.sources.tables import SchemaMismatch


@pytest.fixture
def tables(data_root, tmp_path):
    for name in ("fact_sales", "dim_customers", "dim_products", "customer_updates"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    return tmp_path


def test_readers_see_the_latest_run_only(spark, tables):
    first = jobs.customer_report(spark, str(tables)).count()
    jobs.customer_report(spark, str(tables))
    assert published(spark.newSession(), "report_customers").count() == first
    with pytest.raises(LookupError):
        published(spark, "never_published")


def test_feeds_add_up_in_the_stored_dimension(spark, tables):
    feed = pq.read_table(tables / "customer_updates.parquet")
    last = {key: i for i, (key, op) in enumerate(zip(feed["customer_key"].to_pylist(), feed["op"].to_pylist())) if op.strip().lower() == "insert"}
    for i in list(last.values())[:2]:
        pq.write_table(feed.slice(i, 1), tables / "customer_updates.parquet")
        merged = jobs.customer_dim_upsert(spark, str(tables))
    assert merged.where(F.col("customer_key").isin(list(last)[:2])).count() == 2


@pytest.mark.parametrize("change", [lambda t: t.drop_columns("sales_amount"), lambda t: t.set_column(t.column_names.index("quantity"), "quantity", t["quantity"].cast("string"))])
def test_reports_reject_files_with_other_columns(spark, tables, change):
    pq.write_table(change(pq.read_table(tables / "fact_sales.parquet")), tables / "fact_sales.parquet")
    for job in (jobs.customer_report, jobs.product_report):
        with pytest.raises(SchemaMismatch):
            job(spark, str(tables))


def test_customer_report_figures(spark, tables):
    """Each figure worked out on its own from the lines of known customers."""
    lines = pd.read_parquet(tables / "fact_sales.parquet").dropna(subset=["order_date", "customer_key"])
    known = pd.read_parquet(tables / "dim_customers.parquet").set_index("customer_key")
    by_customer = lines[lines["customer_key"].isin(known.index)].groupby("customer_key")
    report = jobs.customer_report(spark, str(tables), date(2026, 1, 1)).where("customer_key is not null").toPandas().set_index("customer_key").sort_index()
    month = lambda days: pd.to_datetime(days).dt.year * 12 + pd.to_datetime(days).dt.month
    first, last = by_customer["order_date"].min(), by_customer["order_date"].max()
    expected = {
        "total_sales": by_customer["sales_amount"].sum(min_count=1), "total_quantity": by_customer["quantity"].sum(min_count=1),
        "total_orders": by_customer["order_number"].nunique(), "total_products": by_customer["product_key"].nunique(),
        "recency": 2026 * 12 + 1 - month(last), "lifespan": month(last) - month(first)}
    for name, values in expected.items():
        assert report[name].astype(float).equals(values.sort_index().astype(float).rename(name)), name


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_are_exact_on_many_rows(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(300_000).select("id", (F.xxhash64("id") % 1000).alias("value"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
        ranked = rank_with_running_sum(rows, [F.col("value").desc(), F.col("id").asc()], "value", partitions=16)
        assert tuple(ranked.select(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()) == (300_000, 1, 300_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_customer_reports_of_two_days_stay_readable_and_show_segment_changes(spark, data_root):
    tables = f"{data_root}/sf0.001"
    changes = {r["customer_key"]: r for r in jobs.customer_report_changes(spark, tables, date(2025, 12, 1), date(2026, 1, 1)).collect()}
    before, after = ({r["customer_key"]: r for r in published(spark, f"report_customers_{day}").collect()}
                     for day in ("20251201", "20260101"))
    moved = {k for k, r in after.items() if k is not None and (k not in before or before[k]["customer_segment"] != r["customer_segment"])}
    assert set(changes) == moved
    for key, row in changes.items():
        old = before.get(key)
        assert row["from_segment"] == (old and old["customer_segment"])
        assert row["to_segment"] == after[key]["customer_segment"]
        assert row["sales_change"] == (after[key]["total_sales"] or 0) - ((old and old["total_sales"]) or 0)

    jobs.customer_report_changes(spark, tables, date(2025, 11, 1), date(2026, 1, 1))
    assert published(spark, "report_customers_20251201").count() == len(before)
