"""Physical plans stay JVM-side, avoid all-pairs joins and read only what they need."""

from __future__ import annotations

import contextlib
import io
import re
from datetime import date

import pytest

from ledgerlens import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")

BATCH_QUERIES = [
    "sales_by_month", "sales_by_year", "cumulative_sales", "product_yearly_performance", "category_share",
    "product_cost_segments", "customer_segments", "product_share", "customer_yearly_performance",
    "product_order_performance", "customer_purchase_gaps", "product_sale_gaps", "sales_by_day",
    "month_over_month_growth", "moving_average_sales", "weekday_sales", "late_arrivals", "shipping_lead_time",
    "category_monthly_trend", "subcategory_share", "country_share", "category_rollup", "sales_pivot_category_year",
    "cost_band_sales", "product_abc_classes", "top_products_per_category", "customer_spending", "top_customers",
    "pareto_customers", "rfm_scores", "dormant_customers", "segment_migration", "customer_cohort_retention",
    "new_vs_returning_customers", "repeat_purchase_rate", "first_purchase_category",
    "possible_duplicate_customers", "age_group_sales", "product_lifecycle", "order_summary",
    "basket_size_distribution", "product_pairs", "frequent_product_sets", "category_crossover",
    "orphan_key_report", "price_consistency", "product_margin", "customer_dim_history", "customer_dim_upsert",
    "approx_customers_by_month", "approx_order_value_quantiles", "approx_top_products",
    "category_share_by_year", "order_fulfilment_by_product", "customer_report_monthly",
    "category_return_rates", "order_value_bands",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_or_all_pairs_operators(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plan contains {op}"


def _fact_scans(text: str) -> list[str]:
    return re.findall(r"Location: InMemoryFileIndex \[[^\]]*fact_sales[^\]]*\]\n(?:.*\n)*?ReadSchema: (.*)", text)


def test_monthly_trend_reads_four_columns_and_pushes_the_date_filter(spark, data_root):
    text = plan_text(jobs.sales_by_month(spark, f"{data_root}/sf0.001"))
    schemas = _fact_scans(text)
    assert schemas == ["struct<customer_key:bigint,order_date:date,sales_amount:bigint,quantity:bigint>"]
    assert "PushedFilters: [IsNotNull(order_date)]" in text


def test_shares_take_the_total_as_a_subquery_not_a_single_partition_window(spark, data_root):
    text = plan_text(jobs.product_share(spark, f"{data_root}/sf0.001"))
    main, _, subqueries = text.partition("===== Subqueries =====")
    assert "Subquery" in main and subqueries
    # Only the subquery's final sum of per-task partial sums gathers into one partition.
    assert "SinglePartition" not in main
    assert "Window" not in main


@pytest.mark.parametrize("name", ["product_pairs", "frequent_product_sets"])
def test_basket_mining_reads_stored_baskets_not_the_fact_table(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert _fact_scans(text) == []
    assert "Scan ExistingRDD" in text


def test_sales_cube_expands_no_orders(spark, data_root):
    """Only sums go through the cube; with order numbers in it, each task's hash table held them in all combinations."""
    plan = jobs.dashboard_sales_cube(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert [line for line in plan.splitlines() if "Expand" in line and "order_number" in line] == []
