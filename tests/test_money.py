"""Amounts with cents, unknown spend and the reporting day, on small tables worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from ledgerlens import jobs
from ledgerlens.plans import  trends
from ledgerlens.sources.tables import DIM_CUSTOMERS, DIM_PRODUCTS

LINE = "order_number string, product_key bigint, customer_key bigint, order_date date, sales_amount {}, quantity bigint, product_name string"


def lines(spark, kind, amounts):
    """Lines of one customer and product: two in January 2024, the rest in March 2025."""
    days = [date(2024, 1, 5), date(2024, 1, 9), *[date(2025, 3, 1)] * 9]
    rows = [(f"SO{i}", 1, 1, day, amount, 1, "pen") for i, (day, amount) in enumerate(zip(days, amounts))]
    return spark.createDataFrame(rows, LINE.format(kind))


@pytest.fixture
def dims(spark):
    customer = (1, 1, "CN1", "Ann", None, None, None, None, date(1990, 5, 5), None)
    product = (1, 1, "P1", "pen", "office", None, None, 3, None)
    return spark.createDataFrame([customer], DIM_CUSTOMERS), spark.createDataFrame([product], DIM_PRODUCTS)


def test_returns_round_away_from_zero(spark):
    sales = lines(spark, "decimal(28,2)", [Decimal("-10.01"), Decimal("-10.02")])
    assert str(trends.cumulative_sales(sales).first()["average_sales"]) == "-10.02"


def test_reports_follow_today(spark, data_root):
    oldest = jobs.customer_report(spark, f"{data_root}/sf0.001").agg({"recency": "min"}).first()[0]
    given = jobs.customer_report(spark, f"{data_root}/sf0.001", date(2026, 1, 1)).agg({"recency": "min"}).first()[0]
    today = date.today()
    assert oldest - given == today.year * 12 + today.month - 2026 * 12 - 1
