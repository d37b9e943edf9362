"""Hand-worked results on a twelve-line fixture that exercises the semantic traps.

The rows are made up for the test. They cover: a birthday on 31 December (age counts year
boundaries), 12 month boundaries in 11 elapsed months, a mean ending in .5, negative and
zero amounts (truncation toward zero), a null amount, a null name part, a null birth date,
orphan product and customer keys (one merged unknown group), a null customer key, an
undated line, two products sharing a name, band edges at 100, 500 and 1000, unsold products
and a null cost.
"""

from __future__ import annotations

from datetime import date

import pytest

from ledgerlens.operators.joins import with_customers, with_products
from ledgerlens.plans import comparisons, segments, trends
from ledgerlens.sources.tables import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES

AS_OF = date(2022, 1, 15)
D = date


@pytest.fixture(scope="module")
def tables(spark):
    customers = [
        (1, 101, "C1", "Ada", "Lee", None, None, None, D(2002, 12, 31), D(2019, 1, 1)),
        (2, 102, "C2", "Bo", None, None, None, None, D(2003, 1, 1), D(2019, 1, 1)),
        (3, 103, "C3", "Cy", "Ng", None, None, None, None, D(2019, 1, 1)),
        (4, 104, "C4", "Di", "Oz", None, None, None, D(1973, 6, 1), D(2019, 1, 1)),
        (5, 105, "C5", "Ed", "Po", None, None, None, D(1992, 6, 1), D(2019, 1, 1)),
        (6, 106, "C6", "Fa", "Qi", None, None, None, D(1972, 6, 1), D(2019, 1, 1)),
    ]
    products = [
        (10, 110, "P10", "Alpha", "A", "A1", None, 1000, None),
        (11, 111, "P11", "Alpha", "A", "A1", None, 500, None),
        (12, 112, "P12", "Beta", "B", "B1", None, 100, None),
        (13, 113, "P13", "Gamma", "C", "C1", None, 99, None),
        (14, 114, "P14", "Delta", "C", "C1", None, None, None),
        (15, 115, "P15", "Omega", "C", "C2", None, 1001, None),
    ]
    lines = [
        ("1", 10, 1, D(2020, 1, 31), 25000, 2), ("1", 12, 1, D(2020, 1, 31), 101, 1),
        ("2", 10, 1, D(2021, 1, 1), 25001, 2), ("3", 12, 2, D(2020, 2, 10), 2000, 5),
        ("4", 12, 2, D(2021, 2, 10), 3000, 5), ("5", 11, 3, D(2020, 4, 5), 10000, 1),
        ("6", 13, 4, D(2019, 12, 31), -7, 1), ("7", 13, 4, D(2019, 12, 31), 0, 1),
        ("8", 13, 4, D(2021, 2, 20), None, 1), ("9", 99, 98, D(2021, 2, 11), 3300, 1),
        ("10", 97, None, D(2021, 3, 1), 200, 1), ("11", 12, 5, None, 1500, 3),
    ]
    fact = [(o, p, c, d, None, None, s, q, 0, None) for o, p, c, d, s, q in lines]
    return (spark.createDataFrame(fact, FACT_SALES), spark.createDataFrame(customers, DIM_CUSTOMERS),
            spark.createDataFrame(products, DIM_PRODUCTS))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_trend(tables):
    sales, _, _ = tables
    assert rows(trends.sales_trend(sales, "month")) == [
        (D(2019, 12, 1), -7, 1, 2), (D(2020, 1, 1), 25101, 1, 3), (D(2020, 2, 1), 2000, 1, 5),
        (D(2020, 4, 1), 10000, 1, 1), (D(2021, 1, 1), 25001, 1, 2), (D(2021, 2, 1), 6300, 3, 7),
        (D(2021, 3, 1), 200, 0, 1)]


def test_yearly_trend(tables):
    sales, _, _ = tables
    assert rows(trends.sales_trend(sales, "year")) == [
        (D(2019, 1, 1), -7, 1, 2), (D(2020, 1, 1), 37101, 3, 9), (D(2021, 1, 1), 31501, 4, 10)]


def test_cumulative(tables):
    sales, _, _ = tables
    assert rows(trends.cumulative_sales(sales)) == [
        (D(2019, 12, 1), -7, -7, -3, -3), (D(2020, 1, 1), 25101, 25101, 12550, 12550),
        (D(2020, 2, 1), 2000, 27101, 2000, 7275), (D(2020, 4, 1), 10000, 37101, 10000, 8183),
        (D(2021, 1, 1), 25001, 25001, 25001, 25001), (D(2021, 2, 1), 6300, 31301, 3150, 14075),
        (D(2021, 3, 1), 200, 31501, 200, 9450)]


def test_yearly_product_performance(tables):
    sales, _, products = tables
    assert rows(comparisons.yearly_performance(with_products(sales, products))) == [
        (2021, None, 3500, 3500, 0, "avg", None, None, "no change"),
        (2020, "Alpha", 35000, 30000, 5000, "above average", None, None, "no change"),
        (2021, "Alpha", 25001, 30000, -4999, "below average", 35000, -9999, "decrease"),
        (2020, "Beta", 2101, 2550, -449, "below average", None, None, "no change"),
        (2021, "Beta", 3000, 2550, 450, "above average", 2101, 899, "increase"),
        (2019, "Gamma", -7, -7, 0, "avg", None, None, "no change"),
        (2021, "Gamma", None, -7, None, "avg", -7, None, "no change")]


def test_category_share_in_numeric_order(tables):
    sales, _, products = tables
    assert rows(comparisons.part_to_whole(with_products(sales, products), "category")) == [
        ("A", 60001, 70095, "85.6%"), ("B", 6601, 70095, "9.42%"), (None, 3500, 70095, "4.99%"),
        ("C", -7, 70095, "-0.01%")]


def test_cost_segments(tables):
    _, _, products = tables
    assert rows(segments.product_cost_segments(products)) == [
        ("100-500", 2), ("above 1000", 2), ("500-1000", 1), ("below 100", 1)]


def test_customer_segments(tables):
    sales, customers, _ = tables
    assert sorted(rows(segments.customer_segments(sales, customers))) == [("New", 2), ("Regular", 2), ("VIP", 1)]


def test_customer_lines_keep_dimension_key(tables):
    sales, customers, _ = tables
    joined = with_customers(sales, customers)
    assert joined.count() == 12
    assert joined.where("customer_key IS NULL").count() == 2
