"""Customers of any range of days, counted from stored summaries of each day.

A day's summary is a sketch of its customers, of a fixed size at most. Sketches of several days unite without
counting anybody twice, and can be intersected, so no question about a range of days reads order lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import quarter_start

#: Logarithm of the customers that a sketch keeps: estimates are off by under 1 % of the customers involved, typically.
SKETCH_SIZE = 14

SUMMARY = "day date, customers binary"


def summarise_days(sales: DataFrame) -> DataFrame:
    """``day`` and a sketch of the ``customers`` who ordered on it."""
    return (sales.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
            .groupBy(F.col("order_date").alias("day")).agg(F.theta_sketch_agg("customer_key", SKETCH_SIZE).alias("customers")))


def _number(sketch: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")


def _united(days: DataFrame, first, last) -> DataFrame:
    return days.where(F.col("day").between(F.lit(first), F.lit(last))).agg(F.theta_union_agg("customers", SKETCH_SIZE).alias("customers"))


def customers_between(days: DataFrame, first, last) -> int:
    """About how many customers ordered from day ``first`` to day ``last``."""
    return _united(days, first, last).select(_number(F.col("customers"))).first()[0]


def customers_in_both(days: DataFrame, one: tuple, other: tuple) -> int:
    """About how many customers ordered in both of two ranges of days."""
    pair = _united(days, *one).crossJoin(_united(days, *other).withColumnRenamed("customers", "others"))  # one row each
    return pair.select(_number(F.theta_intersection("customers", "others"))).first()[0]


def customers_by_quarters(days: DataFrame) -> DataFrame:
    """For each pair of quarters: customers of the whole time from one to the other, and of both quarters.

    Works on one sketch per quarter, so the pairs are as many as the calendar gives.
    """
    quarters = days.groupBy(quarter_start("day").alias("quarter")).agg(F.theta_union_agg("customers", SKETCH_SIZE).alias("customers"))
    one = quarters.select(F.col("quarter").alias("first_quarter"), F.col("customers").alias("first_customers"))
    other = quarters.select(F.col("quarter").alias("last_quarter"), F.col("customers").alias("last_customers"))
    both = one.join(other, F.col("first_quarter") <= F.col("last_quarter")).select(
        "first_quarter", "last_quarter", _number(F.theta_intersection("first_customers", "last_customers")).alias("customers_both"))
    ranges = both.select("first_quarter", "last_quarter")
    whole = (ranges.join(quarters, F.col("quarter").between(F.col("first_quarter"), F.col("last_quarter")))
             .groupBy("first_quarter", "last_quarter").agg(F.theta_union_agg("customers", SKETCH_SIZE).alias("customers"))
             .select("first_quarter", "last_quarter", _number(F.col("customers")).alias("customers_any")))
    return whole.join(both, ["first_quarter", "last_quarter"]).select("first_quarter", "last_quarter", "customers_any", "customers_both").orderBy("first_quarter", "last_quarter")


# ---------------------------------------------------------------------------- reference SQL
# The exact numbers that the sketches estimate (DuckDB dialect).

CUSTOMERS_BY_QUARTERS_SQL = """
WITH d AS (SELECT DISTINCT CAST(date_trunc('quarter', order_date) AS DATE) AS q, customer_key AS c
           FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
q AS (SELECT DISTINCT q FROM d), p AS (SELECT a.q AS a, b.q AS b FROM q a JOIN q b ON a.q <= b.q)
SELECT a AS first_quarter, b AS last_quarter, count(DISTINCT c) AS customers_any,
       (SELECT count(*) FROM d x JOIN d y ON x.c = y.c WHERE x.q = a AND y.q = b) AS customers_both
FROM p JOIN d ON q BETWEEN a AND b GROUP BY a, b ORDER BY a, b
"""
