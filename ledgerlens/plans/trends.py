"""Sales over time: period trends, running totals, growth, moving averages.

All of these read only the fact table. Each aggregates order lines by a calendar period
first; Spark's partial aggregation collapses each task's lines to one row per period (and,
for distinct counts, per period and key) before the shuffle, so the shuffled volume is
bounded by periods x keys rather than by lines. Windows then run over the aggregated
periods, which number in the hundreds or thousands however large the fact table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    days_between,
    has_cents,
    mean,
    month_start,
    period_start,
    ratio,
    safe_ratio,
    year_of,
)

def _dated():
    return F.col("order_date").isNotNull()


def sales_trend(sales: DataFrame, grain: str = "month") -> DataFrame:
    """Total sales, distinct customers and total quantity per calendar period with dated sales.

    ``order_date`` in the output is the first day of the period. Customers are counted on
    the fact's own key, so lines of customers missing from the dimension count too.
    Distinct counts do not add up, so the yearly trend is computed from the lines, not
    from the monthly one.
    """
    return (sales.where(_dated())
            .groupBy(period_start("order_date", grain).alias("order_date"))
            .agg(F.sum("sales_amount").alias("total_sales"),
                 F.count_distinct("customer_key").alias("total_customers"),
                 F.sum("quantity").alias("total_quantity"))
            .orderBy("order_date"))


def daily_sales(sales: DataFrame) -> DataFrame:
    """Per order day: sales, distinct customers, distinct orders and quantity."""
    return (sales.where(_dated())
            .groupBy("order_date")
            .agg(F.sum("sales_amount").alias("total_sales"),
                 F.count_distinct("customer_key").alias("total_customers"),
                 F.count_distinct("order_number").alias("total_orders"),
                 F.sum("quantity").alias("total_quantity"))
            .orderBy("order_date"))


def cumulative_sales(sales: DataFrame, reset: str | None = "year") -> DataFrame:
    """Monthly sales with a running total and a running mean of the monthly mean sale.

    ``average_sales`` is the month's mean sale, ``rolling_average`` the mean of those monthly
    means, each month weighing one. Means of whole amounts truncate toward zero; those of amounts
    with cents are rounded to the cent.
    With ``reset="year"`` both running values restart each January; with ``reset=None``
    they run from the first month. The monthly table has one row per month, so the
    unpartitioned window of the all-time variant sorts a few hundred rows.
    """
    cents = has_cents(sales)
    monthly = (sales.where(_dated())
               .groupBy(month_start("order_date").alias("order_date"))
               .agg(F.sum("sales_amount").alias("total_sales"),
                    mean("sales_amount", cents).alias("average_sales")))
    if reset == "year":
        base = Window.partitionBy(F.year("order_date"))
    elif reset is None:
        base = Window.partitionBy()
    else:
        raise ValueError("reset must be 'year' or None")
    upto = base.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly
            .select("order_date", "total_sales",
                    F.sum("total_sales").over(upto).alias("rolling_total_sales"),
                    "average_sales",
                    ratio(F.sum("average_sales").over(upto), F.count("average_sales").over(upto), cents)
                    .alias("rolling_average"))
            .orderBy("order_date"))


def month_over_month_growth(sales: DataFrame) -> DataFrame:
    """Monthly sales against the previous calendar month and the same month a year earlier.

    The comparison months are found by calendar arithmetic and an equi-join on the month,
    not by ``lag``, so a month without sales yields null rather than an older month.
    """
    monthly = (sales.where(_dated())
               .groupBy(month_start("order_date").alias("order_month"))
               .agg(F.sum("sales_amount").alias("total_sales")))
    prev_m = monthly.select(F.add_months("order_month", 1).alias("order_month"),
                            F.col("total_sales").alias("prev_month_sales"))
    prev_y = monthly.select(F.add_months("order_month", 12).alias("order_month"),
                            F.col("total_sales").alias("prev_year_sales"))
    joined = monthly.join(prev_m, "order_month", "left").join(prev_y, "order_month", "left")
    return (joined.select(
        "order_month", "total_sales", "prev_month_sales",
        safe_ratio(F.col("total_sales") - F.col("prev_month_sales"), F.col("prev_month_sales")).alias("mom_growth"),
        "prev_year_sales",
        safe_ratio(F.col("total_sales") - F.col("prev_year_sales"), F.col("prev_year_sales")).alias("yoy_growth"))
        .orderBy("order_month"))


def moving_average_sales(sales: DataFrame, short_days: int = 7, long_days: int = 28) -> DataFrame:
    """Daily sales with trailing moving averages over calendar days.

    Days without sales count as 0, so the windows are ranges over the day number rather
    than row counts, and the sums are divided by the full window length.
    """
    daily = (sales.where(_dated())
             .groupBy("order_date")
             .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("total_sales"))
             .withColumn("__day", F.unix_date("order_date").cast("long")))
    short = Window.orderBy("__day").rangeBetween(-(short_days - 1), 0)
    long_ = Window.orderBy("__day").rangeBetween(-(long_days - 1), 0)
    return (daily.select(
        "order_date", "total_sales",
        (F.sum("total_sales").over(short) / F.lit(float(short_days))).alias("ma_7"),
        (F.sum("total_sales").over(long_) / F.lit(float(long_days))).alias("ma_28"))
        .orderBy("order_date"))


def weekday_sales(sales: DataFrame) -> DataFrame:
    """Sales, orders and selling days per year and ISO weekday (1 = Monday .. 7 = Sunday)."""
    dated = sales.where(_dated())
    return (dated
            .groupBy(year_of("order_date").alias("order_year"),
                     (F.weekday("order_date") + 1).cast("int").alias("weekday"))
            .agg(F.sum("sales_amount").alias("total_sales"),
                 F.count_distinct("order_number").alias("total_orders"),
                 F.count_distinct("order_date").alias("days"))
            .withColumn("avg_daily_sales", safe_ratio("total_sales", "days"))
            .orderBy("order_year", "weekday"))


def late_arrivals(sales: DataFrame, late_after_days: int = 7) -> DataFrame:
    """How late lines reach the analytics layer, per order month."""
    dated = (sales.where(_dated())
             .select(month_start("order_date").alias("order_month"),
                     days_between("order_date", F.to_date("loaded_at")).alias("delay_days"),
                     F.to_date("loaded_at").alias("load_date")))
    after_next = F.col("load_date") > F.last_day(F.add_months("order_month", 1))
    return (dated.groupBy("order_month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("delay_days") > late_after_days, 1)).alias("late_lines"),
                 F.max("delay_days").alias("max_delay_days"),
                 F.count(F.when(after_next, 1)).alias("lines_after_next_month"))
            .select("order_month", "lines", "late_lines",
                    safe_ratio("late_lines", "lines").alias("late_share"),
                    "max_delay_days", "lines_after_next_month")
            .orderBy("order_month"))


def shipping_lead_time(sales: DataFrame) -> DataFrame:
    """Order-to-shipment days per order month, with late and impossible shipments.

    Lines are first reduced to one row per order (its earliest dates), then grouped by month.
    """
    orders = (sales.where(F.col("order_number").isNotNull())
              .groupBy("order_number")
              .agg(F.min("order_date").alias("order_date"),
                   F.min("shipping_date").alias("shipping_date"),
                   F.min("due_date").alias("due_date"))
              .where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
              .withColumn("lead_days", days_between("order_date", "shipping_date")))
    return (orders.groupBy(month_start("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("lead_days").alias("avg_lead_days"),
                 F.max("lead_days").alias("max_lead_days"),
                 F.count(F.when(F.col("shipping_date") > F.col("due_date"), 1)).alias("shipped_after_due"),
                 F.count(F.when(F.col("lead_days") < 0, 1)).alias("shipped_before_order"))
            .orderBy("order_month"))


def order_fulfilment_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product: shipped lines, order-to-shipment days and late shipments.

    Counts lines whose order and shipping dates are both known. A line is late when it
    shipped after its due date and shipped early when before its order date. Lines are
    aggregated per product key first (partial aggregation absorbs best sellers), then the
    product's name and category are attached; lines of products missing from the
    dimension are left out.
    """
    shipped = (sales.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull()
                           & F.col("product_key").isNotNull())
               .select("product_key", "shipping_date", "due_date",
                       days_between("order_date", "shipping_date").alias("lead_days")))
    per_product = (shipped.groupBy("product_key")
                   .agg(F.count(F.lit(1)).alias("shipped_lines"),
                        F.avg("lead_days").alias("avg_lead_days"),
                        F.max("lead_days").alias("max_lead_days"),
                        F.count(F.when(F.col("shipping_date") > F.col("due_date"), 1)).alias("late_lines"),
                        F.count(F.when(F.col("lead_days") < 0, 1)).alias("shipped_before_order")))
    dim = products.select("product_key", "product_name", "category")
    return (per_product.join(dim, "product_key", "inner")
            .select("product_key", "product_name", "category", "shipped_lines", "avg_lead_days", "max_lead_days",
                    "late_lines", safe_ratio("late_lines", "shipped_lines").alias("late_share"),
                    "shipped_before_order")
            .orderBy("product_key"))


def category_monthly_trend(lines: DataFrame) -> DataFrame:
    """Monthly sales, distinct customers (fact key) and quantity per product category.

    ``lines`` are order lines joined to products; unknown products and null categories
    form the null category, so the categories of a month add up to the monthly trend.
    """
    return (lines.where(_dated())
            .groupBy("category", month_start("order_date").alias("order_month"))
            .agg(F.sum("sales_amount").alias("total_sales"),
                 F.count_distinct("customer_key").alias("total_customers"),
                 F.sum("quantity").alias("total_quantity"))
            .orderBy(F.col("category").asc_nulls_first(), "order_month"))


def approx_customers_by_month(sales: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct customers per month with a HyperLogLog++ sketch.

    Each task keeps one fixed-size sketch per month, so no (month, customer) pairs are
    shuffled; the estimate's relative standard deviation is ``relative_error``.
    """
    return (sales.where(_dated())
            .groupBy(month_start("order_date").alias("order_month"))
            .agg(F.approx_count_distinct("customer_key", rsd=relative_error).cast("long").alias("approx_customers"))
            .orderBy("order_month"))


def reported_sales_revisions(sales: DataFrame) -> DataFrame:
    """What a report at the end of each load month showed for each order month.

    Lines are summed per pair of months first, so the windows only see a few rows per order
    month. ``final_share`` compares a reported total with that of the last load month.
    """
    loads = (sales.where(F.col("order_date").isNotNull())
             .groupBy(month_start("order_date").alias("order_month"),
                      month_start(F.to_date("loaded_at")).alias("load_month"))
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("sales_change")))
    month = Window.partitionBy("order_month")
    final = F.sum("sales_change").over(month)
    return (loads.withColumn("reported_sales", F.sum("sales_change").over(month.orderBy("load_month")))
            .withColumn("final_share", safe_ratio("reported_sales", final))
            .orderBy("order_month", "load_month"))


# ---------------------------------------------------------------------------- reference SQL
# Plain SQL statements of the same results over views named after the input tables, used
# by the tests to check the DataFrame plans with an independent engine (DuckDB dialect).

def _trend_sql(unit: str) -> str:
    return f"""
SELECT CAST(date_trunc('{unit}', order_date) AS DATE) AS order_date,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


SALES_BY_MONTH_SQL = _trend_sql("month")
SALES_BY_QUARTER_SQL = _trend_sql("quarter")
SALES_BY_YEAR_SQL = _trend_sql("year")

SALES_BY_DAY_SQL = """
SELECT order_date,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT customer_key) AS total_customers,
       count(DISTINCT order_number) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def _cumulative_sql(partition: str) -> str:
    return f"""
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales,
         CAST(CASE WHEN count(sales_amount) > 0 THEN sum(sales_amount) // count(sales_amount) END AS BIGINT)
           AS average_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER w AS BIGINT) AS rolling_total_sales,
       average_sales,
       CAST(CASE WHEN count(average_sales) OVER w > 0
                 THEN sum(average_sales) OVER w // count(average_sales) OVER w END AS BIGINT) AS rolling_average
FROM m
WINDOW w AS ({partition} ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY order_date
"""


CUMULATIVE_SALES_SQL = _cumulative_sql("PARTITION BY year(order_date)")
CUMULATIVE_SALES_ALL_TIME_SQL = _cumulative_sql("")

MONTH_OVER_MONTH_GROWTH_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT m.order_month, m.total_sales,
       p.total_sales AS prev_month_sales,
       CASE WHEN p.total_sales <> 0 THEN (m.total_sales - p.total_sales)::DOUBLE / p.total_sales END AS mom_growth,
       y.total_sales AS prev_year_sales,
       CASE WHEN y.total_sales <> 0 THEN (m.total_sales - y.total_sales)::DOUBLE / y.total_sales END AS yoy_growth
FROM m
LEFT JOIN m p ON p.order_month = CAST(m.order_month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN m y ON y.order_month = CAST(m.order_month - INTERVAL 12 MONTH AS DATE)
ORDER BY m.order_month
"""

MOVING_AVERAGE_SALES_SQL = """
WITH d AS (
  SELECT order_date, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT order_date, total_sales,
       (SELECT sum(e.total_sales) FROM d e
         WHERE e.order_date BETWEEN d.order_date - INTERVAL 6 DAY AND d.order_date) / 7.0 AS ma_7,
       (SELECT sum(e.total_sales) FROM d e
         WHERE e.order_date BETWEEN d.order_date - INTERVAL 27 DAY AND d.order_date) / 28.0 AS ma_28
FROM d ORDER BY order_date
"""

WEEKDAY_SALES_SQL = """
SELECT CAST(year(order_date) AS BIGINT) AS order_year,
       CAST(isodow(order_date) AS INTEGER) AS weekday,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT order_number) AS total_orders,
       count(DISTINCT order_date) AS days,
       sum(sales_amount)::DOUBLE / count(DISTINCT order_date) AS avg_daily_sales
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         date_diff('day', order_date, CAST(loaded_at AS DATE)) AS delay_days,
         CAST(loaded_at AS DATE) AS load_date
  FROM fact_sales WHERE order_date IS NOT NULL)
SELECT order_month,
       count(*) AS lines,
       count(*) FILTER (WHERE delay_days > 7) AS late_lines,
       (count(*) FILTER (WHERE delay_days > 7))::DOUBLE / count(*) AS late_share,
       CAST(max(delay_days) AS BIGINT) AS max_delay_days,
       count(*) FILTER (WHERE load_date > last_day(order_month + INTERVAL 1 MONTH)) AS lines_after_next_month
FROM d GROUP BY 1 ORDER BY 1
"""

SHIPPING_LEAD_TIME_SQL = """
WITH o AS (
  SELECT order_number, min(order_date) AS order_date, min(shipping_date) AS shipping_date,
         min(due_date) AS due_date
  FROM fact_sales WHERE order_number IS NOT NULL GROUP BY 1),
k AS (
  SELECT *, date_diff('day', order_date, shipping_date) AS lead_days FROM o
  WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       count(*) AS orders,
       avg(lead_days)::DOUBLE AS avg_lead_days,
       CAST(max(lead_days) AS BIGINT) AS max_lead_days,
       count(*) FILTER (WHERE shipping_date > due_date) AS shipped_after_due,
       count(*) FILTER (WHERE lead_days < 0) AS shipped_before_order
FROM k GROUP BY 1 ORDER BY 1
"""

ORDER_FULFILMENT_BY_PRODUCT_SQL = """
WITH k AS (
  SELECT product_key, shipping_date, due_date, date_diff('day', order_date, shipping_date) AS lead_days
  FROM fact_sales
  WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL AND product_key IS NOT NULL),
g AS (
  SELECT product_key, count(*) AS shipped_lines, avg(lead_days)::DOUBLE AS avg_lead_days,
         CAST(max(lead_days) AS BIGINT) AS max_lead_days,
         count(*) FILTER (WHERE shipping_date > due_date) AS late_lines,
         count(*) FILTER (WHERE lead_days < 0) AS shipped_before_order
  FROM k GROUP BY 1)
SELECT g.product_key, p.product_name, p.category, shipped_lines, avg_lead_days, max_lead_days, late_lines,
       late_lines::DOUBLE / shipped_lines AS late_share, shipped_before_order
FROM g JOIN dim_products p ON g.product_key = p.product_key
ORDER BY 1
"""

CATEGORY_MONTHLY_TREND_SQL = """
SELECT p.category, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT f.customer_key) AS total_customers,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""

REPORTED_SALES_REVISIONS_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         CAST(date_trunc('month', loaded_at) AS DATE) AS load_month, coalesce(sales_amount, 0) AS amount
  FROM fact_sales WHERE order_date IS NOT NULL),
k AS (SELECT DISTINCT order_month, load_month FROM m)
SELECT k.order_month, k.load_month,
       count(*) FILTER (m.load_month = k.load_month) AS lines,
       coalesce(sum(amount) FILTER (m.load_month = k.load_month), 0)::BIGINT AS sales_change,
       coalesce(sum(amount) FILTER (m.load_month <= k.load_month), 0)::BIGINT AS reported_sales,
       sum(amount) FILTER (m.load_month <= k.load_month) / nullif(sum(amount), 0)::DOUBLE AS final_share
FROM k JOIN m ON m.order_month = k.order_month
GROUP BY 1, 2 ORDER BY 1, 2
"""
