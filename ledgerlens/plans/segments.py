"""Segmentation and ranking of customers and products.

Where every measure is decomposable (sums, minima, maxima), lines are summed per *fact*
key first and only that one-row-per-key result meets the dimension: the join then moves
one row per key instead of every line, and partial aggregation has already absorbed any
very large customer. Unmatched keys are merged into the single null-key group afterwards,
which is exact because the merged measures add up.

Global rankings (ABC classes, Pareto curve, RFM quintiles) use the distributed running
sum in ``operators.ranking`` instead of an unpartitioned window.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    SEGMENT_LABELS,
    cost_band,
    customer_segment,
    days_between,
    full_name,
    month_boundaries,
    safe_ratio,
)
from ledgerlens.operators.materialize import materialize
from ledgerlens.operators.ranking import grand_total, ntile_of_rank, rank_with_running_sum, row_total, top_k_per_group

# ---------------------------------------------------------------------------- products


def product_cost_segments(products: DataFrame, bounds=(100, 500, 1000)) -> DataFrame:
    """Number of catalogue products per unit-cost band; every product counts, sold or not."""
    return (products.groupBy(cost_band("cost", bounds).alias("cost_range"))
            .agg(F.count("product_key").alias("total_products"))
            .orderBy(F.desc("total_products"), "cost_range"))


def _per_product(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("product_key")
            .agg(F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity")))


def cost_band_sales(sales: DataFrame, products: DataFrame, bounds=(100, 500, 1000)) -> DataFrame:
    """Sales, quantity and products sold per unit-cost band (lines of unknown products left out)."""
    per_product = _per_product(sales).where(F.col("product_key").isNotNull())
    joined = per_product.join(products.select("product_key", "cost"), "product_key", "inner")
    return (joined.groupBy(cost_band("cost", bounds).alias("cost_range"))
            .agg(F.sum("total_sales").alias("total_sales"),
                 F.sum("total_quantity").alias("total_quantity"),
                 F.count("product_key").alias("products_sold"))
            .orderBy("cost_range"))


def product_abc_classes(sales: DataFrame, products: DataFrame, a_share: int = 80, b_share: int = 95) -> DataFrame:
    """Class A, B or C per catalogue product by cumulative contribution to total sales.

    Products are ranked by sales (descending, then key). A product is ``A`` while the
    sales ranked before it are below ``a_share`` percent of the total, ``B`` below
    ``b_share`` percent, otherwise ``C``; with a non-positive total every product is ``C``.
    The thresholds are compared in exact integer arithmetic.
    """
    per_product = sales.groupBy("product_key").agg(F.sum("sales_amount").alias("__sales"))
    catalogue = (products.select("product_key")
                 .join(per_product, "product_key", "left")
                 .select("product_key", F.coalesce("__sales", F.lit(0)).cast("long").alias("total_sales")))
    ranked = rank_with_running_sum(catalogue, [F.col("total_sales").desc(), F.col("product_key").asc()],
                                   "total_sales", running_col="__running")
    total = grand_total(catalogue, "total_sales").cast("decimal(38,0)")
    before = (F.col("__running") - F.col("total_sales")).cast("decimal(38,0)") * 100
    positive = total > 0
    abc = (F.when(~positive | total.isNull(), F.lit("C"))
           .when(before < total * a_share, F.lit("A"))
           .when(before < total * b_share, F.lit("B"))
           .otherwise(F.lit("C")))
    share = F.when(positive, F.col("__running").cast("double") / total.cast("double"))
    return (ranked.select("product_key", "total_sales", share.alias("cumulative_share"), abc.alias("abc_class"))
            .orderBy("product_key"))


def top_products_per_category(sales: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling known products of each category (null category is a group)."""
    per_product = (sales.where(F.col("product_key").isNotNull())
                   .groupBy("product_key").agg(F.sum("sales_amount").alias("total_sales"))
                   .where(F.col("total_sales").isNotNull()))
    joined = per_product.join(products.select("product_key", "product_name", "category"), "product_key", "inner")
    top = top_k_per_group(joined, ["category"], [F.col("total_sales").desc(), F.col("product_key").asc()], k)
    return (top.select("category", "rank", "product_key", "product_name", "total_sales")
            .orderBy(F.col("category").asc_nulls_first(), "rank"))


# ---------------------------------------------------------------------------- customers


def customer_spending(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per dimension customer with sales: total spend, first and last order, lifespan in months.

    All lines count, undated ones included (they add to spend but not to the dates). Lines
    of unknown customers form one row with a null key.
    """
    per_key = (sales.groupBy("customer_key")
               .agg(F.sum("sales_amount").alias("total_sales"),
                    F.min("order_date").alias("first_order"),
                    F.max("order_date").alias("last_order")))
    known = customers.select(F.col("customer_key").alias("__dim_key"))
    resolved = per_key.join(known, per_key["customer_key"] == known["__dim_key"], "left")
    merged = (resolved.groupBy(F.col("__dim_key").alias("customer_key"))
              .agg(F.sum("total_sales").alias("total_sales"),
                   F.min("first_order").alias("first_order"),
                   F.max("last_order").alias("last_order")))
    return merged.select("customer_key", "total_sales", "first_order", "last_order",
                         month_boundaries("first_order", "last_order").alias("lifespan"))


def customer_segments(sales: DataFrame, customers: DataFrame, min_months: int = 12,
                      vip_spend: int = 5000) -> DataFrame:
    """Number of customers per segment (VIP, Regular, New).

    The group of unknown customers is classified like any other but not counted (its key
    is null), so a segment holding only that group shows 0.
    """
    spending = customer_spending(sales, customers)
    seg = customer_segment("lifespan", "total_sales", min_months=min_months, vip_spend=vip_spend,
                           labels=SEGMENT_LABELS)
    return (spending.groupBy(seg.alias("customer_segment"))
            .agg(F.count("customer_key").alias("total_customers"))
            .orderBy(F.desc("total_customers"), "customer_segment"))


def top_customers(sales: DataFrame, customers: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` known customers with the highest total spend, with their order counts.

    The dimension key is unique, so summing per fact key and then keeping keys found in
    the dimension is exact, distinct order counts included. ``orderBy().limit(k)`` runs as
    a per-task top-k merged in one task that holds at most ``k`` rows per input task.
    """
    per_key = (sales.where(F.col("customer_key").isNotNull())
               .groupBy("customer_key")
               .agg(F.sum("sales_amount").alias("total_sales"),
                    F.count_distinct("order_number").alias("total_orders"))
               .where(F.col("total_sales").isNotNull()))
    joined = per_key.join(customers.select("customer_key", "first_name", "last_name"), "customer_key", "inner")
    best = joined.orderBy(F.col("total_sales").desc(), F.col("customer_key").asc()).limit(k)
    # At most k rows remain, so numbering them in one window partition is bounded by k.
    w = Window.orderBy(F.col("total_sales").desc(), F.col("customer_key").asc())
    return best.select(F.row_number().over(w).cast("long").alias("rank"), "customer_key",
                       full_name("first_name", "last_name").alias("customer_name"),
                       "total_sales", "total_orders")


def pareto_customers(sales: DataFrame) -> DataFrame:
    """Customers ranked by spend with their cumulative share of all spend."""
    per_key = (sales.where(F.col("customer_key").isNotNull())
               .groupBy("customer_key")
               .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("total_sales")))
    ranked = rank_with_running_sum(per_key, [F.col("total_sales").desc(), F.col("customer_key").asc()],
                                   "total_sales", running_col="__running")
    total = grand_total(per_key, "total_sales")
    n = row_total(per_key)
    return (ranked.select("rank", "customer_key", "total_sales",
                          safe_ratio(F.col("__running"), total).alias("cumulative_share"),
                          (F.col("rank").cast("double") / n.cast("double")).alias("customer_share"))
            .orderBy("rank"))


def rfm_scores(sales: DataFrame, as_of: date, tiles: int = 5) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1..5 by quintile.

    Each measure is ranked over all customers (ties by key) with the distributed ranking,
    and the score is the quintile of the rank, larger groups first; higher is better, so
    recency is ranked from the oldest purchase to the most recent.
    """
    per_key = (sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
               .groupBy("customer_key")
               .agg(days_between(F.max("order_date"), F.lit(as_of)).alias("recency_days"),
                    F.count_distinct("order_number").alias("frequency"),
                    F.sum(F.coalesce("sales_amount", F.lit(0))).cast("long").alias("monetary")))
    per_key = materialize(per_key)  # read by three rankings and their joins
    n = row_total(per_key)

    def scored(order: list[Column], name: str) -> DataFrame:
        ranked = rank_with_running_sum(per_key.select("customer_key", "recency_days", "frequency", "monetary"),
                                       order, None, rank_col="__rank")
        return ranked.select("customer_key", ntile_of_rank(F.col("__rank"), n, tiles).alias(name))

    key = F.col("customer_key").asc()
    r = scored([F.col("recency_days").desc(), key], "r_score")
    f = scored([F.col("frequency").asc(), key], "f_score")
    m = scored([F.col("monetary").asc(), key], "m_score")
    out = per_key.join(r, "customer_key").join(f, "customer_key").join(m, "customer_key")
    return (out.select("customer_key", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
                       F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                F.col("m_score").cast("string")).alias("rfm"))
            .orderBy("customer_key"))


def dormant_customers(sales: DataFrame, customers: DataFrame, as_of: date, months: int = 6) -> DataFrame:
    """Known customers whose latest purchase is older than ``months`` before ``as_of``."""
    per_key = (sales.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
               .groupBy("customer_key")
               .agg(F.max("order_date").alias("last_order_date"),
                    F.sum("sales_amount").alias("total_sales"),
                    F.count_distinct("order_number").alias("total_orders")))
    cutoff = F.add_months(F.lit(as_of), -months)
    dormant = per_key.where((F.col("last_order_date") < cutoff) & (F.col("last_order_date") <= F.lit(as_of)))
    joined = dormant.join(customers.select("customer_key", "customer_number"), "customer_key", "inner")
    return (joined.select("customer_key", "customer_number", "last_order_date", "total_sales", "total_orders",
                          month_boundaries("last_order_date", F.lit(as_of)).alias("months_inactive"))
            .orderBy("customer_key"))


def segment_migration(sales: DataFrame, min_months: int = 12, vip_spend: int = 5000) -> DataFrame:
    """How many customers move between segments from one year end to the next.

    Lines are summed per customer and year, then accumulated over each customer's years
    (first and last purchase, running spend), giving the segment at the end of each year
    with purchases. A segment holds until the customer's next purchase year, so each
    customer's segments are spread over the years up to the last year in the data (a
    bounded number of calendar years per customer) and compared year on year.
    """
    dated = sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    yearly = (dated.groupBy("customer_key", F.year("order_date").alias("year"))
              .agg(F.min("order_date").alias("first_in_year"), F.max("order_date").alias("last_in_year"),
                   F.sum("sales_amount").alias("year_sales")))
    yearly = materialize(yearly)  # also tells which years there are
    w = Window.partitionBy("customer_key").orderBy("year")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = yearly.select(
        "customer_key", "year",
        F.min("first_in_year").over(upto).alias("first_order"),
        F.max("last_in_year").over(upto).alias("last_order"),
        F.sum("year_sales").over(upto).alias("spend"),
        F.lead("year").over(w).alias("next_year"))
    seg = customer_segment(month_boundaries("first_order", "last_order"), "spend", min_months=min_months,
                           vip_spend=vip_spend, labels=SEGMENT_LABELS)
    last_year = yearly.select(F.max("year")).scalar()
    held = cumulative.select(
        "customer_key", seg.alias("segment"),
        F.explode(F.sequence(F.col("year"), F.coalesce(F.col("next_year") - 1, last_year))).alias("year"))
    prev = held.select("customer_key", (F.col("year") + 1).alias("year"), F.col("segment").alias("from_segment"))
    years = yearly.select("year").distinct()
    prev_years = years.select((F.col("year") + 1).alias("year"))
    pairs = (held.join(prev, ["customer_key", "year"], "inner")
             .join(years, "year", "left_semi").join(prev_years, "year", "left_semi"))
    return (pairs.groupBy(F.col("year").cast("long").alias("year"), "from_segment",
                          F.col("segment").alias("to_segment"))
            .agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("year", "from_segment", "to_segment"))



# ---------------------------------------------------------------------------- reference SQL
# Plain SQL statements of the same results over views named after the input tables, used
# by the tests to check the DataFrame plans with an independent engine (DuckDB dialect).
# Statements that need a reporting day use 2026-01-01.

def _band_sql(cost: str) -> str:
    return (f"CASE WHEN {cost} < 100 THEN 'below 100' WHEN {cost} BETWEEN 100 AND 500 THEN '100-500' "
            f"WHEN {cost} > 500 AND {cost} <= 1000 THEN '500-1000' ELSE 'above 1000' END")


def _segment_sql(lifespan: str, spend: str) -> str:
    return (f"CASE WHEN {lifespan} >= 12 AND {spend} > 5000 THEN 'VIP' "
            f"WHEN {lifespan} >= 12 AND {spend} <= 5000 THEN 'Regular' ELSE 'New' END")


PRODUCT_COST_SEGMENTS_SQL = f"""
SELECT {_band_sql("cost")} AS cost_range, count(product_key) AS total_products
FROM dim_products GROUP BY 1 ORDER BY total_products DESC, cost_range
"""

COST_BAND_SALES_SQL = f"""
SELECT {_band_sql("p.cost")} AS cost_range,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT p.product_key) AS products_sold
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1 ORDER BY 1
"""

PRODUCT_ABC_CLASSES_SQL = """
WITH t AS (
  SELECT p.product_key, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales
  FROM dim_products p LEFT JOIN fact_sales f ON f.product_key = p.product_key GROUP BY 1),
r AS (
  SELECT *, sum(total_sales) OVER (ORDER BY total_sales DESC, product_key
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         sum(total_sales) OVER () AS overall
  FROM t)
SELECT product_key, total_sales,
       CASE WHEN overall > 0 THEN running::DOUBLE / overall END AS cumulative_share,
       CASE WHEN overall IS NULL OR overall <= 0 THEN 'C'
            WHEN (running - total_sales) * 100 < overall * 80 THEN 'A'
            WHEN (running - total_sales) * 100 < overall * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM r ORDER BY product_key
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH t AS (
  SELECT p.product_key, p.product_name, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY 1, 2, 3 HAVING sum(f.sales_amount) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_sales DESC, product_key) AS rank FROM t)
SELECT category, CAST(rank AS BIGINT) AS rank, product_key, product_name, total_sales
FROM r WHERE rank <= 10 ORDER BY category NULLS FIRST, rank
"""

CUSTOMER_SPENDING_SQL = """
SELECT c.customer_key, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       min(f.order_date) AS first_order, max(f.order_date) AS last_order,
       date_diff('month', min(f.order_date), max(f.order_date)) AS lifespan
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH s AS (
  SELECT c.customer_key, sum(f.sales_amount) AS total_sales,
         date_diff('month', min(f.order_date), max(f.order_date)) AS lifespan
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1)
SELECT {_segment_sql("lifespan", "total_sales")} AS customer_segment,
       count(customer_key) AS total_customers
FROM s GROUP BY 1 ORDER BY total_customers DESC, customer_segment
"""

TOP_CUSTOMERS_SQL = """
WITH t AS (
  SELECT c.customer_key, concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, '')) AS customer_name,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, count(DISTINCT f.order_number) AS total_orders
  FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
  GROUP BY 1, 2 HAVING sum(f.sales_amount) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, customer_key) AS BIGINT) AS rank,
       customer_key, customer_name, total_sales, total_orders
FROM t ORDER BY rank LIMIT 100
"""

PARETO_CUSTOMERS_SQL = """
WITH t AS (
  SELECT customer_key, CAST(sum(coalesce(sales_amount, 0)) AS BIGINT) AS total_sales
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1),
r AS (
  SELECT *, row_number() OVER (ORDER BY total_sales DESC, customer_key) AS rank,
         sum(total_sales) OVER (ORDER BY total_sales DESC, customer_key
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         sum(total_sales) OVER () AS overall, count(*) OVER () AS n
  FROM t)
SELECT CAST(rank AS BIGINT) AS rank, customer_key, total_sales,
       CASE WHEN overall <> 0 THEN running::DOUBLE / overall END AS cumulative_share,
       rank::DOUBLE / n AS customer_share
FROM r ORDER BY rank
"""

RFM_SCORES_SQL = """
WITH t AS (
  SELECT customer_key,
         date_diff('day', max(order_date), DATE '2026-01-01') AS recency_days,
         count(DISTINCT order_number) AS frequency,
         CAST(sum(coalesce(sales_amount, 0)) AS BIGINT) AS monetary
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1),
s AS (
  SELECT *,
         CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_key) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY frequency, customer_key) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY monetary, customer_key) AS INTEGER) AS m_score
  FROM t)
SELECT customer_key, CAST(recency_days AS BIGINT) AS recency_days, frequency, monetary,
       r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM s ORDER BY customer_key
"""

DORMANT_CUSTOMERS_SQL = """
WITH t AS (
  SELECT c.customer_key, c.customer_number, max(f.order_date) AS last_order_date,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, count(DISTINCT f.order_number) AS total_orders
  FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT customer_key, customer_number, last_order_date, total_sales, total_orders,
       date_diff('month', last_order_date, DATE '2026-01-01') AS months_inactive
FROM t
WHERE last_order_date < CAST(DATE '2026-01-01' - INTERVAL 6 MONTH AS DATE)
  AND last_order_date <= DATE '2026-01-01'
ORDER BY customer_key
"""

SEGMENT_MIGRATION_SQL = f"""
WITH d AS (
  SELECT customer_key, order_date, sales_amount FROM fact_sales
  WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
yrs AS (SELECT DISTINCT year(order_date) AS y FROM d),
s AS (
  SELECT yrs.y, d.customer_key, date_diff('month', min(d.order_date), max(d.order_date)) AS lifespan,
         sum(d.sales_amount) AS spend
  FROM yrs JOIN d ON year(d.order_date) <= yrs.y GROUP BY 1, 2),
seg AS (SELECT y, customer_key, {_segment_sql("lifespan", "spend")} AS segment FROM s)
SELECT CAST(b.y AS BIGINT) AS year, a.segment AS from_segment, b.segment AS to_segment, count(*) AS customers
FROM seg a JOIN seg b ON a.customer_key = b.customer_key AND a.y = b.y - 1
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""
