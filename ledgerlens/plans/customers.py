"""Customer and product behaviour over time: purchase gaps, cohorts, first purchases.

Lines are reduced to one row per (key, day) or (key, month) before any per-key window, so
a window partition holds at most one row per calendar day or month of that key; a very
large customer therefore costs a few thousand rows in one partition, not its lines.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import age_group, days_between, month_boundaries, month_start, safe_ratio, year_boundaries, year_of


def event_gaps(sales: DataFrame, by: str) -> DataFrame:
    """Days between consecutive distinct order days of each ``by`` key (the fact's own key).

    One row per (key, order day); the first day of a key has null previous day and gap.
    """
    days = (sales.where(F.col(by).isNotNull() & F.col("order_date").isNotNull())
            .select(by, "order_date").distinct())
    prev = F.lag("order_date").over(Window.partitionBy(by).orderBy("order_date"))
    return (days.withColumn("previous_order_date", prev)
            .withColumn("gap_days", days_between("previous_order_date", "order_date"))
            .orderBy(by, "order_date"))


def _buyer_months(sales: DataFrame) -> DataFrame:
    """One row per (customer, month with purchases), with the customer's first month."""
    months = (sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("customer_key", month_start("order_date").alias("order_month"))
              .agg(F.sum("sales_amount").alias("month_sales")))
    first = F.min("order_month").over(Window.partitionBy("customer_key"))
    return months.withColumn("cohort_month", first)


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort buying again N months later."""
    active = (_buyer_months(sales)
              .groupBy("cohort_month", month_boundaries("cohort_month", "order_month").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # Every customer buys in their cohort month, so month 0's count is the cohort's size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_size", size)
            .withColumn("retention", safe_ratio("active_customers", "cohort_size"))
            .orderBy("cohort_month", "months_since"))


def new_vs_returning(sales: DataFrame) -> DataFrame:
    """Per month: first-time and returning buyers, and their sales."""
    months = _buyer_months(sales)
    is_new = F.col("order_month") == F.col("cohort_month")
    return (months.groupBy("order_month")
            .agg(F.count(F.when(is_new, 1)).alias("new_customers"),
                 F.count(F.when(~is_new, 1)).alias("returning_customers"),
                 F.coalesce(F.sum(F.when(is_new, F.col("month_sales"))), F.lit(0)).cast("long").alias("new_sales"),
                 F.coalesce(F.sum(F.when(~is_new, F.col("month_sales"))), F.lit(0)).cast("long")
                 .alias("returning_sales"))
            .orderBy("order_month"))


def repeat_purchase_rate(sales: DataFrame, short_days: int = 90, long_days: int = 365) -> DataFrame:
    """Share of each year's new customers who buy again within ``short_days`` and ``long_days``.

    A repeat is an order on a later day than the first purchase day; the earliest such day
    decides both windows.
    """
    days = (sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull()
                        & F.col("order_number").isNotNull())
            .select("customer_key", "order_date").distinct()
            .withColumn("first_day", F.min("order_date").over(Window.partitionBy("customer_key"))))
    per_customer = (days.groupBy("customer_key", "first_day")
                    .agg(F.min(F.when(F.col("order_date") > F.col("first_day"), F.col("order_date")))
                         .alias("second_day")))
    gap = days_between("first_day", "second_day")
    return (per_customer.groupBy(F.year("first_day").cast("long").alias("cohort_year"))
            .agg(F.count(F.lit(1)).alias("new_customers"),
                 F.count(F.when(gap <= short_days, 1)).alias("repeat_90"),
                 F.count(F.when(gap <= long_days, 1)).alias("repeat_365"))
            .withColumn("rate_90", safe_ratio("repeat_90", "new_customers"))
            .withColumn("rate_365", safe_ratio("repeat_365", "new_customers"))
            .orderBy("cohort_year"))


def first_purchase_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per entry category: customers entering there and their total spend afterwards.

    The entry line is the minimum of (order day, category missing, category): the
    earliest day, then the smallest category with missing ones last. It is computed in
    the same aggregation as the spend, without a window.
    """
    lines = (sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
             .join(products.select("product_key", "category"), "product_key", "inner"))
    entry = F.min(F.struct(F.col("order_date"), F.col("category").isNull(), F.col("category")))
    per_customer = (lines.groupBy("customer_key")
                    .agg(entry.alias("__entry"), F.sum("sales_amount").alias("__spend")))
    return (per_customer.groupBy(F.col("__entry.category").alias("entry_category"))
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("__spend").alias("lifetime_sales"))
            .withColumn("avg_lifetime_sales", safe_ratio("lifetime_sales", "customers"))
            .orderBy(F.col("entry_category").asc_nulls_first()))


def _normalised_name(c: str):
    """Trim, collapse inner white space runs (Unicode white space) to one space, fold case.

    Case is folded by upper-casing then lower-casing, which also folds letters whose
    upper case has several characters (``ß`` and ``SS`` both become ``ss``).
    """
    spaced = F.trim(F.regexp_replace(F.col(c), r"(?U)[\s\x1c-\x1f]+", " "))
    return F.lower(F.upper(spaced))


def possible_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Pairs of customers with equal names (case and spacing ignored) and birth date.

    Customers are blocked on the normalised (first, last, birthdate) key and paired inside
    each block by an equi-join on that key; the ``key_a < key_b`` condition keeps each pair
    once. AQE's skew handling splits a block that is much larger than the others.
    """
    norm = (customers
            .select("customer_key",
                    _normalised_name("first_name").alias("first_name"),
                    _normalised_name("last_name").alias("last_name"),
                    "birthdate")
            .where((F.col("first_name") != "") & (F.col("last_name") != "") & F.col("birthdate").isNotNull()))
    a = norm.alias("a")
    b = norm.alias("b")
    pairs = a.join(b, (F.col("a.first_name") == F.col("b.first_name")) & (F.col("a.last_name") == F.col("b.last_name"))
                   & (F.col("a.birthdate") == F.col("b.birthdate"))
                   & (F.col("a.customer_key") < F.col("b.customer_key")), "inner")
    return (pairs.select(F.col("a.customer_key").alias("customer_key_a"), F.col("b.customer_key").alias("customer_key_b"),
                         F.col("a.first_name").alias("first_name"), F.col("a.last_name").alias("last_name"),
                         F.col("a.birthdate").alias("birthdate"))
            .orderBy("customer_key_a", "customer_key_b"))


def age_group_sales(sales: DataFrame, customers: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """Sales, buying customers and orders by customer age group and product category."""
    dated = sales.where(F.col("order_date").isNotNull()).select(
        "order_number", "product_key", "customer_key", "sales_amount")
    cust = customers.select(F.col("customer_key").alias("__ckey"),
                            year_boundaries("birthdate", F.lit(as_of)).alias("__age"))
    prod = products.select(F.col("product_key").alias("__pkey"), "category")
    lines = (dated.join(cust, dated["customer_key"] == cust["__ckey"], "left")
             .join(prod, dated["product_key"] == prod["__pkey"], "left"))
    return (lines.groupBy(age_group("__age").alias("age_group"), "category")
            .agg(F.sum("sales_amount").alias("total_sales"),
                 F.count_distinct("__ckey").alias("customers"),
                 F.count_distinct("order_number").alias("orders"))
            .orderBy("age_group", F.col("category").asc_nulls_first()))


def product_lifecycle(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product: first and last sale, active months, peak month, days to first sale."""
    monthly = (sales.where(F.col("order_date").isNotNull() & F.col("product_key").isNotNull())
               .groupBy("product_key", month_start("order_date").alias("month"))
               .agg(F.min("order_date").alias("first_in_month"), F.max("order_date").alias("last_in_month"),
                    F.sum("sales_amount").alias("month_sales")))
    # Largest monthly sum first, then the earliest month; months whose sum is null never peak.
    peak = F.min(F.when(F.col("month_sales").isNotNull(), F.struct((-F.col("month_sales")).alias("neg"), "month")))
    per_product = (monthly.groupBy("product_key")
                   .agg(F.min("first_in_month").alias("first_sale"), F.max("last_in_month").alias("last_sale"),
                        F.count(F.lit(1)).alias("active_months"), peak.alias("__peak")))
    joined = products.select("product_key", "start_date").join(per_product, "product_key", "left")
    return (joined.select("product_key", "first_sale", "last_sale",
                          F.coalesce("active_months", F.lit(0)).cast("long").alias("active_months"),
                          F.col("__peak.month").alias("peak_month"),
                          days_between("start_date", "first_sale").alias("days_to_first_sale"))
            .orderBy("product_key"))


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Each year's change in sales by customers won, won back, growing, shrinking and lost.

    Lines are summed per customer and year. Each of these rows then adds to two years: to its own,
    compared with the customer's year before, and to the next one as opening or lost sales. A
    customer's window holds one row per year, and the last one a row per calendar year.
    """
    yearly = (sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("customer_key", year_of("order_date").alias("year"))
              .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("now")))
    years = Window.partitionBy("customer_key").orderBy("year")
    known = yearly.select("year", "now", F.lag("year").over(years).alias("last_year"),
                          F.lag("now").over(years).alias("before"), F.lead("year").over(years).alias("next_year"))
    stayed = F.col("last_year") == F.col("year") - 1
    change = F.col("now") - F.col("before")

    def part(condition, value):
        return F.when(condition, value).otherwise(F.lit(0).cast("long"))

    zero = F.lit(0).cast("long")
    own = {"opening_sales": zero, "new_sales": part(F.col("last_year").isNull(), F.col("now")),
           "won_back_sales": part(~stayed, F.col("now")), "growth": part(stayed & (change > 0), change),
           "decline": part(stayed & (change < 0), change), "lost_sales": zero, "closing_sales": F.col("now")}
    following = dict.fromkeys(own, zero) | {
        "opening_sales": F.col("now"),
        "lost_sales": part(F.coalesce(F.col("next_year") != F.col("year") + 1, F.lit(True)), -F.col("now"))}
    moves = F.array(*(F.struct((F.col("year") + step).alias("order_year"), *(value.alias(name) for name, value in of.items()))
                      for step, of in enumerate((own, following))))
    per_year = known.select(F.inline(moves)).groupBy("order_year").agg(*(F.sum(name).alias(name) for name in own))
    # the year after the last one goes, and years in which nobody bought are filled in
    following_row = F.lead("order_year").over(Window.orderBy("order_year"))
    filled = (per_year.withColumn("until", following_row).where(F.col("until").isNotNull())
              .withColumn("each", F.explode(F.sequence("order_year", F.col("until") - 1))))
    return filled.select(
        F.col("each").alias("order_year"),
        *(F.when(F.col("each") == F.col("order_year"), F.col(name)).otherwise(0).alias(name) for name in own),
    ).orderBy("order_year")


# ---------------------------------------------------------------------------- reference SQL
# Plain SQL statements of the same results over views named after the input tables, used
# by the tests to check the DataFrame plans with an independent engine (DuckDB dialect).

def _gaps_sql(key: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT {key}, order_date FROM fact_sales WHERE {key} IS NOT NULL AND order_date IS NOT NULL)
SELECT {key}, order_date,
       lag(order_date) OVER (PARTITION BY {key} ORDER BY order_date) AS previous_order_date,
       date_diff('day', lag(order_date) OVER (PARTITION BY {key} ORDER BY order_date), order_date) AS gap_days
FROM d ORDER BY 1, 2
"""


CUSTOMER_PURCHASE_GAPS_SQL = _gaps_sql("customer_key")
PRODUCT_SALE_GAPS_SQL = _gaps_sql("product_key")

CUSTOMER_COHORT_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_key, min(order_month) AS cohort_month FROM m GROUP BY 1),
a AS (
  SELECT c.cohort_month, date_diff('month', c.cohort_month, m.order_month) AS months_since,
         count(DISTINCT m.customer_key) AS active_customers
  FROM m JOIN c USING (customer_key) GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT a.cohort_month, a.months_since, a.active_customers, s.cohort_size,
       a.active_customers::DOUBLE / s.cohort_size AS retention
FROM a JOIN s USING (cohort_month) ORDER BY 1, 2
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = """
WITH m AS (
  SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month, sum(sales_amount) AS s
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT customer_key, min(order_month) AS first_month FROM m GROUP BY 1)
SELECT order_month,
       count(*) FILTER (WHERE order_month = first_month) AS new_customers,
       count(*) FILTER (WHERE order_month > first_month) AS returning_customers,
       CAST(coalesce(sum(s) FILTER (WHERE order_month = first_month), 0) AS BIGINT) AS new_sales,
       CAST(coalesce(sum(s) FILTER (WHERE order_month > first_month), 0) AS BIGINT) AS returning_sales
FROM m JOIN f USING (customer_key) GROUP BY 1 ORDER BY 1
"""

REPEAT_PURCHASE_RATE_SQL = """
WITH d AS (
  SELECT customer_key, order_date FROM fact_sales
  WHERE customer_key IS NOT NULL AND order_date IS NOT NULL AND order_number IS NOT NULL),
f AS (SELECT customer_key, min(order_date) AS first_day FROM d GROUP BY 1),
r AS (
  SELECT f.customer_key, f.first_day, min(d.order_date) FILTER (WHERE d.order_date > f.first_day) AS second_day
  FROM f JOIN d USING (customer_key) GROUP BY 1, 2)
SELECT CAST(year(first_day) AS BIGINT) AS cohort_year, count(*) AS new_customers,
       count(*) FILTER (WHERE date_diff('day', first_day, second_day) <= 90) AS repeat_90,
       count(*) FILTER (WHERE date_diff('day', first_day, second_day) <= 365) AS repeat_365,
       (count(*) FILTER (WHERE date_diff('day', first_day, second_day) <= 90))::DOUBLE / count(*) AS rate_90,
       (count(*) FILTER (WHERE date_diff('day', first_day, second_day) <= 365))::DOUBLE / count(*) AS rate_365
FROM r GROUP BY 1 ORDER BY 1
"""

FIRST_PURCHASE_CATEGORY_SQL = """
WITH l AS (
  SELECT f.customer_key, f.order_date, f.sales_amount, p.category
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.customer_key IS NOT NULL AND f.order_date IS NOT NULL),
e AS (
  SELECT customer_key, category AS entry_category,
         row_number() OVER (PARTITION BY customer_key ORDER BY order_date, category ASC NULLS LAST) AS rn
  FROM l),
s AS (SELECT customer_key, sum(sales_amount) AS spend FROM l GROUP BY 1)
SELECT entry_category, count(*) AS customers, CAST(sum(spend) AS BIGINT) AS lifetime_sales,
       sum(spend)::DOUBLE / count(*) AS avg_lifetime_sales
FROM e JOIN s USING (customer_key) WHERE rn = 1 GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

POSSIBLE_DUPLICATE_CUSTOMERS_SQL = """
WITH n AS (
  SELECT customer_key,
         lower(upper(trim(regexp_replace(first_name, '\\s+', ' ', 'g')))) AS first_name,
         lower(upper(trim(regexp_replace(last_name, '\\s+', ' ', 'g')))) AS last_name,
         birthdate
  FROM dim_customers),
k AS (SELECT * FROM n WHERE first_name <> '' AND last_name <> '' AND birthdate IS NOT NULL)
SELECT a.customer_key AS customer_key_a, b.customer_key AS customer_key_b, a.first_name, a.last_name, a.birthdate
FROM k a JOIN k b ON a.first_name = b.first_name AND a.last_name = b.last_name AND a.birthdate = b.birthdate
  AND a.customer_key < b.customer_key
ORDER BY 1, 2
"""

AGE_GROUP_SALES_SQL = """
SELECT CASE WHEN age < 20 THEN 'under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE '50 and above' END AS age_group,
       category,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT ckey) AS customers,
       count(DISTINCT order_number) AS orders
FROM (
  SELECT f.order_number, f.sales_amount, c.customer_key AS ckey, p.category,
         year(DATE '2026-01-01') - year(c.birthdate) AS age
  FROM fact_sales f
  LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL)
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""

PRODUCT_LIFECYCLE_SQL = """
WITH d AS (
  SELECT product_key, order_date, sales_amount FROM fact_sales
  WHERE order_date IS NOT NULL AND product_key IS NOT NULL),
m AS (
  SELECT product_key, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales_amount) AS s
  FROM d GROUP BY 1, 2),
pk AS (
  SELECT product_key, month AS peak_month FROM (
    SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY s DESC, month) AS rn
    FROM m WHERE s IS NOT NULL) WHERE rn = 1),
a AS (
  SELECT product_key, min(order_date) AS first_sale, max(order_date) AS last_sale,
         count(DISTINCT date_trunc('month', order_date)) AS active_months
  FROM d GROUP BY 1)
SELECT p.product_key, a.first_sale, a.last_sale, coalesce(a.active_months, 0) AS active_months,
       pk.peak_month, date_diff('day', p.start_date, a.first_sale) AS days_to_first_sale
FROM dim_products p LEFT JOIN a ON a.product_key = p.product_key LEFT JOIN pk ON pk.product_key = p.product_key
ORDER BY 1
"""

REVENUE_BRIDGE_SQL = """
WITH y AS (
  SELECT customer_key, year(order_date) AS yr, coalesce(sum(sales_amount), 0) AS s FROM fact_sales
  WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
grid AS (
  SELECT r.yr, c.customer_key, c.first_year, a.s AS now, b.s AS before
  FROM (SELECT unnest(range(min(yr), max(yr) + 1)) AS yr FROM y) r
  CROSS JOIN (SELECT customer_key, min(yr) AS first_year FROM y GROUP BY 1) c
  LEFT JOIN y a ON a.customer_key = c.customer_key AND a.yr = r.yr
  LEFT JOIN y b ON b.customer_key = c.customer_key AND b.yr = r.yr - 1)
SELECT yr AS order_year,
       coalesce(sum(before), 0)::BIGINT AS opening_sales,
       coalesce(sum(now) FILTER (first_year = yr), 0)::BIGINT AS new_sales,
       coalesce(sum(now) FILTER (first_year < yr AND before IS NULL), 0)::BIGINT AS won_back_sales,
       coalesce(sum(now - before) FILTER (now > before), 0)::BIGINT AS growth,
       coalesce(sum(now - before) FILTER (now < before), 0)::BIGINT AS decline,
       coalesce(-sum(before) FILTER (now IS NULL), 0)::BIGINT AS lost_sales,
       coalesce(sum(now), 0)::BIGINT AS closing_sales
FROM grid GROUP BY 1 ORDER BY 1
"""
