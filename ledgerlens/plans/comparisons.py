"""Comparisons: yearly performance against own history, and shares of a whole.

Yearly performance aggregates lines to one row per (series, year) before any window, so
the windows partitioned by series hold at most one row per calendar year. Shares of the
whole take the grand total as a scalar subquery (computed once, handed to every task as a
constant), so no unpartitioned window gathers all groups into one task.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import MONEY, has_cents, percent_text, ratio, safe_ratio, sign_label, year_of
from ledgerlens.operators.joins import with_products
from ledgerlens.operators.materialize import stored
from ledgerlens.operators.ranking import grand_total

_MEASURES = {
    "sales": lambda: F.sum("sales_amount"),
    "orders": lambda: F.count_distinct("order_number"),
}


def yearly_performance(lines: DataFrame, by: str = "product_name", measure: str = "sales") -> DataFrame:
    """Each series' yearly measure against its own all-year mean and its previous year.

    ``lines`` are order lines already joined to the dimension that holds ``by``; lines
    with a null ``by`` form one series. Only dated lines count. The average is the
    mean of the series' non-null yearly values over *all* its years, a whole number unless sales
    have cents; the previous value is
    the previous row by year, which is an older year when a year had no lines.
    Output columns are named ``current_<measure>``, ``avg_<measure>``, ``py_<measure>``.
    """
    if measure not in _MEASURES:
        raise ValueError(f"measure must be one of {sorted(_MEASURES)}")
    cur, avg, prev = f"current_{measure}", f"avg_{measure}", f"py_{measure}"
    cents = measure == "sales" and has_cents(lines)
    kind = MONEY if cents else "long"
    yearly = (lines.where(F.col("order_date").isNotNull())
              .groupBy(year_of("order_date").alias("order_year"), F.col(by))
              .agg(_MEASURES[measure]().cast(kind).alias(cur)))
    whole = Window.partitionBy(by)
    ordered = Window.partitionBy(by).orderBy("order_year")
    with_ctx = yearly.select(
        "order_year", by, cur,
        ratio(F.sum(cur).over(whole), F.count(cur).over(whole), cents).alias(avg),
        F.lag(cur).over(ordered).alias(prev))
    return (with_ctx.select(
        "order_year", by, cur, avg,
        (F.col(cur) - F.col(avg)).cast(kind).alias("diff_avg"),
        sign_label(F.col(cur) - F.col(avg), "above average", "below average", "avg").alias("avg_change"),
        prev,
        (F.col(cur) - F.col(prev)).cast(kind).alias("diff_py"),
        sign_label(F.col(cur) - F.col(prev), "increase", "decrease", "no change").alias("py_change"))
        .orderBy(F.col(by).asc_nulls_first(), "order_year"))


def part_to_whole(lines: DataFrame, by: str = "category") -> DataFrame:
    """Each group's total sales, the overall total and its share printed as a percentage.

    All lines count, undated ones included; a null ``by`` (unknown product, or a null
    attribute) is one group. Sorted by the numeric share, largest first.
    """
    grouped = lines.groupBy(by).agg(F.sum("sales_amount").alias("total_sales"))
    overall = grand_total(grouped, "total_sales")
    with_total = grouped.withColumn("overall_sales", overall.cast("long"))
    share = safe_ratio("total_sales", "overall_sales")
    return (with_total
            .withColumn("__share", share)
            .orderBy(F.col("__share").desc_nulls_last(), F.col(by).asc_nulls_first())
            .select(by, "total_sales", "overall_sales",
                    percent_text("total_sales", "overall_sales").alias("percentage_of_total")))


def subcategory_share(lines: DataFrame) -> DataFrame:
    """Each (category, subcategory)'s sales and its fraction of its category's sales.

    The category total is a window over the aggregated (category, subcategory) rows, so
    each window partition holds only one category's subcategories.
    """
    grouped = lines.groupBy("category", "subcategory").agg(F.sum("sales_amount").alias("total_sales"))
    category_sales = F.sum("total_sales").over(Window.partitionBy("category"))
    return (grouped.select("category", "subcategory", "total_sales", category_sales.alias("category_sales"))
            .withColumn("share", safe_ratio("total_sales", "category_sales"))
            .orderBy(F.col("category").asc_nulls_first(), F.col("subcategory").asc_nulls_first()))


def category_share_by_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's sales in each order year and its fraction of that year's sales.

    Lines are summed per (year, product) before the product join, so the join moves one
    row per product and year rather than every line; unknown products and null categories
    form the null category, so a year's categories add up to the year's sales. The year
    total is a window over the aggregated rows, one small partition per year.
    """
    per_product = (sales.where(F.col("order_date").isNotNull())
                   .groupBy(year_of("order_date").alias("order_year"), "product_key")
                   .agg(F.sum("sales_amount").alias("total_sales")))
    lines = with_products(per_product, products.select("product_key", "category"))
    grouped = lines.groupBy("order_year", "category").agg(F.sum("total_sales").cast("long").alias("total_sales"))
    year_sales = F.sum("total_sales").over(Window.partitionBy("order_year"))
    return (grouped.select("order_year", "category", "total_sales", year_sales.cast("long").alias("year_sales"))
            .withColumn("share", safe_ratio("total_sales", "year_sales"))
            .orderBy("order_year", F.col("category").asc_nulls_first()))


def category_return_rates(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Returned against sold units per category and order year.

    A line with a negative quantity is a return. ``sold_units`` sums the positive
    quantities, ``returned_units`` the negated negative ones, ``returned_sales`` the
    amounts of return lines as stored; ``return_rate`` is returned over sold units. Dated
    lines with a known quantity count. Lines are summed per (year, product) before the
    product join; unknown products and null categories form the null category.
    """
    qty = F.col("quantity")
    is_return = qty < 0
    per_product = (sales.where(F.col("order_date").isNotNull() & qty.isNotNull())
                   .groupBy(year_of("order_date").alias("order_year"), "product_key")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.count(F.when(is_return, 1)).alias("return_lines"),
                        F.sum(F.when(qty > 0, qty).otherwise(0)).alias("sold_units"),
                        F.sum(F.when(is_return, -qty).otherwise(0)).alias("returned_units"),
                        F.sum(F.when(is_return, F.col("sales_amount"))).alias("returned_sales")))
    lines = with_products(per_product, products.select("product_key", "category"))
    grouped = (lines.groupBy("category", "order_year")
               .agg(*[F.sum(c).cast("long").alias(c)
                      for c in ("lines", "return_lines", "sold_units", "returned_units", "returned_sales")]))
    return (grouped.withColumn("return_rate", safe_ratio("returned_units", "sold_units"))
            .orderBy(F.col("category").asc_nulls_first(), "order_year"))


def sales_cube(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, orders and customers for every choice of year, country and category, or all of them.

    ``all_years``, ``all_countries`` and ``all_categories`` tell a total from a value that is null.
    Lines are first summed per order, customer and category, which is all that exact distinct
    counts need. Only the finest sums go through the cube; orders and customers are counted for one
    choice after the other, so that no task holds all of their combinations at once.
    """
    dated = sales.where(F.col("order_date").isNotNull()).select(
        year_of("order_date").alias("order_year"), "order_number", "customer_key", "product_key", "sales_amount", "quantity")
    of_product = products.select("product_key", "category")
    of_customer = customers.select("customer_key", "country")
    orders = (dated.join(of_product, "product_key", "left")
              .groupBy("order_year", "category", "order_number", "customer_key")
              .agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("units")))
    grains = {"all_years": "order_year", "all_countries": "country", "all_categories": "category"}
    lines = stored(orders.join(of_customer, "customer_key", "left"), "cube-lines")
    cube = (lines.groupBy(*grains.values()).agg(F.sum("sales").alias("sales"), F.sum("units").alias("units")).cube(*grains.values())
            .agg(*((F.grouping(column) == 1).alias(flag) for flag, column in grains.items()),
                 F.sum("sales").alias("total_sales"), F.sum("units").alias("total_quantity")))
    types = dict(lines.dtypes)
    for totals in product((False, True), repeat=len(grains)):
        cells = [*(F.lit(total).alias(flag) for flag, total in zip(grains, totals)),
                 *(F.lit(None).cast(types[column]).alias(column) if total else F.col(column) for column, total in zip(grains.values(), totals))]
        for counted, name in (("order_number", "total_orders"), ("customer_key", "total_customers")):
            counts = lines.select(*cells, F.col(counted).alias("counted")).groupBy(*grains, *grains.values()).agg(F.count_distinct("counted").alias(name))
            cube = cube.unionByName(counts, allowMissingColumns=True)
    measures = ["total_sales", "total_quantity", "total_orders", "total_customers"]
    return cube.groupBy(*grains, *grains.values()).agg(*(F.max(name).alias(name) for name in measures))


def sums_per_customer(sales: DataFrame, *grain) -> DataFrame:
    """``sales_amount`` summed per fact key and ``grain``: joining these rows to customers moves far fewer than all lines."""
    return sales.groupBy("customer_key", *grain).agg(F.sum("sales_amount").alias("sales_amount"))


def country_share(lines: DataFrame) -> DataFrame:
    """Each customer country's sales, buying customers and share of all sales.

    ``lines`` are order lines joined to customers (dimension key kept); unknown customers
    and null countries form the null group.
    """
    grouped = (lines.groupBy("country")
               .agg(F.sum("sales_amount").alias("total_sales"),
                    F.count_distinct("customer_key").alias("total_customers")))
    overall = grand_total(grouped, "total_sales")
    return (grouped.withColumn("share", safe_ratio(F.col("total_sales"), overall))
            .orderBy(F.col("share").desc_nulls_last(), F.col("country").asc_nulls_first()))


def hierarchy_rollup(lines: DataFrame) -> DataFrame:
    """Sales at every level of the product hierarchy, with ``level`` telling levels apart.

    Lines are first summed per product (the finest level), and the rollup then runs over
    those per-product rows, so the four-fold expansion of the rollup never touches the
    line-level data. ``grouping_id`` distinguishes a rolled-up column from a group whose
    value is genuinely null (an unknown product).
    """
    per_product = (lines.groupBy("category", "subcategory", "product_key")
                   .agg(F.sum("sales_amount").alias("total_sales")))
    rolled = (per_product.rollup("category", "subcategory", "product_key")
              .agg(F.sum("total_sales").alias("total_sales"),
                   F.grouping_id("category", "subcategory", "product_key").alias("__gid")))
    level = (F.when(F.col("__gid") == 7, 0).when(F.col("__gid") == 3, 1)
             .when(F.col("__gid") == 1, 2).otherwise(3)).cast("int")
    return (rolled.select(level.alias("level"), "category", "subcategory", "product_key", "total_sales")
            .orderBy("level", F.col("category").asc_nulls_first(), F.col("subcategory").asc_nulls_first(),
                     F.col("product_key").asc_nulls_first()))


def category_year_pivot(lines: DataFrame, first_year: int = 2018, last_year: int = 2025) -> DataFrame:
    """A category by year grid of sales: one ``y<year>`` column per year in the range.

    Written as one conditional sum per year in a single aggregation, so every category
    with dated sales gets a row (even if none of them fall in the range) and the years
    need no discovery pass.
    """
    dated = lines.where(F.col("order_date").isNotNull()).withColumn("__year", F.year("order_date"))
    cells = [F.sum(F.when(F.col("__year") == y, F.col("sales_amount"))).cast("long").alias(f"y{y}")
             for y in range(first_year, last_year + 1)]
    return dated.groupBy("category").agg(*cells).orderBy(F.col("category").asc_nulls_first())


# ---------------------------------------------------------------------------- reference SQL
# Plain SQL statements of the same results over views named after the input tables, used
# by the tests to check the DataFrame plans with an independent engine (DuckDB dialect).

_PRODUCT_LINES = "fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key"
_CUSTOMER_LINES = "fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key"


def _yearly_performance_sql(lines: str, by: str, name: str, measure_sql: str, measure: str) -> str:
    cur, avg, prev = f"current_{measure}", f"avg_{measure}", f"py_{measure}"
    return f"""
WITH y AS (
  SELECT CAST(year(f.order_date) AS BIGINT) AS order_year, {by} AS {name}, CAST({measure_sql} AS BIGINT) AS {cur}
  FROM {lines} WHERE f.order_date IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT *,
         CAST(CASE WHEN count({cur}) OVER (PARTITION BY {name}) > 0
                   THEN sum({cur}) OVER (PARTITION BY {name}) // count({cur}) OVER (PARTITION BY {name}) END
              AS BIGINT) AS {avg},
         lag({cur}) OVER (PARTITION BY {name} ORDER BY order_year) AS {prev}
  FROM y)
SELECT order_year, {name}, {cur}, {avg}, {cur} - {avg} AS diff_avg,
       CASE WHEN {cur} - {avg} > 0 THEN 'above average' WHEN {cur} - {avg} < 0 THEN 'below average'
            ELSE 'avg' END AS avg_change,
       {prev}, {cur} - {prev} AS diff_py,
       CASE WHEN {cur} - {prev} > 0 THEN 'increase' WHEN {cur} - {prev} < 0 THEN 'decrease'
            ELSE 'no change' END AS py_change
FROM c ORDER BY {name} NULLS FIRST, order_year
"""


PRODUCT_YEARLY_PERFORMANCE_SQL = _yearly_performance_sql(
    _PRODUCT_LINES, "p.product_name", "product_name", "sum(f.sales_amount)", "sales")
CUSTOMER_YEARLY_PERFORMANCE_SQL = _yearly_performance_sql(
    _CUSTOMER_LINES, "c.customer_key", "customer_key", "sum(f.sales_amount)", "sales")
PRODUCT_ORDER_PERFORMANCE_SQL = _yearly_performance_sql(
    _PRODUCT_LINES, "p.product_name", "product_name", "count(DISTINCT f.order_number)", "orders")
CATEGORY_YEARLY_PERFORMANCE_SQL = _yearly_performance_sql(
    _PRODUCT_LINES, "p.category", "category", "sum(f.sales_amount)", "sales")


def _percent_text_sql(part: str, whole: str) -> str:
    # Hundredths of a percent, rounded half away from zero in integer arithmetic.
    n = f"(CAST({part} AS HUGEINT) * 10000)"
    h = (f"({n} // {whole} + CASE WHEN 2 * abs({n} % {whole}) >= abs({whole}) "
         f"THEN sign({n}) * sign({whole}) ELSE 0 END)")
    return f"""CASE WHEN {whole} IS NULL OR {whole} = 0 OR {part} IS NULL THEN '%'
     ELSE (CASE WHEN {h} < 0 THEN '-' ELSE '' END)
          || CAST(abs({h}) // 100 AS VARCHAR)
          || CASE WHEN abs({h}) % 100 = 0 THEN ''
                  WHEN abs({h}) % 10 = 0 THEN '.' || CAST((abs({h}) % 100) // 10 AS VARCHAR)
                  ELSE '.' || lpad(CAST(abs({h}) % 100 AS VARCHAR), 2, '0') END
          || '%' END"""


def _share_sql(by: str, name: str) -> str:
    return f"""
WITH g AS (SELECT {by} AS {name}, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
           FROM {_PRODUCT_LINES} GROUP BY 1),
t AS (SELECT *, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales FROM g)
SELECT {name}, total_sales, overall_sales,
       {_percent_text_sql("total_sales", "overall_sales")} AS percentage_of_total
FROM t
ORDER BY CASE WHEN overall_sales <> 0 THEN total_sales::DOUBLE / overall_sales END DESC NULLS LAST,
         {name} NULLS FIRST
"""


CATEGORY_SHARE_SQL = _share_sql("p.category", "category")
PRODUCT_SHARE_SQL = _share_sql("p.product_key", "product_key")

SUBCATEGORY_SHARE_SQL = f"""
WITH g AS (SELECT p.category, p.subcategory, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
           FROM {_PRODUCT_LINES} GROUP BY 1, 2),
t AS (SELECT *, CAST(sum(total_sales) OVER (PARTITION BY category) AS BIGINT) AS category_sales FROM g)
SELECT category, subcategory, total_sales, category_sales,
       CASE WHEN category_sales <> 0 THEN total_sales::DOUBLE / category_sales END AS share
FROM t ORDER BY category NULLS FIRST, subcategory NULLS FIRST
"""

CATEGORY_SHARE_BY_YEAR_SQL = f"""
WITH g AS (SELECT CAST(year(f.order_date) AS BIGINT) AS order_year, p.category,
                  CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
           FROM {_PRODUCT_LINES} WHERE f.order_date IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, CAST(sum(total_sales) OVER (PARTITION BY order_year) AS BIGINT) AS year_sales FROM g)
SELECT order_year, category, total_sales, year_sales,
       CASE WHEN year_sales <> 0 THEN total_sales::DOUBLE / year_sales END AS share
FROM t ORDER BY order_year, category NULLS FIRST
"""

CATEGORY_RETURN_RATES_SQL = f"""
WITH g AS (
  SELECT p.category, CAST(year(f.order_date) AS BIGINT) AS order_year, count(*) AS lines,
         count(*) FILTER (WHERE f.quantity < 0) AS return_lines,
         CAST(sum(CASE WHEN f.quantity > 0 THEN f.quantity ELSE 0 END) AS BIGINT) AS sold_units,
         CAST(sum(CASE WHEN f.quantity < 0 THEN -f.quantity ELSE 0 END) AS BIGINT) AS returned_units,
         CAST(sum(f.sales_amount) FILTER (WHERE f.quantity < 0) AS BIGINT) AS returned_sales
  FROM {_PRODUCT_LINES} WHERE f.order_date IS NOT NULL AND f.quantity IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN sold_units <> 0 THEN returned_units::DOUBLE / sold_units END AS return_rate
FROM g ORDER BY category NULLS FIRST, order_year
"""

COUNTRY_SHARE_SQL = f"""
WITH g AS (SELECT c.country, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
                  count(DISTINCT c.customer_key) AS total_customers
           FROM {_CUSTOMER_LINES} GROUP BY 1),
t AS (SELECT *, sum(total_sales) OVER () AS overall FROM g)
SELECT country, total_sales, total_customers,
       CASE WHEN overall <> 0 THEN total_sales::DOUBLE / overall END AS share
FROM t ORDER BY share DESC NULLS LAST, country NULLS FIRST
"""

CATEGORY_ROLLUP_SQL = f"""
SELECT * FROM (
  SELECT 0 AS level, NULL::VARCHAR AS category, NULL::VARCHAR AS subcategory, NULL::BIGINT AS product_key,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_sales FROM {_PRODUCT_LINES}
  UNION ALL
  SELECT 1, p.category, NULL, NULL, CAST(sum(f.sales_amount) AS BIGINT) FROM {_PRODUCT_LINES} GROUP BY 2
  UNION ALL
  SELECT 2, p.category, p.subcategory, NULL, CAST(sum(f.sales_amount) AS BIGINT)
  FROM {_PRODUCT_LINES} GROUP BY 2, 3
  UNION ALL
  SELECT 3, p.category, p.subcategory, p.product_key, CAST(sum(f.sales_amount) AS BIGINT)
  FROM {_PRODUCT_LINES} GROUP BY 2, 3, 4)
ORDER BY level, category NULLS FIRST, subcategory NULLS FIRST, product_key NULLS FIRST
"""

SALES_PIVOT_CATEGORY_YEAR_SQL = f"""
SELECT p.category,
{",".join(f"  CAST(sum(CASE WHEN year(f.order_date) = {y} THEN f.sales_amount END) AS BIGINT) AS y{y}"
          + chr(10) for y in range(2018, 2026))}
FROM {_PRODUCT_LINES} WHERE f.order_date IS NOT NULL
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SALES_CUBE_SQL = """
SELECT grouping(order_year) = 1 AS all_years, grouping(country) = 1 AS all_countries,
       grouping(category) = 1 AS all_categories, order_year, country, category,
       sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers
FROM (SELECT f.*, year(f.order_date) AS order_year, c.country, p.category
      FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
      LEFT JOIN dim_products p ON p.product_key = f.product_key WHERE f.order_date IS NOT NULL)
GROUP BY CUBE (order_year, country, category)
"""
