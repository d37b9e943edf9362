"""Orders as baskets: order summaries, basket sizes, product pairs and frequent sets.

Pair and set counting follows the Apriori principle, which is exact: a set can only be
in ``min_orders`` baskets if each of its subsets is. So single products are counted first
and baskets are cut down to frequent products (a semi-join against a set bounded by the
catalogue) before any pairs are formed, and triples are only formed from frequent pairs.
Pairs are generated by an equi-join of the pruned basket rows on ``order_number``;
partial aggregation then collapses each task's pairs before the shuffle, and AQE's skew
handling splits the join partition of an unusually large order across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import cost_band, safe_ratio, year_of
from ledgerlens.operators.materialize import materialize
from ledgerlens.operators.ranking import row_total


def order_summary(sales: DataFrame) -> DataFrame:
    """One row per order: customer, date, lines, products, units, value and any return."""
    return (sales.where(F.col("order_number").isNotNull())
            .groupBy("order_number")
            .agg(F.min("customer_key").alias("customer_key"),
                 F.min("order_date").alias("order_date"),
                 F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct("product_key").alias("distinct_products"),
                 F.sum("quantity").alias("total_quantity"),
                 F.sum("sales_amount").alias("order_value"),
                 F.coalesce(F.max(F.col("quantity") < 0), F.lit(False)).alias("has_return")))


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Orders per (year, number of lines), with their mean value."""
    orders = order_summary(sales).where(F.col("order_date").isNotNull())
    return (orders.groupBy(year_of("order_date").alias("order_year"), "line_count")
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("order_value").alias("avg_order_value"))
            .orderBy("order_year", "line_count"))


def order_value_bands(sales: DataFrame, bounds: tuple[int, ...] = (100, 500, 1000, 5000)) -> DataFrame:
    """Orders and revenue per order-value band and order year, with the band's revenue share.

    Orders are summarised first (one row per order); orders without a date or whose value
    is unknown are left out. Bands follow the same rule as the unit-cost bands. The year
    total is a window over the aggregated (year, band) rows.
    """
    orders = order_summary(sales).where(F.col("order_date").isNotNull() & F.col("order_value").isNotNull())
    grouped = (orders.groupBy(year_of("order_date").alias("order_year"),
                              cost_band("order_value", bounds).alias("value_band"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("revenue")))
    year_revenue = F.sum("revenue").over(Window.partitionBy("order_year"))
    return (grouped.withColumn("revenue_share", safe_ratio("revenue", year_revenue))
            .orderBy("order_year", "value_band"))


def basket_lines(sales: DataFrame) -> DataFrame:
    """Distinct (order_number, product_key) of lines with a known order; product_key may be null.

    Partial aggregation removes repeated lines inside each task before the shuffle, so an
    order with very many lines moves at most one row per product it contains.
    """
    return (sales.where(F.col("order_number").isNotNull())
            .select("order_number", "product_key").distinct())


class _Baskets:
    """The baskets of a fact table, stored once, with the products of at least ``min_orders``.

    Every later stage (product counts, pairs, triples, the basket total) reads the stored
    lines instead of re-scanning the fact table. By the Apriori property a set can only be
    in ``min_orders`` baskets if each of its products is, so pairs and triples are formed
    from the pruned lines only; the result stays exact.
    """

    def __init__(self, sales: DataFrame, min_orders: int):
        lines = materialize(basket_lines(sales))
        self.count = row_total(lines.select("order_number").distinct())
        items = lines.where(F.col("product_key").isNotNull())
        self.singles = (items.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders"))
                        .where(F.col("orders") >= min_orders))
        # The frequent products are at most the catalogue; the planner broadcasts them when
        # they fit under the broadcast threshold and sort-merges otherwise.
        self.pruned = items.join(self.singles.select("product_key"), "product_key", "left_semi")

    def pairs_in_baskets(self) -> DataFrame:
        """(order_number, a, b) for every two frequent products a < b of a basket."""
        left = self.pruned.select("order_number", F.col("product_key").alias("a"))
        right = self.pruned.select("order_number", F.col("product_key").alias("b"))
        return left.join(right, "order_number").where(F.col("a") < F.col("b"))

    def frequent_pairs(self, min_orders: int) -> DataFrame:
        """(a, b, orders) of pairs in at least ``min_orders`` baskets, counted with map-side combine."""
        return (self.pairs_in_baskets().groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))
                .where(F.col("orders") >= min_orders))


def product_pairs(sales: DataFrame, min_orders: int = 5) -> DataFrame:
    """Products bought together in at least ``min_orders`` baskets, with support, confidence, lift."""
    b = _Baskets(sales, min_orders)
    pairs = b.frequent_pairs(min_orders).withColumnRenamed("orders", "pair_orders")
    sa = b.singles.select(F.col("product_key").alias("a"), F.col("orders").alias("orders_a"))
    sb = b.singles.select(F.col("product_key").alias("b"), F.col("orders").alias("orders_b"))
    # The basket count is bound to a column once, so the plan holds a single scalar subquery.
    joined = pairs.join(sa, "a").join(sb, "b").withColumn("__n", b.count.cast("double"))
    n = F.col("__n")
    support = F.col("pair_orders") / n
    return (joined.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "pair_orders",
                          support.alias("support"),
                          safe_ratio("pair_orders", "orders_a").alias("confidence_ab"),
                          safe_ratio("pair_orders", "orders_b").alias("confidence_ba"),
                          (support / ((F.col("orders_a") / n) * (F.col("orders_b") / n))).alias("lift"))
            .orderBy("product_a", "product_b"))


def frequent_product_sets(sales: DataFrame, min_orders: int = 20) -> DataFrame:
    """All sets of one, two or three products contained in at least ``min_orders`` baskets."""
    b = _Baskets(sales, min_orders)
    # The frequent pairs are read twice (output and triple candidates), so they are stored.
    pairs = materialize(b.frequent_pairs(min_orders))
    # Triples (a, b, c) with a < b < c: a triple in min_orders baskets has all its pairs
    # frequent, so only baskets' frequent pairs (a, b) and (a, c) are combined, and only
    # where (b, c) is frequent too.
    in_basket = materialize(b.pairs_in_baskets().join(pairs.select("a", "b"), ["a", "b"], "left_semi"))
    third = in_basket.withColumnRenamed("b", "c")
    closing = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"))
    triples = (in_basket.join(third, ["order_number", "a"]).where(F.col("c") > F.col("b"))
               .join(closing, ["b", "c"], "left_semi")
               .groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("orders"))
               .where(F.col("orders") >= min_orders))
    sets = (b.singles.select(F.array("product_key").alias("items"), "orders")
            .unionByName(pairs.select(F.array("a", "b").alias("items"), "orders"))
            .unionByName(triples.select(F.array("a", "b", "c").alias("items"), "orders")))
    return (sets.withColumn("__n", b.count.cast("double"))
            .select("items", F.size("items").cast("int").alias("size"), "orders",
                    (F.col("orders") / F.col("__n")).alias("support"))
            .orderBy("size", "items"))


def category_crossover(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Customers buying in both categories of each pair (a <= b; a = b gives a category's buyers).

    Each customer's category set is bounded by the number of categories, so the pairs
    formed per customer are bounded by its square.
    """
    cats = (sales.where(F.col("customer_key").isNotNull())
            .select("customer_key", "product_key")
            .join(products.select("product_key", "category").where(F.col("category").isNotNull()),
                  "product_key", "inner")
            .select("customer_key", "category").distinct())
    left = cats.select("customer_key", F.col("category").alias("category_a"))
    right = cats.select("customer_key", F.col("category").alias("category_b"))
    return (left.join(right, "customer_key").where(F.col("category_a") <= F.col("category_b"))
            .groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("category_a", "category_b"))


# ---------------------------------------------------------------------------- reference SQL
# Brute-force SQL statements of the same results over views named after the input tables
# (every pair and triple of each basket is formed), in DuckDB's dialect.

ORDER_SUMMARY_SQL = """
SELECT order_number, min(customer_key) AS customer_key, min(order_date) AS order_date,
       count(*) AS line_count, count(DISTINCT product_key) AS distinct_products,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(sales_amount) AS BIGINT) AS order_value,
       coalesce(bool_or(quantity < 0), false) AS has_return
FROM fact_sales WHERE order_number IS NOT NULL GROUP BY 1
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH o AS ({ORDER_SUMMARY_SQL})
SELECT CAST(year(order_date) AS BIGINT) AS order_year, line_count, count(*) AS orders,
       avg(order_value)::DOUBLE AS avg_order_value
FROM o WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

ORDER_VALUE_BANDS_SQL = f"""
WITH o AS ({ORDER_SUMMARY_SQL}),
g AS (
  SELECT CAST(year(order_date) AS BIGINT) AS order_year,
         CASE WHEN order_value < 100 THEN 'below 100'
              WHEN order_value BETWEEN 100 AND 500 THEN '100-500'
              WHEN order_value > 500 AND order_value <= 1000 THEN '500-1000'
              WHEN order_value > 1000 AND order_value <= 5000 THEN '1000-5000'
              ELSE 'above 5000' END AS value_band,
         count(*) AS orders, CAST(sum(order_value) AS BIGINT) AS revenue
  FROM o WHERE order_date IS NOT NULL AND order_value IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY order_year) <> 0
               THEN revenue::DOUBLE / sum(revenue) OVER (PARTITION BY order_year) END AS revenue_share
FROM g ORDER BY 1, 2
"""

_BASKETS_SQL = """
b AS (SELECT DISTINCT order_number, product_key FROM fact_sales
      WHERE order_number IS NOT NULL AND product_key IS NOT NULL),
n AS (SELECT count(DISTINCT order_number)::DOUBLE AS n FROM fact_sales WHERE order_number IS NOT NULL),
i AS (SELECT product_key, count(*) AS c FROM b GROUP BY 1)"""

PRODUCT_PAIRS_SQL = f"""
WITH {_BASKETS_SQL},
p AS (
  SELECT x.product_key AS a, y.product_key AS b, count(*) AS pair_orders
  FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_key < y.product_key
  GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT a AS product_a, b AS product_b, pair_orders, pair_orders / n AS support,
       pair_orders::DOUBLE / ia.c AS confidence_ab, pair_orders::DOUBLE / ib.c AS confidence_ba,
       (pair_orders / n) / ((ia.c / n) * (ib.c / n)) AS lift
FROM p CROSS JOIN n JOIN i ia ON ia.product_key = a JOIN i ib ON ib.product_key = b
ORDER BY 1, 2
"""

FREQUENT_PRODUCT_SETS_SQL = f"""
WITH {_BASKETS_SQL},
s1 AS (SELECT [product_key] AS items, c AS orders FROM i WHERE c >= 20),
s2 AS (
  SELECT [x.product_key, y.product_key] AS items, count(*) AS orders
  FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_key < y.product_key
  GROUP BY x.product_key, y.product_key HAVING count(*) >= 20),
s3 AS (
  SELECT [x.product_key, y.product_key, z.product_key] AS items, count(*) AS orders
  FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_key < y.product_key
           JOIN b z ON x.order_number = z.order_number AND y.product_key < z.product_key
  GROUP BY x.product_key, y.product_key, z.product_key HAVING count(*) >= 20),
s AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT items, CAST(len(items) AS INTEGER) AS size, orders, orders / n AS support
FROM s CROSS JOIN n ORDER BY size, items
"""

CATEGORY_CROSSOVER_SQL = """
WITH s AS (
  SELECT DISTINCT f.customer_key, p.category
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.customer_key IS NOT NULL AND p.category IS NOT NULL)
SELECT x.category AS category_a, y.category AS category_b, count(*) AS customers
FROM s x JOIN s y ON x.customer_key = y.customer_key AND x.category <= y.category
GROUP BY 1, 2 ORDER BY 1, 2
"""
