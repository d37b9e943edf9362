"""Data quality: redelivered lines, validation rules, orphan keys, column profiles, prices.

Dimension membership is tested against the dimension's key column only. For per-key
reports the fact is first reduced to one row per key (partial aggregation absorbs large
customers), so only that per-key result is joined to the dimension keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import safe_ratio, year_of

FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
                "sales_amount", "quantity", "price", "loaded_at"]
#: Tables that are profiled together.
PROFILED = ("fact_sales", "dim_customers", "dim_products", "customer_updates")
LINE_COLUMNS = [c for c in FACT_COLUMNS if c != "loaded_at"]


def dedup_lines(sales: DataFrame) -> DataFrame:
    """One row per distinct line (all columns but the load time), with its earliest load time.

    Grouping treats nulls as equal, so lines with the same missing values collapse too.
    """
    return sales.groupBy(*LINE_COLUMNS).agg(F.min("loaded_at").alias("loaded_at")).select(*FACT_COLUMNS)


# Validation rules in the order they are checked; the first failing one names the reason.
RULES = [
    "missing_order_number", "missing_order_date", "missing_customer", "missing_product",
    "unknown_customer", "unknown_product", "missing_amount", "missing_quantity", "ship_before_order",
]


def validate_lines(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every input line with ``reason``: the first rule it fails, or null when it passes."""
    ckeys = customers.select(F.col("customer_key").alias("__ckey")).where(F.col("__ckey").isNotNull()).distinct()
    pkeys = products.select(F.col("product_key").alias("__pkey")).where(F.col("__pkey").isNotNull()).distinct()
    lines = (sales.join(ckeys, sales["customer_key"] == ckeys["__ckey"], "left")
             .join(pkeys, sales["product_key"] == pkeys["__pkey"], "left"))
    checks: list[tuple[str, Column]] = [
        ("missing_order_number", F.col("order_number").isNull()),
        ("missing_order_date", F.col("order_date").isNull()),
        ("missing_customer", F.col("customer_key").isNull()),
        ("missing_product", F.col("product_key").isNull()),
        ("unknown_customer", F.col("__ckey").isNull()),
        ("unknown_product", F.col("__pkey").isNull()),
        ("missing_amount", F.col("sales_amount").isNull()),
        ("missing_quantity", F.col("quantity").isNull()),
        ("ship_before_order", F.col("shipping_date") < F.col("order_date")),
    ]
    reason = F.when(checks[0][1], F.lit(checks[0][0]))
    for name, failed in checks[1:]:
        reason = reason.when(failed, F.lit(name))
    return lines.select(*[sales[c] for c in FACT_COLUMNS], reason.alias("reason"))


def orphan_key_report(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, distinct keys and sales whose customer or product key is null or unknown."""

    def one(key: str, dim: DataFrame, key_type: str) -> DataFrame:
        per_key = sales.groupBy(key).agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("sales"))
        known = dim.select(F.col(key).alias("__dim_key")).where(F.col("__dim_key").isNotNull()).distinct()
        resolved = per_key.join(known, per_key[key] == known["__dim_key"], "left")
        problem = F.when(F.col(key).isNull(), F.lit("null")).when(F.col("__dim_key").isNull(), F.lit("unknown"))
        return (resolved.where(problem.isNotNull())
                .groupBy(F.lit(key_type).alias("key_type"), problem.alias("problem"))
                .agg(F.sum("lines").cast("long").alias("lines"), F.count(key).alias("distinct_keys"),
                     F.sum("sales").alias("sales")))

    return (one("customer_key", customers, "customer")
            .unionByName(one("product_key", products, "product"))
            .orderBy("key_type", "problem"))


def _as_text(c: Column, dtype: T.DataType) -> Column:
    """ISO text for dates and timestamps (fraction only when non-zero), plain digits otherwise."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        frac = F.date_format(c, "SSSSSS")
        return F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls, distinct values, minimum and maximum of every column, one row per column.

    Each column is aggregated on its own, so its scan reads nothing else, and equal values are
    merged inside each task before they are shuffled. Extremes follow the column's own order.
    """
    def profile(field: T.StructField) -> DataFrame:
        value = F.col(field.name)
        return (df.agg(F.count("*").alias("row_count"), (F.count("*") - F.count(value)).alias("null_count"),
                       F.count_distinct(value).alias("distinct_count"), F.min(value).alias("least"), F.max(value).alias("most"))
                .select(F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"), "row_count", "null_count", "distinct_count",
                        _as_text(F.col("least"), field.dataType).alias("min_value"), _as_text(F.col("most"), field.dataType).alias("max_value")))

    return reduce(DataFrame.unionByName, map(profile, df.schema.fields))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, stacked."""
    out = None
    for name, df in tables.items():
        prof = profile_table(df, name)
        out = prof if out is None else out.unionByName(prof)
    return out.orderBy("table_name", "column_name")


def price_consistency(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose amount differs from price times quantity, per category and year.

    Consistent lines contribute 0 to the gap, so the gap is summed over all lines.
    """
    lines = (sales.where(F.col("order_date").isNotNull() & F.col("sales_amount").isNotNull()
                         & F.col("quantity").isNotNull())
             .select("product_key", "order_date", "sales_amount", "quantity", "price"))
    prod = products.select(F.col("product_key").alias("__pkey"), "category")
    joined = lines.join(prod, lines["product_key"] == prod["__pkey"], "left")
    gap = F.col("sales_amount") - F.col("price") * F.col("quantity")
    return (joined.groupBy("category", year_of("order_date").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(gap != 0, 1)).alias("inconsistent_lines"),
                 F.sum(gap).cast("long").alias("amount_gap"))
            .orderBy(F.col("category").asc_nulls_first(), "order_year"))


def product_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost of goods and gross margin per category and year (known products only)."""
    lines = (sales.where(F.col("order_date").isNotNull() & F.col("sales_amount").isNotNull()
                         & F.col("quantity").isNotNull())
             .select("product_key", "order_date", "sales_amount", "quantity")
             .join(products.select("product_key", "category", "cost").where(F.col("cost").isNotNull()),
                   "product_key", "inner"))
    return (lines.groupBy("category", year_of("order_date").alias("order_year"))
            .agg(F.sum("sales_amount").alias("revenue"), F.sum(F.col("cost") * F.col("quantity")).alias("cost_of_goods"))
            .withColumn("margin", F.col("revenue") - F.col("cost_of_goods"))
            .withColumn("margin_rate", safe_ratio("margin", "revenue"))
            .orderBy(F.col("category").asc_nulls_first(), "order_year"))


# ---------------------------------------------------------------------------- reference SQL
# Plain SQL statements of the same results over views named after the input tables, used
# by the tests to check the DataFrame plans with an independent engine (DuckDB dialect).

FACT_SALES_DEDUP_SQL = f"""
SELECT {", ".join(LINE_COLUMNS)}, min(loaded_at) AS loaded_at
FROM fact_sales GROUP BY {", ".join(LINE_COLUMNS)}
"""

FACT_SALES_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT f.*,
         CASE WHEN f.order_number IS NULL THEN 'missing_order_number'
              WHEN f.order_date IS NULL THEN 'missing_order_date'
              WHEN f.customer_key IS NULL THEN 'missing_customer'
              WHEN f.product_key IS NULL THEN 'missing_product'
              WHEN c.customer_key IS NULL THEN 'unknown_customer'
              WHEN p.product_key IS NULL THEN 'unknown_product'
              WHEN f.sales_amount IS NULL THEN 'missing_amount'
              WHEN f.quantity IS NULL THEN 'missing_quantity'
              WHEN f.shipping_date < f.order_date THEN 'ship_before_order' END AS reason
  FROM fact_sales f
  LEFT JOIN (SELECT DISTINCT customer_key FROM dim_customers) c ON f.customer_key = c.customer_key
  LEFT JOIN (SELECT DISTINCT product_key FROM dim_products) p ON f.product_key = p.product_key)
WHERE reason IS NOT NULL
"""


def _orphans_sql(key: str, dim: str, key_type: str) -> str:
    return f"""
  SELECT '{key_type}' AS key_type, CASE WHEN {key} IS NULL THEN 'null' ELSE 'unknown' END AS problem,
         count(*) AS lines, count(DISTINCT {key}) AS distinct_keys, CAST(sum(sales_amount) AS BIGINT) AS sales
  FROM fact_sales
  WHERE {key} IS NULL OR {key} NOT IN (SELECT {key} FROM {dim} WHERE {key} IS NOT NULL)
  GROUP BY 1, 2"""


ORPHAN_KEY_REPORT_SQL = f"""
SELECT * FROM ({_orphans_sql("customer_key", "dim_customers", "customer")}
  UNION ALL {_orphans_sql("product_key", "dim_products", "product")})
ORDER BY 1, 2
"""


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in columns:
        if kind == "timestamp":
            fmt = lambda e: (f"CASE WHEN microsecond({e}) % 1000000 = 0 THEN strftime({e}, '%Y-%m-%d %H:%M:%S') "
                             f"ELSE strftime({e}, '%Y-%m-%d %H:%M:%S.%f') END")
        else:
            fmt = lambda e: f"CAST({e} AS VARCHAR)"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count, "
            f"{fmt(f'min({name})')} AS min_value, {fmt(f'max({name})')} AS max_value FROM {table}")
    return "\nUNION ALL ".join(parts)


def _kinds(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, "timestamp" if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) else "other")
            for f in schema.fields]


def _column_profile_sql() -> str:
    from ledgerlens.sources.tables import SCHEMAS

    body = "\nUNION ALL ".join(_profile_sql(t, _kinds(s)) for t, s in SCHEMAS.items() if t in PROFILED)
    return f"SELECT * FROM (\n{body}) ORDER BY table_name, column_name"


COLUMN_PROFILE_SQL = _column_profile_sql()

PRICE_CONSISTENCY_SQL = """
SELECT p.category, CAST(year(f.order_date) AS BIGINT) AS order_year, count(*) AS lines,
       count(*) FILTER (WHERE f.sales_amount <> f.price * f.quantity) AS inconsistent_lines,
       CAST(coalesce(sum(f.sales_amount - f.price * f.quantity)
                     FILTER (WHERE f.sales_amount <> f.price * f.quantity), 0) AS BIGINT) AS amount_gap
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL AND f.sales_amount IS NOT NULL AND f.quantity IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""

PRODUCT_MARGIN_SQL = """
SELECT p.category, CAST(year(f.order_date) AS BIGINT) AS order_year,
       CAST(sum(f.sales_amount) AS BIGINT) AS revenue, CAST(sum(p.cost * f.quantity) AS BIGINT) AS cost_of_goods,
       CAST(sum(f.sales_amount) - sum(p.cost * f.quantity) AS BIGINT) AS margin,
       CASE WHEN sum(f.sales_amount) <> 0
            THEN (sum(f.sales_amount) - sum(p.cost * f.quantity))::DOUBLE / sum(f.sales_amount) END AS margin_rate
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL AND f.sales_amount IS NOT NULL AND f.quantity IS NOT NULL AND p.cost IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""
