"""Joining order lines to a dimension.

No join hint is given on purpose. Catalyst broadcasts a dimension side only when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and AQE re-checks the
actual size after the scan; a dimension that grows with the data (customers) beyond that
bound is joined by a shuffled sort-merge join, where AQE's skew handling splits the
partition of a very large customer (one customer can hold a tenth of all lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FACT_KEY = "__fact_{}"


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Attach ``dim``'s columns to each fact row with an equal ``key``.

    The output carries the *dimension's* copy of the key, placed with the dimension's
    columns after the fact's: for a left join it is null on lines whose key is null or
    matches no dimension row, so all such lines fall into one group when grouping by it.
    ``how`` is ``left`` (keep every line) or ``inner`` (drop unmatched lines).
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    tmp = _FACT_KEY.format(key)
    f = fact.withColumnRenamed(key, tmp)
    joined = f.join(dim, f[tmp] == dim[key], how)
    fact_cols = [c for c in f.columns if c != tmp]
    return joined.select(*[f[c] for c in fact_cols], *[dim[c] for c in dim.columns])


def with_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with their product's attributes; lines with an unknown product are kept."""
    return join_dimension(sales, products, "product_key", "left")


def with_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines with their customer's attributes; lines with an unknown customer are kept."""
    return join_dimension(sales, customers, "customer_key", "left")


def matched_flag(fact: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the fact row's ``key`` exists in ``dim``.

    Only the dimension's key column is read, so the join side stays as narrow as possible.
    """
    keys = dim.select(F.col(key).alias("__dim_key")).where(F.col("__dim_key").isNotNull()).distinct()
    joined = fact.join(keys, fact[key] == keys["__dim_key"], "left")
    return joined.withColumn(flag, F.col("__dim_key").isNotNull()).drop("__dim_key")


# ---------------------------------------------------------------------------- reference SQL
# The same joins as plain SQL over views named after the input tables (DuckDB dialect).

SALES_WITH_PRODUCTS_SQL = """
SELECT f.order_number, f.customer_key, f.order_date, f.shipping_date, f.due_date, f.sales_amount,
       f.quantity, f.price, f.loaded_at, p.*
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
"""

SALES_WITH_CUSTOMERS_SQL = """
SELECT f.order_number, f.product_key, f.order_date, f.shipping_date, f.due_date, f.sales_amount,
       f.quantity, f.price, f.loaded_at, c.*
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
"""
