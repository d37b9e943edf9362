"""Cheap, single-pass estimates over the fact table.

Each estimate runs as one aggregation whose per-task state has a fixed size (a quantile
sketch per category) or is bounded by the catalogue (one counter per product), so the
cost grows with the lines only through the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import grand_total


def order_value_quantiles(sales: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales per category.

    ``percentile_approx`` keeps a Greenwald-Khanna sketch per group and per task and merges
    them; each answer is an actual value whose rank is within ``1/accuracy`` of the lines
    of the exact rank.
    """
    lines = sales.where(F.col("sales_amount").isNotNull()).select("product_key", "sales_amount")
    prod = products.select(F.col("product_key").alias("__pkey"), "category")
    joined = lines.join(prod, lines["product_key"] == prod["__pkey"], "left")
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    return (joined.groupBy("category")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("__q"))
            .select("category", "lines", F.col("__q")[0].cast("long").alias("p50"),
                    F.col("__q")[1].cast("long").alias("p90"), F.col("__q")[2].cast("long").alias("p99"))
            .orderBy(F.col("category").asc_nulls_first()))


def top_products_by_lines(sales: DataFrame, share_percent: float = 0.75) -> DataFrame:
    """Products holding more than ``share_percent`` percent of all lines with a known product.

    Counting per product is a single aggregation whose per-task state is one counter per
    product, so the counts are exact at the price of an approximation's pass; the default
    cut at 0.75% keeps every product above 1% and none at or below 0.5%. The total number
    of lines is taken from the per-product counts, not from a second scan.
    """
    counts = (sales.where(F.col("product_key").isNotNull())
              .groupBy("product_key").agg(F.count(F.lit(1)).alias("est_lines")))
    total = grand_total(counts, "est_lines")
    return (counts.where(F.col("est_lines") * 100.0 > total * share_percent)
            .orderBy(F.desc("est_lines"), "product_key"))
