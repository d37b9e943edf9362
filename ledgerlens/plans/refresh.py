"""Refreshing the nine standard analyses as published tables.

Each run writes every analysis to a new folder, then records the run in a manifest table
with a single append (one committed write), and only then points the session views at
the new folders. Readers resolve an analysis through the manifest's latest complete run,
so a run that fails half-way leaves the previous outputs in place and readable. The
inputs are read once and the same DataFrames feed all nine analyses, so every analysis
sees the same listing of input files.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.joins import with_products
from ledgerlens.plans import comparisons, reports, segments, trends
from ledgerlens.sources.publish import new_run_id, output_root

Analysis = Callable[[DataFrame, DataFrame, DataFrame, date], DataFrame]

# The nine standard analyses, in their usual reading order.
STANDARD_ANALYSES: dict[str, Analysis] = {
    "sales_by_month": lambda s, c, p, d: trends.sales_trend(s, "month"),
    "sales_by_year": lambda s, c, p, d: trends.sales_trend(s, "year"),
    "cumulative_sales": lambda s, c, p, d: trends.cumulative_sales(s, reset="year"),
    "product_yearly_performance": lambda s, c, p, d: comparisons.yearly_performance(with_products(s, p)),
    "category_share": lambda s, c, p, d: comparisons.part_to_whole(with_products(s, p), "category"),
    "product_cost_segments": lambda s, c, p, d: segments.product_cost_segments(p),
    "customer_segments": lambda s, c, p, d: segments.customer_segments(s, c),
    "customer_report": lambda s, c, p, d: reports.customer_report(s, c, d),
    "product_report": lambda s, c, p, d: reports.product_report(s, p, d),
}

# Session views registered over the two reports, as dashboards know them.
REPORT_VIEWS = {"customer_report": "report_customers", "product_report": "report_products"}

MANIFEST_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("analysis", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows_written", T.LongType()),
])


def _analytics_root(spark: SparkSession) -> str:
    return f"{output_root(spark)}/analytics"


def refresh_analyses(spark: SparkSession, sales: DataFrame, customers: DataFrame, products: DataFrame,
                     as_of: date) -> DataFrame:
    """Write all nine analyses, record the run, register views; return rows written per analysis."""
    root = _analytics_root(spark)
    run_id = new_run_id()
    written = []
    for name, analysis in STANDARD_ANALYSES.items():
        path = f"{root}/{name}/run={run_id}"
        analysis(sales, customers, products, as_of).write.mode("errorifexists").parquet(path)
        # The row count comes from the committed files' footers, not from recomputing.
        written.append((name, path, spark.read.parquet(path).count()))
    finished = datetime.now()
    record = spark.createDataFrame([(run_id, finished, n, p, c) for n, p, c in written], MANIFEST_SCHEMA)
    record.write.mode("append").parquet(f"{root}/_manifest")
    for name, path, _ in written:
        stored = spark.read.parquet(path)
        stored.createOrReplaceTempView(name)
        if name in REPORT_VIEWS:
            stored.createOrReplaceTempView(REPORT_VIEWS[name])
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/_manifest")
    return manifest.where(F.col("run_id") == run_id).select("analysis", "rows_written")


def current_analysis(spark: SparkSession, name: str) -> DataFrame:
    """The latest completely refreshed output of one analysis."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{_analytics_root(spark)}/_manifest")
    latest = manifest.where(F.col("analysis") == name).orderBy(F.desc("finished_at")).limit(1).collect()
    if not latest:
        raise LookupError(f"analysis {name} has not been refreshed yet")
    return spark.read.parquet(latest[0]["path"])


# ---------------------------------------------------------------------------- reference SQL
# Rows each analysis writes, as plain SQL over views named after the input tables, built
# from the analyses' own reference statements (DuckDB dialect).

def _refresh_sql() -> str:
    statements = {
        "sales_by_month": trends.SALES_BY_MONTH_SQL,
        "sales_by_year": trends.SALES_BY_YEAR_SQL,
        "cumulative_sales": trends.CUMULATIVE_SALES_SQL,
        "product_yearly_performance": comparisons.PRODUCT_YEARLY_PERFORMANCE_SQL,
        "category_share": comparisons.CATEGORY_SHARE_SQL,
        "product_cost_segments": segments.PRODUCT_COST_SEGMENTS_SQL,
        "customer_segments": segments.CUSTOMER_SEGMENTS_SQL,
        # a row for each known buyer, and one for all others
        "customer_report": "SELECT DISTINCT d.customer_key FROM fact_sales s LEFT JOIN dim_customers d USING (customer_key) WHERE s.order_date IS NOT NULL",
        "product_report": reports.PRODUCT_REPORT_SQL,
    }
    parts = [f"SELECT '{name}' AS analysis, count(*) AS rows_written FROM ({sql})" for name, sql in statements.items()]
    return "\nUNION ALL\n".join(parts)


ANALYTICS_REFRESH_SQL = _refresh_sql()
