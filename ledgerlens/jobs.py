"""One entry point per published query: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the tables it needs from ``tables_dir`` (a folder holding
``fact_sales.parquet``, ``dim_customers.parquet``, ``dim_products.parquet`` and
``customer_updates.parquet``) and returns the lazy result of one analysis. Jobs that
publish or store output write below the session's checkpoint folder.

Reports and models look at the data as of a day, today unless ``as_of`` names another one.
"""

from __future__ import annotations

from datetime import date, timedelta
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.joins import with_customers, with_products
from ledgerlens.operators.materialize import materialize, stored
from ledgerlens.plans import (
    approx,
    audience,
    baskets,
    comparisons,
    customers,
    dimensions,
    models,
    order_system,
    quality,
    recommendations,
    refresh,
    reports,
    segments,
    timelines,
    trends,
)
from ledgerlens.sources import publish as publishing
from ledgerlens.streaming import jobs as streaming
from ledgerlens.streaming import keyed
from ledgerlens.sources.tables import (
    check_stored_columns,
    read_customer_updates,
    read_dim_customers,
    read_dim_products,
    read_fact_sales,
    read_table,
    table_path,
)

def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_fact_sales(spark, tables_dir)


# ---------------------------------------------------------------------------- trends

def sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.sales_trend(_fact(spark, tables_dir), "month")


def sales_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.sales_trend(_fact(spark, tables_dir), "quarter")


def sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.sales_trend(_fact(spark, tables_dir), "year")


def sales_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.daily_sales(_fact(spark, tables_dir))


def cumulative_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cumulative_sales(_fact(spark, tables_dir), reset="year")


def cumulative_sales_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cumulative_sales(_fact(spark, tables_dir), reset=None)


def month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.month_over_month_growth(_fact(spark, tables_dir))


def moving_average_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.moving_average_sales(_fact(spark, tables_dir))


def weekday_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.weekday_sales(_fact(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.late_arrivals(_fact(spark, tables_dir))


def shipping_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.shipping_lead_time(_fact(spark, tables_dir))


def order_fulfilment_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.order_fulfilment_by_product(_fact(spark, tables_dir), read_dim_products(spark, tables_dir))


def reported_sales_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.reported_sales_revisions(_fact(spark, tables_dir))


def approx_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.approx_customers_by_month(_fact(spark, tables_dir))


# ---------------------------------------------------------------------------- joins

def sales_with_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_products(_fact(spark, tables_dir), read_dim_products(spark, tables_dir))


def sales_with_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_customers(_fact(spark, tables_dir), read_dim_customers(spark, tables_dir))


def _product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_products(_fact(spark, tables_dir), read_dim_products(spark, tables_dir))


# ---------------------------------------------------------------------------- comparisons

def product_yearly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.yearly_performance(_product_lines(spark, tables_dir), by="product_name", measure="sales")


def customer_yearly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    yearly = comparisons.sums_per_customer(_fact(spark, tables_dir), F.trunc("order_date", "year").alias("order_date"))
    return comparisons.yearly_performance(with_customers(yearly, read_dim_customers(spark, tables_dir)), by="customer_key", measure="sales")


def product_order_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.yearly_performance(_product_lines(spark, tables_dir), by="product_name", measure="orders")


def category_yearly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.yearly_performance(_product_lines(spark, tables_dir), by="category", measure="sales")


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.part_to_whole(_product_lines(spark, tables_dir), by="category")


def product_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.part_to_whole(_product_lines(spark, tables_dir), by="product_key")


def subcategory_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.subcategory_share(_product_lines(spark, tables_dir))


def category_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.category_share_by_year(_fact(spark, tables_dir), read_dim_products(spark, tables_dir))


def category_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.category_return_rates(_fact(spark, tables_dir), read_dim_products(spark, tables_dir))


def country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    spend = comparisons.sums_per_customer(_fact(spark, tables_dir))
    return comparisons.country_share(with_customers(spend, read_dim_customers(spark, tables_dir)))


def dashboard_sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.sales_cube(_fact(spark, tables_dir), read_dim_customers(spark, tables_dir),
                                  read_dim_products(spark, tables_dir))


def category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.hierarchy_rollup(_product_lines(spark, tables_dir))


def category_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.category_monthly_trend(_product_lines(spark, tables_dir))


def sales_pivot_category_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.category_year_pivot(_product_lines(spark, tables_dir))


# ---------------------------------------------------------------------------- segments

def product_cost_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.product_cost_segments(read_dim_products(spark, tables_dir))


def cost_band_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.cost_band_sales(_fact(spark, tables_dir), read_dim_products(spark, tables_dir))


def product_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.product_abc_classes(_fact(spark, tables_dir), read_dim_products(spark, tables_dir))


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.top_products_per_category(_fact(spark, tables_dir), read_dim_products(spark, tables_dir))


def customer_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.customer_spending(_fact(spark, tables_dir), read_dim_customers(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.customer_segments(_fact(spark, tables_dir), read_dim_customers(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.top_customers(_fact(spark, tables_dir), read_dim_customers(spark, tables_dir))


def pareto_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.pareto_customers(_fact(spark, tables_dir))


def rfm_scores(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    return segments.rfm_scores(_fact(spark, tables_dir), as_of or date.today())


def dormant_customers(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    return segments.dormant_customers(_fact(spark, tables_dir), read_dim_customers(spark, tables_dir), as_of or date.today())


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_migration(_fact(spark, tables_dir))


# ---------------------------------------------------------------------------- reports

def customer_report(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Publish the customer report as table and view ``report_customers``."""
    check_stored_columns(spark, tables_dir, "fact_sales", reports.CUSTOMER_REPORT_FACT_COLUMNS)
    check_stored_columns(spark, tables_dir, "dim_customers", reports.CUSTOMER_REPORT_DIM_COLUMNS)
    df = reports.customer_report(_fact(spark, tables_dir), read_dim_customers(spark, tables_dir), as_of or date.today())
    return publishing.publish(df, "report_customers")


def product_report(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Publish the product report as table and view ``report_products``."""
    check_stored_columns(spark, tables_dir, "fact_sales", reports.PRODUCT_REPORT_FACT_COLUMNS)
    check_stored_columns(spark, tables_dir, "dim_products", reports.PRODUCT_REPORT_DIM_COLUMNS)
    df = reports.product_report(_fact(spark, tables_dir), read_dim_products(spark, tables_dir), as_of or date.today())
    return publishing.publish(df, "report_products")


def customer_report_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_report_monthly(_fact(spark, tables_dir))


def customer_report_changes(spark: SparkSession, tables_dir: str, previous_as_of: date | None = None,
                            as_of: date | None = None) -> DataFrame:
    """Publish the customer report as of two days and return the customers whose segment changed.

    The days are the first of this month and of the month before, unless given.
    Each report has only the lines loaded before its day and is published under it, as
    ``report_customers_<yyyymmdd>``; publishing a day again leaves other days as they are.
    """
    as_of = as_of or date.today().replace(day=1)
    previous_as_of = previous_as_of or (as_of - timedelta(days=1)).replace(day=1)
    days = []
    for day in (previous_as_of, as_of):
        loaded = _fact(spark, tables_dir).where(F.col("loaded_at") < F.lit(day).cast("timestamp_ntz"))
        report = reports.customer_report(loaded, read_dim_customers(spark, tables_dir), day)
        days.append(publishing.publish(report, f"report_customers_{day:%Y%m%d}"))
    return reports.segment_changes(*days)


def order_system_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the order system's tables, publish lines and customers, and the customer report made from them."""
    source = lambda name: spark.read.parquet(table_path(tables_dir, name))
    lines = publishing.publish(order_system.sales_lines(source("lineitem"), source("orders")), "order_system_sales")
    buyers = source("customer").select(F.col("c_custkey").alias("customer_key"), F.col("c_name").alias("customer_name"))
    buyers = publishing.publish(buyers, "order_system_customers")
    return publishing.publish(order_system.customer_report(lines, buyers), "order_system_report")


def order_system_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, performance and product analyses of the order system's sales, to the cent.

    Publishes the cumulative sales as ``order_system_cumulative_sales``, the product report as
    ``order_system_products`` and the yearly performance by product name, which is returned, as
    ``order_system_performance``.
    """
    source = lambda name: spark.read.parquet(table_path(tables_dir, name))
    lines = publishing.publish(order_system.sales_lines(source("lineitem"), source("orders")), "order_system_sales")
    parts = order_system.products(source("part"))
    publishing.publish(trends.cumulative_sales(lines), "order_system_cumulative_sales")
    numbered = lines.withColumn("order_number", F.col("order_number").cast("string"))
    publishing.publish(reports.product_report(numbered, parts, date.today()), "order_system_products")
    return publishing.publish(comparisons.yearly_performance(with_products(lines, parts)), "order_system_performance")


def discount_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_system.discount_response(spark.read.parquet(table_path(tables_dir, "lineitem")))


# ---------------------------------------------------------------------------- behaviour

def matched_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.matched_returns(_fact(spark, tables_dir))


def open_orders_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.open_orders_by_day(_fact(spark, tables_dir))


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.conversion_funnel(read_table(spark, tables_dir, "events"))


def customer_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored summaries of each day's customers, with those of newly loaded lines added.

    Only lines loaded since the last call are read. Late lines for an old day add a second summary of that day;
    summaries unite without counting anybody twice, so a repeated call changes no result.
    """
    name = f"customer_days_{crc32(tables_dir.rstrip('/').encode()):08x}"
    known = publishing.appended(spark, name, f"{audience.SUMMARY}, loaded_until timestamp_ntz")
    before = known.agg(F.max("loaded_until")).first()[0]
    lines = _fact(spark, tables_dir)
    newest = lines.agg(F.max("loaded_at")).first()[0]
    if newest is not None and (before is None or newest > before):
        new = lines if before is None else lines.where(F.col("loaded_at") > F.lit(before))
        publishing.append(audience.summarise_days(new.where(F.col("loaded_at") <= F.lit(newest))).withColumn("loaded_until", F.lit(newest)), name)
    return publishing.appended(spark, name, audience.SUMMARY)


def customers_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated customers between, and in both of, all pairs of quarters, from the stored summaries of days."""
    return audience.customers_by_quarters(customer_days(spark, tables_dir))


def customer_purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.event_gaps(_fact(spark, tables_dir), "customer_key")


def product_sale_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.event_gaps(_fact(spark, tables_dir), "product_key")


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.cohort_retention(_fact(spark, tables_dir))


def new_vs_returning_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.new_vs_returning(_fact(spark, tables_dir))


def revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.revenue_bridge(_fact(spark, tables_dir))


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.repeat_purchase_rate(_fact(spark, tables_dir))


def first_purchase_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.first_purchase_category(_fact(spark, tables_dir), read_dim_products(spark, tables_dir))


def possible_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.possible_duplicate_customers(read_dim_customers(spark, tables_dir))


def age_group_sales(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    return customers.age_group_sales(_fact(spark, tables_dir), read_dim_customers(spark, tables_dir),
                                     read_dim_products(spark, tables_dir), as_of or date.today())


def product_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.product_lifecycle(_fact(spark, tables_dir), read_dim_products(spark, tables_dir))


# ---------------------------------------------------------------------------- baskets

def order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.order_summary(_fact(spark, tables_dir))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.basket_size_distribution(_fact(spark, tables_dir))


def order_value_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.order_value_bands(_fact(spark, tables_dir))


def product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.product_pairs(_fact(spark, tables_dir), min_orders=5)


def frequent_product_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.frequent_product_sets(_fact(spark, tables_dir), min_orders=20)


def category_crossover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.category_crossover(_fact(spark, tables_dir), read_dim_products(spark, tables_dir))


# ---------------------------------------------------------------------------- quality

def fact_sales_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deduplicated order lines as table ``fact_sales_dedup`` and return them."""
    return publishing.publish(quality.dedup_lines(_fact(spark, tables_dir)), "fact_sales_dedup")


def fact_sales_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish passing lines as ``fact_sales_clean`` and failing ones, with reason, as ``fact_sales_quarantine``.

    The lines are validated once and stored; both tables are taken from the stored rows. Returns
    the quarantined lines.
    """
    checked = materialize(quality.validate_lines(_fact(spark, tables_dir), read_dim_customers(spark, tables_dir),
                                                 read_dim_products(spark, tables_dir)))
    publishing.publish(checked.where(F.col("reason").isNull()).drop("reason"), "fact_sales_clean")
    return publishing.publish(checked.where(F.col("reason").isNotNull()), "fact_sales_quarantine")


def orphan_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_key_report(_fact(spark, tables_dir), read_dim_customers(spark, tables_dir),
                                     read_dim_products(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_profile({name: read_table(spark, tables_dir, name) for name in quality.PROFILED})


def price_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.price_consistency(_fact(spark, tables_dir), read_dim_products(spark, tables_dir))


def product_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.product_margin(_fact(spark, tables_dir), read_dim_products(spark, tables_dir))


# ---------------------------------------------------------------------------- dimension upkeep

def customer_dim_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the change feed into the stored customer dimension, which starts as ``dim_customers``.

    Each tables folder has a stored dimension of its own, so feeds delivered there one after
    another add up. View ``dim_customers_merged`` shows the result.
    """
    name = f"dim_customers_merged_{crc32(tables_dir.rstrip('/').encode()):08x}"
    stored = publishing.is_published(spark, name)
    current = publishing.published(spark, name) if stored else read_dim_customers(spark, tables_dir)
    merged = publishing.publish(dimensions.upsert_customers(current, read_customer_updates(spark, tables_dir)), name, view=False)
    merged.createOrReplaceTempView("dim_customers_merged")
    return merged


def customer_dim_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.customer_history(read_dim_customers(spark, tables_dir),
                                       read_customer_updates(spark, tables_dir))


def sales_with_customer_at_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with their customer's attributes of the order day.

    The history is stored first. Spark splits the lines of a very large customer over several tasks only if
    both sides of the join are plain tables.
    """
    history = dimensions.customer_history(read_dim_customers(spark, tables_dir), read_customer_updates(spark, tables_dir))
    return dimensions.with_customer_at_order(_fact(spark, tables_dir), stored(history, "customer-history"))


def product_catalogue_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the cleaned product dimension as table ``dim_products_clean``; analyses take it like the stored one."""
    return publishing.publish(dimensions.clean_catalogue(read_dim_products(spark, tables_dir)), "dim_products_clean")


# ---------------------------------------------------------------------------- estimates

def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.order_value_quantiles(_fact(spark, tables_dir), read_dim_products(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.top_products_by_lines(_fact(spark, tables_dir))


# ---------------------------------------------------------------------------- streaming

def fact_sales_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream delivered lines into the stored sales table; returns the stored table."""
    return streaming.ingest_fact_sales(spark, tables_dir)


def stream_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming.stream_sales_by_month(spark, tables_dir)


def stream_customer_report(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    return streaming.stream_customer_report(spark, tables_dir, as_of or date.today())


def stream_load_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming.stream_load_volume(spark, tables_dir)


def stream_sales_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.stream_sales_dedup(spark, tables_dir)


def stream_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.stream_visits(spark, tables_dir)


def stream_dormant_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.stream_dormant_customers(spark, tables_dir)


# ---------------------------------------------------------------------------- refresh and models

def analytics_refresh(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Republish the nine standard analyses; returns rows written per analysis."""
    return refresh.refresh_analyses(spark, _fact(spark, tables_dir), read_dim_customers(spark, tables_dir),
                                    read_dim_products(spark, tables_dir), as_of or date.today())


def customer_clusters(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    return models.customer_clusters(_fact(spark, tables_dir), read_dim_customers(spark, tables_dir), as_of or date.today())


def churn_model(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    return models.churn_scores(_fact(spark, tables_dir), read_dim_customers(spark, tables_dir), as_of or date.today())


def customer_value_model(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    return models.customer_value(_fact(spark, tables_dir), read_dim_customers(spark, tables_dir), as_of or date.today())


def customer_lifetime_value(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Expected spend per customer; table ``customer_lifetime_value_check`` tells how the year before was met."""
    publishing.publish(models.check_lifetime_value(_fact(spark, tables_dir), as_of or date.today()), "customer_lifetime_value_check")
    return models.lifetime_value(_fact(spark, tables_dir), as_of or date.today())


def product_recommendations(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Ten products for each customer; table ``product_recommendations_check`` tells how those of half a year ago did."""
    products = read_dim_products(spark, tables_dir)
    bought = stored(recommendations.first_purchases(_fact(spark, tables_dir), products), "first-purchases")
    day = as_of or date.today()
    publishing.publish(recommendations.check_purchases(bought, products, models.months_before(day, 6), day), "product_recommendations_check")
    return recommendations.recommend_products(bought, products)


def sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = models.monthly_category_sales(_fact(spark, tables_dir), read_dim_products(spark, tables_dir))
    return models.seasonal_forecast(monthly, horizon=12)
