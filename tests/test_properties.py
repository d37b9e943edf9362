"""Relations that must hold between results, whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import trends
from ledgerlens.sources.tables import read_dim_customers, read_dim_products, read_fact_sales


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_months_add_up_to_years(spark, tables_dir):
    months = jobs.sales_by_month(spark, tables_dir).groupBy(F.year("order_date").alias("y")).agg(
        F.sum("total_sales").alias("s"), F.sum("total_quantity").alias("q"))
    years = jobs.sales_by_year(spark, tables_dir).select(F.year("order_date").alias("y"),
                                                         F.col("total_sales").alias("s"),
                                                         F.col("total_quantity").alias("q"))
    assert sorted(months.collect()) == sorted(years.collect())


def test_last_running_total_of_a_year_is_the_year(spark, tables_dir):
    cum = jobs.cumulative_sales(spark, tables_dir)
    last = (cum.groupBy(F.year("order_date").alias("y"))
            .agg(F.max_by("rolling_total_sales", "order_date").alias("s")))
    years = jobs.sales_by_year(spark, tables_dir).select(F.year("order_date").alias("y"),
                                                         F.col("total_sales").alias("s"))
    assert sorted(last.collect()) == sorted(years.collect())


def test_cost_bands_count_every_product(spark, tables_dir):
    bands = jobs.product_cost_segments(spark, tables_dir)
    assert bands.select(F.sum("total_products")).first()[0] == read_dim_products(spark, tables_dir).count()


def test_rollup_levels_each_sum_to_the_grand_total(spark, tables_dir):
    r = jobs.category_rollup(spark, tables_dir)
    totals = {row["level"]: row["s"] for row in r.groupBy("level").agg(F.sum("total_sales").alias("s")).collect()}
    assert len(set(totals.values())) == 1 and set(totals) == {0, 1, 2, 3}


def test_subcategory_shares_add_up_to_one(spark, tables_dir):
    s = jobs.subcategory_share(spark, tables_dir).where(F.col("share").isNotNull())
    for row in s.groupBy("category").agg(F.sum("share").alias("t")).collect():
        assert abs(row["t"] - 1.0) < 1e-9


def test_repartitioned_input_gives_the_same_result(spark, tables_dir):
    sales = read_fact_sales(spark, tables_dir)
    a = trends.sales_trend(sales, "month").collect()
    b = trends.sales_trend(sales.repartition(7), "month").collect()
    assert a == b


def test_quarantine_and_clean_lines_make_up_the_input(spark, tables_dir):
    bad = jobs.fact_sales_quarantine(spark, tables_dir)
    clean = spark.table("fact_sales_clean")
    assert bad.count() + clean.count() == read_fact_sales(spark, tables_dir).count()
    assert clean.columns == read_fact_sales(spark, tables_dir).columns


def test_upsert_rerun_changes_nothing(spark, tables_dir):
    from ledgerlens.plans import dimensions
    from ledgerlens.sources.tables import read_customer_updates

    updates = read_customer_updates(spark, tables_dir)
    once = dimensions.upsert_customers(read_dim_customers(spark, tables_dir), updates)
    twice = dimensions.upsert_customers(once, updates)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_profile_of_timestamps_matches_a_brute_force_count(spark):
    from datetime import datetime

    from pyspark.sql import types as T

    from ledgerlens.plans import quality

    # Made-up instants: before 1970, with and without microseconds, repeated and null.
    values = [datetime(1969, 12, 31, 23, 59, 59, 999999), datetime(1900, 1, 1, 0, 0, 0),
              datetime(2018, 1, 2, 0, 4, 52), datetime(2018, 1, 2, 0, 4, 52), datetime(2025, 12, 31, 23, 59, 59, 5),
              datetime(2020, 2, 29, 12, 0, 0, 120000), None]
    schema = T.StructType([T.StructField("t", T.TimestampNTZType())])
    df = spark.createDataFrame([(v,) for v in values], schema)
    row = quality.profile_table(df, "x").collect()[0]
    known = [v for v in values if v is not None]

    def text(v):
        base = v.strftime("%Y-%m-%d %H:%M:%S")
        return base if v.microsecond == 0 else f"{base}.{v.microsecond:06d}"

    assert (row.row_count, row.null_count, row.distinct_count) == (len(values), 1, len(set(known)))
    assert (row.min_value, row.max_value) == (text(min(known)), text(max(known)))


def test_stored_intermediate_has_the_same_rows_below_the_checkpoint_folder(spark, tables_dir):
    import contextlib
    import io
    from pathlib import Path

    from ledgerlens.operators.materialize import materialize
    from ledgerlens.session import checkpoint_dir

    lines = read_fact_sales(spark, tables_dir).select("order_number", "product_key").distinct()
    stored = materialize(lines)
    assert sorted(stored.collect(), key=repr) == sorted(lines.collect(), key=repr)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        stored.explain()
    assert "Scan ExistingRDD" in plan.getvalue()
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert Path(folder).resolve().is_relative_to(Path(checkpoint_dir(spark).removeprefix("file:")).resolve())
