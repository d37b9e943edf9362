"""The session settings bound what one task reads."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date

from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators.materialize import spread
from ledgerlens.plans import models
from ledgerlens.session import apply_recommended_conf, apply_sales_conf
from ledgerlens.sources.tables import SCHEMAS


def test_tasks_read_little_of_a_large_table(spark, tmp_path):
    """One core is wanted at least, so only the settings' size can cut the file, as with tables much larger than the cluster."""
    path = str(tmp_path / "amounts")
    spark.range(5_000_000, numPartitions=1).select(F.rand(1).alias("amount")).write.parquet(path)
    apply_recommended_conf(spark)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_lines_of_a_large_customer_are_split(spark):
    """One key has three times the rows of other partitions. The sizes are lowered, so that a small table counts as large."""
    apply_recommended_conf(spark)
    small = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
             "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8"}
    before = {key: spark.conf.get(key) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        lines = spark.range(0, 200_000, numPartitions=8).select(F.when(F.col("id") % 4 == 0, 7).otherwise(F.col("id")).alias("customer_key"), F.rand(1).alias("amount"))
        joined = lines.join(spark.range(1000).withColumnRenamed("id", "customer_key"), "customer_key", "left")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@contextmanager
def small_sizes(spark):
    """Sizes lowered so that a small table counts as large, with few shuffle partitions."""
    small = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "4"}
    before = {key: spark.conf.get(key, None) for key in small}
    apply_recommended_conf(spark)
    apply_sales_conf(spark)
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_a_grouping_of_many_lines_gets_more_tasks(spark):
    with small_sizes(spark):
        orders = spark.range(0, 200_000, numPartitions=4).groupBy(F.xxhash64("id")).agg(F.count("*").alias("n")).select(F.spark_partition_id().alias("task"))
        assert orders.distinct().count() > 20


def test_lines_of_a_large_customer_are_split_for_their_attributes_at_order(spark, tmp_path):
    """Made-up tables in which one customer has a quarter of all lines."""
    key = F.when(F.col("id") % 4 == 0, 7).otherwise(F.col("id") % 1000)
    rows = {"fact_sales": spark.range(0, 200_000, numPartitions=8).select(key.alias("customer_key"), F.lit("2024-01-01").cast("date").alias("order_date"), F.rand(1).cast("string").alias("order_number")),
            "dim_customers": spark.range(1000).select(F.col("id").alias("customer_key"), F.lit("France").alias("country")),
            "customer_updates": spark.range(10).select(F.col("id").alias("customer_key"), F.lit("delete").alias("op"), F.lit("2025-01-01").cast("timestamp_ntz").alias("changed_at"))}
    for name, frame in rows.items():
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields if f.name not in frame.columns]
        frame.select("*", *missing).write.parquet(f"{tmp_path}/{name}.parquet")
    with small_sizes(spark):
        lines = jobs.sales_with_customer_at_order(spark, str(tmp_path))
        found = lines.collect()
        assert len(found) == 200_000 and {row["country"] for row in found} == {"France"}
        assert "skew=true" in lines._jdf.queryExecution().executedPlan().toString()


def dealt_anew(frame) -> bool:
    return "RebalancePartitions" in frame._jdf.queryExecution().optimizedPlan().toString()


def test_lines_of_one_row_group_are_spread_over_many_tasks(spark):
    """One task produces all lines, as if it had read them from one row group; half of them have no order number."""
    lines = spark.range(0, 200_000, numPartitions=1).select("id", F.when(F.col("id") % 2 == 0, F.col("id")).alias("order_number"))
    with small_sizes(spark):
        found = spread(lines).groupBy(F.spark_partition_id().alias("task"), F.col("order_number").isNull()).count().collect()
    assert sum(row["count"] for row in found) == 200_000
    assert len({row["task"] for row in found}) > 20


def test_lines_are_spread_before_customers_features_are_counted(spark, data_root):
    tables = f"{data_root}/sf0.001"
    assert dealt_anew(models.customer_features(jobs.read_fact_sales(spark, tables), jobs.read_dim_customers(spark, tables), date(2026, 1, 1)))


def test_lines_are_spread_before_orders_are_counted_for_expected_spend(spark, data_root, monkeypatch):
    histories = []
    monkeypatch.setattr(models, "materialize", lambda frame: histories.append(frame) or frame)
    models.lifetime_value(jobs.read_fact_sales(spark, f"{data_root}/sf0.001"), date(2026, 1, 1))
    assert [dealt_anew(frame) for frame in histories] == [True]
