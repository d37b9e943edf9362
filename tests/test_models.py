"""Models are judged on held-out customers or held-out months, never on their training rows."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ledgerlens.plans import models
from ledgerlens.sources.tables import read_dim_customers, read_dim_products, read_fact_sales

AS_OF = date(2026, 1, 1)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    d = f"{data_root}/sf0.01"
    return read_fact_sales(spark, d), read_dim_customers(spark, d), read_dim_products(spark, d)


def test_churn_model_ranks_held_out_customers(tables):
    sales, customers, _ = tables
    frame = models._training_frame(sales, customers, date(2025, 1, 1), date(2025, 7, 1))
    train, held_out = models.holdout_split(frame)
    model = models.fit_churn(train)
    scored = model.transform(models._assembled(held_out).join(held_out.select("customer_key", "churned"),
                                                              "customer_key"))
    auc = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    # On these tables the best single feature (order frequency) ranks held-out churn at an
    # AUC of about 0.6, so the model is required to be clearly better than chance.
    assert auc > 0.55, auc


@pytest.mark.parametrize("day", [date(2024, 1, 1), date(2025, 1, 1), AS_OF])
def test_expected_spend_meets_the_total_and_beats_one_value_for_all(tables, day):
    check = models.check_lifetime_value(tables[0], day).first()
    assert abs(check["expected_total"] / check["actual_total"] - 1) < 0.2, check
    # no single value, the median included, has a smaller squared error than the mean
    assert check["model_error"] < check["mean_error"], check


def test_customer_value_covers_known_customers(tables):
    sales, customers, _ = tables
    out = models.customer_value(sales, customers, AS_OF)
    assert out.count() == models.customer_features(sales, customers, AS_OF).count()
    assert out.where("predicted_spend is null or predicted_spend < 0").count() == 0


def test_clusters_cover_every_customer_once_and_are_ordered_by_spend(tables):
    sales, customers, _ = tables
    out = models.customer_clusters(sales, customers, AS_OF, k=4)
    features = models.customer_features(sales, customers, AS_OF)
    assert out.count() == features.count() == out.select("customer_key").distinct().count()
    spend = out.groupBy("cluster").agg(F.avg("monetary").alias("m")).orderBy("cluster").collect()
    assert [r["cluster"] for r in spend] == [0, 1, 2, 3]
    assert [r["m"] for r in spend] == sorted(r["m"] for r in spend)


def test_seasonal_forecast_beats_flat_forecast_on_held_out_year(tables):
    sales, _, products = tables
    monthly = models.monthly_category_sales(sales, products)
    history = monthly.where(F.col("order_month") < F.lit(date(2025, 1, 1)))
    actual = monthly.where(F.col("order_month") >= F.lit(date(2025, 1, 1)))
    forecast = models.seasonal_forecast(history, horizon=12)
    assert forecast.count() == 12 * history.select("category").distinct().count()
    flat = (history.where(F.col("order_month") >= F.lit(date(2024, 1, 1)))
            .groupBy("category").agg(F.avg("sales").alias("flat")))
    cmp = (actual.join(forecast, ["category", "order_month"]).join(flat, "category")
           .select(F.sum(F.abs(F.col("forecast_sales") - F.col("sales"))).alias("seasonal"),
                   F.sum(F.abs(F.col("flat") - F.col("sales"))).alias("flat")).first())
    assert cmp["seasonal"] < cmp["flat"], cmp
