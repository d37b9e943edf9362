"""Customer and sales models: behaviour clusters, churn, next-year value, category forecasts.

Features are per-customer aggregates computed with the same grouped plans as the
reports (partial aggregation, no per-line Python) and stored once per cut-off. Clusters and
churn are Spark ML estimators; churn is trained on history up to a cut-off, labelled with what
happened after it, and applied to the history up to the reporting day. Spend and sales are
estimated from past levels, which did better on held-out years than fitted trees or trends.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import days_between, month_start
from ledgerlens.operators.materialize import materialize, spread

FEATURES = ["recency_days", "frequency", "monetary", "product_breadth", "tenure_days", "recent_orders",
            "recent_spend"]


def customer_features(sales: DataFrame, customers: DataFrame, cutoff: date, recent_days: int = 180) -> DataFrame:
    """Behaviour of each known customer from their dated lines before ``cutoff``.

    recency and tenure are days from the last and first purchase to the cut-off;
    frequency counts distinct orders; monetary sums sales; breadth counts distinct products;
    recent orders and spend cover the last ``recent_days`` before the cut-off.
    """
    before = sales.where(F.col("order_date").isNotNull() & (F.col("order_date") < F.lit(cutoff))
                         & F.col("customer_key").isNotNull())
    lines = before.select("customer_key", "order_number", "product_key", "order_date", "sales_amount")
    recent = F.col("order_date") >= F.date_sub(F.lit(cutoff), recent_days)
    per_key = (spread(lines).groupBy("customer_key")
               .agg(days_between(F.max("order_date"), F.lit(cutoff)).alias("recency_days"),
                    F.count_distinct("order_number").alias("frequency"),
                    F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("monetary"),
                    F.count_distinct("product_key").alias("product_breadth"),
                    days_between(F.min("order_date"), F.lit(cutoff)).alias("tenure_days"),
                    F.count_distinct(F.when(recent, F.col("order_number"))).alias("recent_orders"),
                    F.coalesce(F.sum(F.when(recent, F.col("sales_amount"))), F.lit(0)).cast("long")
                    .alias("recent_spend")))
    return per_key.join(customers.select("customer_key"), "customer_key", "left_semi")


def _signed_log(c: str) -> Column:
    # Spend can be negative (returns); log-scale the magnitude and keep the sign.
    return F.signum(F.col(c)) * F.log1p(F.abs(F.col(c)))


def _assembled(features: DataFrame) -> DataFrame:
    logged = features.select("customer_key", *FEATURES,
                             *[_signed_log(c).alias(f"__log_{c}") for c in FEATURES])
    return logged


def _feature_pipeline() -> list:
    return [VectorAssembler(inputCols=[f"__log_{c}" for c in FEATURES], outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="features", withMean=True, withStd=True)]


def customer_clusters(sales: DataFrame, customers: DataFrame, as_of: date, k: int = 4, seed: int = 7) -> DataFrame:
    """Group known customers into ``k`` behaviour clusters (k-means on scaled log features).

    Clusters are numbered by their mean spend, 0 the lowest, so labels are stable across runs.
    """
    features = _assembled(materialize(customer_features(sales, customers, as_of)))
    model = Pipeline(stages=[*_feature_pipeline(), KMeans(k=k, seed=seed, featuresCol="features",
                                                           predictionCol="__cluster")]).fit(features)
    scored = model.transform(features)
    # One row per cluster (k rows), so numbering them in one window partition is bounded by k.
    order = (scored.groupBy("__cluster").agg(F.avg("monetary").alias("__spend"))
             .select("__cluster", F.row_number().over(Window.orderBy("__spend", "__cluster")).alias("__rank")))
    return (scored.join(F.broadcast(order), "__cluster")
            .select("customer_key", *FEATURES, (F.col("__rank") - 1).cast("int").alias("cluster"))
            .orderBy("customer_key"))


def _training_frame(sales: DataFrame, customers: DataFrame, cutoff: date, horizon_end: date) -> DataFrame:
    """Features before ``cutoff`` plus what each customer did in [cutoff, horizon_end)."""
    features = customer_features(sales, customers, cutoff)
    after = (sales.where(F.col("order_date").isNotNull() & (F.col("order_date") >= F.lit(cutoff))
                         & (F.col("order_date") < F.lit(horizon_end)) & F.col("customer_key").isNotNull())
             .groupBy("customer_key")
             .agg(F.count(F.lit(1)).alias("__later_lines"),
                  F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("double").alias("future_spend")))
    return materialize(features.join(after, "customer_key", "left")
            .withColumn("churned", F.when(F.col("__later_lines").isNull(), 1.0).otherwise(0.0))
            .withColumn("future_spend", F.coalesce("future_spend", F.lit(0.0)))
            .drop("__later_lines"))


def holdout_split(df: DataFrame, share: float = 0.2):
    """Split rows into (train, held-out) by a hash of the customer key (repeatable)."""
    bucket = F.pmod(F.xxhash64("customer_key"), F.lit(100))
    cut = int(share * 100)
    return df.where(bucket >= cut), df.where(bucket < cut)


def fit_churn(train: DataFrame):
    stages = [*_feature_pipeline(), LogisticRegression(featuresCol="features", labelCol="churned",
                                                       probabilityCol="__prob", maxIter=50, regParam=0.01)]
    return Pipeline(stages=stages).fit(_assembled(train).join(train.select("customer_key", "churned"), "customer_key"))


def churn_scores(sales: DataFrame, customers: DataFrame, as_of: date, horizon_months: int = 6) -> DataFrame:
    """Probability that each known customer buys nothing in the ``horizon_months`` after ``as_of``.

    Trained on the customers' state ``horizon_months`` earlier, labelled by whether they
    bought in the following ``horizon_months`` (up to ``as_of``), then applied to the
    state at ``as_of``.
    """
    cutoff = months_before(as_of, horizon_months)
    model = fit_churn(_training_frame(sales, customers, cutoff, as_of))
    current = _assembled(customer_features(sales, customers, as_of))
    return (model.transform(current)
            .select("customer_key", *FEATURES,
                    vector_to_array("__prob")[1].alias("churn_probability"))
            .orderBy("customer_key"))


def lifetime_value(sales: DataFrame, as_of: date, caution: float = 6.0) -> DataFrame:
    """Expected spend of each customer in the year from ``as_of``, from their orders before it.

    A customer's own spend so far counts the more, the more orders it rests on; the rest is the
    spend of a typical customer, as if everyone had placed ``caution`` such orders. The estimates
    are then scaled so that together they come to the last year's sales. Returns are part of
    spend, but nobody is expected to spend less than nothing.
    """
    amount = F.coalesce("sales_amount", F.lit(0))
    last_year = F.col("order_date") >= F.lit(months_before(as_of, 12))
    history = materialize(
        spread(sales.where(F.col("customer_key").isNotNull() & F.col("order_number").isNotNull() & (F.col("order_date") < F.lit(as_of))))
        .groupBy("customer_key")
        .agg(F.count_distinct("order_number").alias("total_orders"),
             days_between(F.max("order_date"), F.lit(as_of)).alias("recency_days"),
             F.sum(amount).alias("spend"), F.sum(F.when(last_year, amount).otherwise(0)).alias("recent")))
    own = F.greatest("spend", F.lit(0))
    # a few very large customers would lift the mean far above what is typical
    most = history.select(F.percentile_approx(own, 0.99, 1000)).first()[0] or 0
    typical = history.select(F.avg(F.least(own, F.lit(most)))).first()[0] or 0.0
    blend = (F.col("total_orders") * own + caution * typical) / (F.col("total_orders") + caution)
    recent, blended = history.select(F.sum("recent"), F.sum(blend)).first()
    level = max(recent or 0, 0) / blended if blended else 0.0
    return history.select("customer_key", "total_orders", "recency_days",
                          (F.col("spend") / F.col("total_orders")).alias("avg_order_value"), (blend * level).alias("expected_spend"))


def check_lifetime_value(sales: DataFrame, as_of: date) -> DataFrame:
    """How well ``lifetime_value`` did a year before ``as_of``: one row with both sums and both squared errors.

    ``mean_error`` is that of giving everyone the actual mean. The customer who spent most is left
    out of both errors.
    """
    start = months_before(as_of, 12)
    spent = (sales.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(as_of)))
             .groupBy("customer_key").agg(F.sum("sales_amount").alias("actual")))
    both = materialize(lifetime_value(sales, start).join(spent, "customer_key", "left")
                       .select("customer_key", "expected_spend", F.coalesce("actual", F.lit(0)).alias("actual")))
    top = both.agg(F.max_by("customer_key", "actual").alias("top"))
    others = both.join(top, F.col("customer_key") == F.col("top"), "left_anti")
    errors = others.agg(F.avg(F.pow(F.col("expected_spend") - F.col("actual"), 2)).alias("model_error"),
                        F.var_pop("actual").alias("mean_error"))
    return both.agg(F.sum("expected_spend").alias("expected_total"), F.sum("actual").alias("actual_total")).join(errors)


def customer_value(sales: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Behaviour of each known customer and their expected spend in the year from ``as_of``."""
    expected = lifetime_value(sales, as_of).select("customer_key", "expected_spend")
    return (customer_features(sales, customers, as_of).join(expected, "customer_key", "left")
            .select("customer_key", *FEATURES, F.coalesce("expected_spend", F.lit(0.0)).alias("predicted_spend")))


def months_before(day: date, months: int) -> date:
    """The same day of an earlier month, or that month's last one."""
    y, m = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(y, m + 1, min(day.day, monthrange(y, m + 1)[1]))


def monthly_category_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per (category, month) of dated lines; unknown products form the null category."""
    prod = products.select(F.col("product_key").alias("__pkey"), "category")
    dated = sales.where(F.col("order_date").isNotNull()).select("product_key", "order_date", "sales_amount")
    return (dated.join(prod, dated["product_key"] == prod["__pkey"], "left")
            .groupBy("category", month_start("order_date").alias("order_month"))
            .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("sales")))


def seasonal_forecast(monthly: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast the ``horizon`` months after the last month of history, per category.

    A category's mean month over the last year, times how the calendar month usually compares with
    the average month. That pattern is taken from all categories together, as a single one has
    too few months to tell a season from chance. Both tables are small: categories and months.
    """
    last = monthly.select(F.max("order_month")).scalar()
    level = (monthly.groupBy("category")
             .agg((F.sum(F.when(F.col("order_month") > F.add_months(last, -12), F.col("sales")).otherwise(0)) / 12).alias("level")))
    season = (monthly.groupBy("order_month").agg(F.sum("sales").alias("sales"))
              .groupBy(F.month("order_month").alias("month")).agg(F.avg("sales").alias("usual")))
    average = season.select(F.avg("usual")).scalar()
    future = level.select("category", "level", F.explode(F.sequence(
        F.add_months(last, 1), F.add_months(last, horizon), F.expr("INTERVAL 1 MONTH"))).alias("order_month"))
    factor = F.when(average > 0, F.coalesce("usual", average) / average).otherwise(1.0)
    return (future.join(season, F.month("order_month") == F.col("month"), "left")
            .select("category", "order_month", (F.col("level") * factor).alias("forecast_sales"))
            .orderBy(F.col("category").asc_nulls_first(), "order_month"))
