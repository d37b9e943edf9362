"""Analyses that follow events through time: returns, open orders and the way to a purchase.

None of them joins on a range of time. Events that belong together are brought into one order and
their state is carried forward, so the work grows with the number of events only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import days_between


def matched_returns(sales: DataFrame) -> DataFrame:
    """Each returned line with the customer's last purchase of that product up to the day of the return.

    Lines are first reduced to one row per customer, product and day, so that the purchases carried
    forward number no more than the days, even for a customer with very many lines. Returns without a
    purchase, key or date have a null purchase.
    """
    keys = ["customer_key", "product_key", "order_date"]
    bought = F.when(F.col("quantity") > 0, F.struct("order_number"))  # of one day, the greatest order number; null is the least
    days = (sales.where(F.col("customer_key").isNotNull() & F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
            .groupBy(*keys).agg(F.max(bought).alias("bought"), F.max(F.col("quantity") < 0).alias("returned")))
    so_far = Window.partitionBy("customer_key", "product_key").orderBy("order_date")
    purchase = F.when(F.col("bought").isNotNull(), F.struct(F.col("bought.order_number").alias("number"), F.col("order_date").alias("day")))
    last = days.withColumn("purchase", F.last(purchase, ignorenulls=True).over(so_far)).where("returned").select(*keys, "purchase")
    returns = sales.where(F.col("quantity") < 0).select("order_number", *keys, "quantity", "sales_amount")
    return returns.join(last, keys, "left").select(
        "order_number", *keys, "quantity", "sales_amount", F.col("purchase.number").alias("purchase_order"),
        F.col("purchase.day").alias("purchase_date"), days_between("purchase.day", "order_date").alias("days_kept"))


def open_orders_by_day(sales: DataFrame) -> DataFrame:
    """Orders, and their value, that wait to be shipped on each day.

    An order counts from its first order date to the day before its first shipping date. It adds one mark where it
    opens and one where it closes; their running sum gives every day between, without a row per
    order and day. The running sum covers one row per calendar day.
    """
    orders = (sales.where(F.col("order_number").isNotNull()).groupBy("order_number")
              .agg(F.min("order_date").alias("opened"), F.min("shipping_date").alias("closed"),
                   F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("value"))
              .where(F.col("closed") > F.col("opened")))
    mark = lambda day, sign: F.struct(F.col(day).alias("day"), F.lit(sign).alias("n"), (F.col("value") * sign).alias("value"))
    marks = (orders.select(F.explode(F.array(mark("opened", 1), mark("closed", -1))).alias("m")).select("m.*")
             .groupBy("day").agg(F.sum("n").alias("n"), F.sum("value").alias("value")))
    in_order = Window.orderBy("day")
    states = marks.select("day", F.sum("n").over(in_order).alias("open_orders"), F.sum("value").over(in_order).alias("open_value"),
                          F.lead("day").over(in_order).alias("next"))
    return (states.where(F.col("next").isNotNull())  # nothing is open from the last mark on
            .select(F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "open_orders", "open_value")
            .orderBy("day"))


def conversion_funnel(events: DataFrame, hours: int = 24) -> DataFrame:
    """Users who view on a day, and those of them who go on to a click and to a purchase within ``hours`` of a view.

    A user's events are grouped by day. Clicks and purchases also join the days before
    that a view may have been on, so a group never holds more than a few days of one user. Going back in time, the nearest click and the
    purchase that follows it are carried along.
    """
    steps = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("event_type").isin("view", "click", "purchase"))
    at = F.unix_micros(F.col("ts").cast("timestamp"))
    day = F.to_date("ts")
    reach = -(-hours // 24)
    days = F.when(F.col("event_type") == "view", F.array(day)).otherwise(F.sequence(F.date_sub(day, reach), day))
    steps = steps.select("user_id", "event_type", at.alias("at"), F.explode(days).alias("view_date"))
    later = Window.partitionBy("user_id", "view_date").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    is_ = lambda kind: F.col("event_type") == kind
    steps = steps.withColumn("purchase", F.min(F.when(is_("purchase"), F.col("at"))).over(later))
    click = F.when(is_("click"), F.struct("at", F.coalesce("purchase", F.lit((1 << 63) - 1)).alias("purchase")))
    steps = steps.withColumn("click", F.min(click).over(later)).where(is_("view"))
    limit = F.col("at") + hours * 3_600_000_000
    users = steps.groupBy("user_id", "view_date").agg(
        F.max(F.coalesce(F.col("click.at") <= limit, F.lit(False))).alias("clicked"),
        F.max(F.coalesce(F.col("click.purchase") <= limit, F.lit(False))).alias("bought"))
    return (users.groupBy("view_date")
            .agg(F.count("*").alias("viewers"), F.count_if("clicked").alias("clickers"), F.count_if("bought").alias("buyers"))
            .withColumn("conversion", F.col("buyers") / F.col("viewers"))
            .orderBy("view_date"))


# ---------------------------------------------------------------------------- reference SQL
# The same results by searching all pairs (DuckDB dialect).

MATCHED_RETURNS_SQL = """
WITH f AS (SELECT *, row_number() OVER () AS id FROM fact_sales),
m AS (
  SELECT r.id, p.order_number AS purchase_order, p.order_date AS purchase_date,
         row_number() OVER (PARTITION BY r.id ORDER BY p.order_date DESC, p.order_number DESC NULLS LAST) AS n
  FROM f r JOIN f p ON p.customer_key = r.customer_key AND p.product_key = r.product_key AND p.order_date <= r.order_date
  WHERE r.quantity < 0 AND p.quantity > 0)
SELECT f.order_number, f.customer_key, f.product_key, f.order_date, f.quantity, f.sales_amount,
       purchase_order, purchase_date, date_diff('day', purchase_date, f.order_date) AS days_kept
FROM f LEFT JOIN m ON m.id = f.id AND m.n = 1 WHERE f.quantity < 0
"""

OPEN_ORDERS_BY_DAY_SQL = """
WITH o AS (
  SELECT min(order_date) AS opened, min(shipping_date) AS closed, coalesce(sum(sales_amount), 0) AS value
  FROM fact_sales WHERE order_number IS NOT NULL GROUP BY order_number HAVING min(shipping_date) > min(order_date)),
d AS (SELECT CAST(unnest(generate_series(min(opened), max(closed) - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, count(value) AS open_orders, CAST(coalesce(sum(value), 0) AS BIGINT) AS open_value
FROM d LEFT JOIN o ON day >= opened AND day < closed GROUP BY 1 ORDER BY 1
"""

CONVERSION_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT * FROM e WHERE event_type = 'view'),
c AS (
  SELECT v.user_id, v.ts, count(k.ts) > 0 AS clicked, count(p.ts) > 0 AS bought
  FROM v LEFT JOIN e k ON k.user_id = v.user_id AND k.event_type = 'click' AND k.ts > v.ts AND k.ts <= v.ts + INTERVAL 24 HOUR
  LEFT JOIN e p ON p.user_id = v.user_id AND p.event_type = 'purchase' AND p.ts > k.ts AND p.ts <= v.ts + INTERVAL 24 HOUR
  GROUP BY 1, 2)
SELECT CAST(ts AS DATE) AS view_date, count(DISTINCT user_id) AS viewers,
       count(DISTINCT user_id) FILTER (WHERE clicked) AS clickers, count(DISTINCT user_id) FILTER (WHERE bought) AS buyers,
       count(DISTINCT user_id) FILTER (WHERE bought) / count(DISTINCT user_id) AS conversion
FROM c GROUP BY 1 ORDER BY 1
"""
