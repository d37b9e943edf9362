"""Streams that remember something about each line, customer or website user.

Removing redelivered lines and reporting dormant customers depend on the order in which lines were
loaded. Each micro-batch is worked out exactly from its own lines and a stored state, and leaves the state for the
next one. A batch that is replayed after a failure reads the same earlier state and
replaces its own output, so restarts and the cut into batches change nothing. Lines have to arrive in the order of
``loaded_at``, as files are delivered.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.plans.quality import LINE_COLUMNS
from ledgerlens.sources.publish import read_if_stored
from ledgerlens.sources.tables import EVENTS, FACT_SALES, table_path
from ledgerlens.streaming.jobs import as_glob, each_batch, latest_snapshot, read_fact_stream, run_to_end, stream_root

# ---------------------------------------------------------------------------- redelivered lines


def stream_sales_dedup(spark: SparkSession, tables_dir: str, delay: timedelta = timedelta(days=30),
                       files_per_batch: int | None = None) -> DataFrame:
    """Append delivered lines to a clean sales table, without copies of a line kept at most ``delay`` before.

    Lines are copies if all columns but the load time are equal. The state holds the lines kept within
    the last ``delay`` and nothing older. A copy that comes later counts as a new line.
    """
    root = stream_root(spark, "stream_sales_dedup", tables_dir)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FACT_SALES.fields if f.name in LINE_COLUMNS)
    schema = f"{fields}, kept array<timestamp_ntz>, last timestamp_ntz"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        oldest, newest = batch.agg(F.min("loaded_at"), F.max("loaded_at")).first()
        before = read_if_stored(spark, f"{root}/state/batch={batch_id - 1}", schema)
        recent = lambda day: F.lit(True) if day is None else F.col("last") >= F.lit(day - delay)
        before = before.where(recent(oldest))
        both = batch.select(*LINE_COLUMNS, "loaded_at", F.lit(None).cast("timestamp_ntz").alias("last")).unionByName(
            before.select(*LINE_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("loaded_at"), "last"))
        # per line, one value for each time that it was loaded in this batch
        lines = both.groupBy(*LINE_COLUMNS).agg(F.sort_array(F.collect_set("loaded_at")).alias("times"), F.max("last").alias("before"))
        nothing = F.struct(F.array().cast("array<timestamp_ntz>").alias("kept"), F.col("before").alias("last"))
        keep = lambda state, at: F.when(
            state["last"].isNull() | (at > state["last"] + F.lit(delay)),
            F.struct(F.array_append(state["kept"], at).alias("kept"), at.alias("last"))).otherwise(state)
        resolved = lines.withColumn("state", F.aggregate("times", nothing, keep)).select(*LINE_COLUMNS, "state.*")
        path = f"{root}/state/batch={batch_id}"
        resolved.where((F.size("kept") > 0) | recent(newest)).write.mode("overwrite").option("compression", "zstd").parquet(path)
        kept = spark.read.schema(schema).parquet(path).select(*LINE_COLUMNS, F.explode("kept").alias("loaded_at"))
        kept.write.mode("overwrite").option("compression", "zstd").parquet(f"{root}/table/batch={batch_id}")

    query = (read_fact_stream(spark, tables_dir, files_per_batch).writeStream.foreachBatch(each_batch(apply))
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).queryName("stream_sales_dedup").start())
    run_to_end(query)
    return spark.read.schema(FACT_SALES).parquet(f"{root}/table").drop("batch")


# ---------------------------------------------------------------------------- dormant customers

CUSTOMER_STATE = "customer_key bigint, last_order_date date, total_sales bigint, known_order_date date, day date"


def dormant_from(last_order_date: Column, months: int) -> Column:
    """First day on which an order of that day lies more than ``months`` back, month ends clamped."""
    following = F.date_add(last_order_date, 1)
    day = F.add_months(following, months)
    return F.when(F.add_months(day, -months) < following, F.date_add(day, 1)).otherwise(day)


def dormant_spells(states: DataFrame, today: Column, months: int) -> DataFrame:
    """Spells that begin up to ``today``.

    ``states`` has one row per customer and ``day`` on which lines were loaded: the latest order date and the sales that
    these lines add. They are known from the next day on. ``known_order_date`` is what was
    known on the day itself, for rows that sum up earlier days.
    """
    so_far = Window.partitionBy("customer_key").orderBy("day")
    known = states.select(
        "customer_key", "day", F.max("last_order_date").over(so_far).alias("last_order_date"), F.sum("total_sales").over(so_far).alias("total_sales"),
        F.coalesce(F.max("last_order_date").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), "known_order_date").alias("before"),
        F.coalesce(F.lead("day").over(so_far), today).alias("until"))
    first = F.greatest(F.date_add("day", 1), dormant_from(F.col("last_order_date"), months))
    was_dormant = F.coalesce(dormant_from(F.col("before"), months) <= F.col("day"), F.lit(False))
    return (known.withColumn("dormant_on", first)
            .where((F.col("dormant_on") <= F.col("until")) & ~((F.col("dormant_on") == F.date_add("day", 1)) & was_dormant))
            .select("customer_key", "dormant_on", "last_order_date", "total_sales"))


def stream_dormant_customers(spark: SparkSession, tables_dir: str, months: int = 6, files_per_batch: int | None = None) -> DataFrame:
    """Report each customer once when ``months`` have passed without an order, also if no line of theirs arrives.

    The load times of all lines tell the day. The state holds one row per customer: the latest order, the sales, and
    the latest order known on the last day looked at.
    """
    root = stream_root(spark, "stream_dormant_customers", tables_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = read_if_stored(spark, f"{root}/state/batch={batch_id - 1}", CUSTOMER_STATE)
        days = [frame.agg(F.max(day)).first()[0] for frame, day in ((batch, F.to_date("loaded_at")), (before, F.col("day")))]
        today = F.lit(max((day for day in days if day is not None), default=None)).cast("date")
        lines = batch.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        loaded = F.greatest(F.to_date("loaded_at"), F.lit(days[1]).cast("date"))
        new = lines.select("customer_key", F.col("order_date").alias("last_order_date"), F.coalesce("sales_amount", F.lit(0)).alias("total_sales"),
                           F.lit(None).cast("date").alias("known_order_date"), loaded.alias("day"))
        states = new.unionByName(before).groupBy("customer_key", "day").agg(
            F.max("last_order_date").alias("last_order_date"), F.sum("total_sales").alias("total_sales"), F.max("known_order_date").alias("known_order_date"))
        dormant_spells(states, today, months).write.mode("overwrite").parquet(f"{root}/reports/batch={batch_id}")
        earlier = F.col("day") < today
        after = states.groupBy("customer_key").agg(
            F.max("last_order_date").alias("last_order_date"), F.sum("total_sales").alias("total_sales"),
            F.greatest(F.max(F.when(earlier, F.col("last_order_date"))), F.max("known_order_date")).alias("known_order_date"))
        after.withColumn("day", today).write.mode("overwrite").parquet(f"{root}/state/batch={batch_id}")

    query = (read_fact_stream(spark, tables_dir, files_per_batch).writeStream.foreachBatch(each_batch(apply))
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).queryName("stream_dormant_customers").start())
    run_to_end(query)
    return read_if_stored(spark, f"{root}/reports", "customer_key bigint, dormant_on date, last_order_date date, total_sales bigint").drop("batch")


# ---------------------------------------------------------------------------- website visits


def visits(events: DataFrame, pause: timedelta = timedelta(minutes=30)) -> DataFrame:
    """One row per user and visit, for a stream or a table of events.

    A visit ends when nothing follows for ``pause``. Exact copies of an event count once; events without time or user are
    left out.
    """
    bought = F.col("event_type") == "purchase"
    gap = pause // timedelta(microseconds=1) - 1  # events that are just ``gap`` apart still share a session window
    return (events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()).dropDuplicates()
            .groupBy(F.session_window("ts", f"{gap} microseconds").alias("visit"), "user_id")
            .agg(F.max("ts").alias("visit_end"), F.count("*").alias("events"), F.count_if(bought).alias("purchases"),
                 F.sum(F.when(bought, F.col("value"))).alias("purchase_value"))
            .select("user_id", F.col("visit.start").alias("visit_start"), "visit_end", "events", "purchases", "purchase_value"))


def stream_visits(spark: SparkSession, tables_dir: str, pause: timedelta = timedelta(minutes=30), latest: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Keep the table of visits current as website events arrive, in any order.

    Spark's session windows merge as events arrive: one that comes late lengthens a visit or joins two. Every
    micro-batch stores the current visits. Where events come no later than ``latest`` after newer ones, name that
    time: visits are then appended once they can't change any more, and forgotten.
    """
    root = stream_root(spark, f"stream_visits-{latest or 'all'}".replace(" ", "-"), tables_dir, "events")
    reader = spark.readStream.schema(EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    events = reader.parquet(as_glob(table_path(tables_dir, "events")))
    if latest:  # watermarks need times with a zone
        found = visits(events.withColumn("ts", F.col("ts").cast("timestamp")).withWatermark("ts", latest), pause)
        found = found.withColumns({name: F.col(name).cast("timestamp_ntz") for name in ("visit_start", "visit_end")})
    else:
        found = visits(events, pause)
    query = (found.writeStream.outputMode("append" if latest else "complete")
             .foreachBatch(lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{root}/visits/batch={batch_id}"))
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).queryName("stream_visits").start())
    run_to_end(query)
    return spark.read.parquet(f"{root}/visits").drop("batch") if latest else latest_snapshot(spark, f"{root}/visits")


# ---------------------------------------------------------------------------- reference SQL
# What the stored tables hold once a stream has caught up (DuckDB dialect).

_LINE = ", ".join(LINE_COLUMNS)

STREAM_SALES_DEDUP_SQL = f"""
WITH RECURSIVE t AS (SELECT DISTINCT * FROM fact_sales),
k AS (
  SELECT {_LINE}, min(loaded_at) AS loaded_at FROM t GROUP BY {_LINE}
  UNION ALL
  SELECT {", ".join("t." + c for c in LINE_COLUMNS)}, min(t.loaded_at)
  FROM k JOIN t ON {" AND ".join(f"t.{c} IS NOT DISTINCT FROM k.{c}" for c in LINE_COLUMNS)} AND t.loaded_at > k.loaded_at + INTERVAL 720 HOUR
  GROUP BY {", ".join("t." + c for c in LINE_COLUMNS)})
SELECT * FROM k
"""

STREAM_DORMANT_CUSTOMERS_SQL = """
WITH l AS (
  SELECT customer_key, CAST(loaded_at AS DATE) + 1 AS day, max(order_date) AS m, sum(coalesce(sales_amount, 0)) AS s
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
c AS (SELECT customer_key, unnest(generate_series(min(day), (SELECT max(CAST(loaded_at AS DATE)) FROM fact_sales), INTERVAL 1 DAY)) AS day FROM l GROUP BY 1),
k AS (
  SELECT customer_key, CAST(c.day AS DATE) AS day, max(m) OVER w AS m, sum(s) OVER w AS s
  FROM c LEFT JOIN l USING (customer_key, day) WINDOW w AS (PARTITION BY customer_key ORDER BY c.day)),
d AS (SELECT *, m < day - INTERVAL 6 MONTH AS dormant, lag(m < day - INTERVAL 6 MONTH) OVER (PARTITION BY customer_key ORDER BY day) AS before FROM k)
SELECT customer_key, day AS dormant_on, m AS last_order_date, CAST(s AS BIGINT) AS total_sales
FROM d WHERE dormant AND NOT coalesce(before, false)
"""

STREAM_VISITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT *, CASE WHEN ts < lag(ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
v AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM n)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       sum(value) FILTER (WHERE event_type = 'purchase') AS purchase_value
FROM v GROUP BY user_id, visit
"""
