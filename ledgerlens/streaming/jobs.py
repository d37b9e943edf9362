"""Structured Streaming jobs that keep stored tables current as order lines arrive.

All jobs read ``fact_sales`` as a file stream with the declared schema (new Parquet files
dropped into the table's folder are picked up in arrival order), and keep their streaming
checkpoint and output below the session's checkpoint folder, in a folder derived from the
source path. Running a job again therefore resumes from the last committed micro-batch:
files already processed are not read again and nothing is lost or doubled.

Exactly-once output comes from two mechanisms:

* the Parquet file sink commits each micro-batch's files in its own metadata log, and
  readers of the sink folder see only committed files (``fact_sales_ingest``);
* ``foreachBatch`` writers write each micro-batch to a folder named by its batch id with
  overwrite, so a batch replayed after a failure replaces its own earlier attempt instead
  of adding to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import days_between, month_start
from ledgerlens.operators.materialize import stored
from ledgerlens.plans.reports import customer_kpis, describe_customers
from ledgerlens.session import checkpoint_dir
from ledgerlens.sources.publish import read_if_stored
from ledgerlens.sources.tables import FACT_SALES, read_dim_customers, read_fact_sales, table_path


def stream_root(spark: SparkSession, job: str, tables_dir: str, table: str = "fact_sales") -> str:
    """Stable folder of one job over one source: checkpoint and stored output live below it."""
    tag = hashlib.sha1(table_path(tables_dir, table).encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/streams/{job}-{tag}"


def as_glob(path: str) -> str:
    """The same path written as a glob (first letter of its last part as a one-letter class).

    A glob source path lets the file stream accept either a single Parquet file or a folder
    of files, since Spark then does not treat the path itself as the partition base folder.
    """
    head, _, last = path.rstrip("/").rpartition("/")
    return f"{head}/[{last[0]}]{last[1:]}"


def read_fact_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """``fact_sales`` as a stream with its declared schema."""
    reader = spark.readStream.schema(FACT_SALES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(as_glob(table_path(tables_dir, "fact_sales")))


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed everything that was there at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def each_batch(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``write`` for ``foreachBatch``, with AQE, which Spark turns off for a stream and so for all work on its batches."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        write(batch, batch_id)

    return run


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest snapshot below ``folder`` (sub-folders ``batch=<id>``)."""
    snaps = spark.read.parquet(folder)
    newest = snaps.select(F.max("batch")).scalar()
    return snaps.where(F.col("batch") == newest).drop("batch")


# ---------------------------------------------------------------------------- ingest

def ingest_fact_sales(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Append every delivered line once to a sales table partitioned by order month."""
    root = stream_root(spark, "fact_sales_ingest", tables_dir)
    lines = read_fact_stream(spark, tables_dir, files_per_batch).withColumn(
        "order_month", month_start("order_date"))
    query = (lines.writeStream.format("parquet").outputMode("append")
             .partitionBy("order_month")
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True)
             .queryName("fact_sales_ingest")
             .start(f"{root}/table"))
    run_to_end(query)
    stored = spark.read.parquet(f"{root}/table")
    return stored.select(*[f.name for f in FACT_SALES.fields], "order_month")


# ---------------------------------------------------------------------------- running sums

# After so many batches, what they stored is folded into one table.
FOLD_EVERY = 16
SUMS = "sales_amount bigint, quantity bigint"


def _keep_sums(batch: DataFrame, batch_id: int, root: str, keys: str) -> None:
    """Add a batch's sums per ``keys`` (a schema) to those stored below ``root``.

    A batch that is replayed replaces its own earlier attempt. Every ``FOLD_EVERY`` batches all
    rows so far are summed into one table, so reading doesn't slow down with the number of batches.
    """
    _summed(batch, keys).write.mode("overwrite").parquet(f"{root}/batches/batch={batch_id}")
    if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
        before = _stored_sums(batch.sparkSession, root, keys, batch_id)
        _summed(before, keys).write.mode("overwrite").parquet(f"{root}/folds/upto={batch_id}")


def _summed(rows: DataFrame, keys: str) -> DataFrame:
    names = [field.split()[0] for field in keys.split(", ")]
    return rows.groupBy(*names).agg(F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity"))


def _stored_sums(spark: SparkSession, root: str, keys: str, before: int | None = None) -> DataFrame:
    """Sums of all batches, or of the fold before batch ``before`` and what followed it."""
    folds = read_if_stored(spark, f"{root}/folds", f"{keys}, {SUMS}, upto bigint")
    batches = read_if_stored(spark, f"{root}/batches", f"{keys}, {SUMS}, batch bigint")
    if before is not None:
        folds = folds.where(F.col("upto") < before)
    last = folds.agg(F.max("upto")).first()[0]
    if last is None:
        return batches.drop("batch")
    return folds.where(F.col("upto") == last).drop("upto").unionByName(batches.where(F.col("batch") > last).drop("batch"))


def _sum_stream(spark: SparkSession, tables_dir: str, job: str, keys: str, prepare, files_per_batch: int | None) -> DataFrame:
    """Bring the stored sums of ``job`` up to date with the delivered files, and return them."""
    root = stream_root(spark, job, tables_dir)
    query = (read_fact_stream(spark, tables_dir, files_per_batch).writeStream
             .foreachBatch(each_batch(lambda batch, batch_id: _keep_sums(prepare(batch), batch_id, root, keys)))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True)
             .queryName(job)
             .start())
    run_to_end(query)
    return _stored_sums(spark, root, keys)


def stream_sales_by_month(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the monthly trend current: sums and distinct customers per order month.

    A batch is reduced to one row per month and customer. Sums add up over batches, and a customer
    whose lines came in several of them still counts once per month.
    """
    sums = _sum_stream(
        spark, tables_dir, "stream_sales_by_month", "month date, customer_key bigint",
        lambda lines: lines.where(F.col("order_date").isNotNull()).withColumn("month", month_start("order_date")), files_per_batch)
    return (sums.groupBy(F.col("month").alias("order_date"))
            .agg(F.sum("sales_amount").alias("total_sales"), F.count_distinct("customer_key").alias("total_customers"),
                 F.sum("quantity").alias("total_quantity"))
            .orderBy("order_date"))


LINES = "customer_key bigint, order_number string, product_key bigint, order_date date"
FIGURES = ("customer_key bigint, total_orders bigint, total_sales bigint, total_quantity bigint, total_products bigint, "
           "last_order_date date, first_order_date date")


def _stored_figures(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The latest stored row of each customer, of batches before ``before`` if given."""
    rows = read_if_stored(spark, f"{root}/customers", f"{FIGURES}, batch bigint")
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    complete = rows.where(F.col("batch") % FOLD_EVERY == FOLD_EVERY - 1).agg(F.max("batch")).first()[0]
    rows = rows.where(F.col("batch") >= (complete or 0))
    latest = rows.groupBy("customer_key").agg(F.max_by(F.struct("*"), "batch").alias("row"))
    return latest.select("row.*").drop("batch")


def _keep_figures(lines: DataFrame, batch_id: int, root: str) -> None:
    """Work out the customers whose lines arrived anew, and store their rows.

    Every ``FOLD_EVERY`` batches the rows of all customers are stored together, so reading starts there.
    """
    spark = lines.sparkSession
    _keep_sums(lines, batch_id, root, LINES)
    # a plain table on both sides lets Spark split the lines of a very large customer over several tasks
    arrived = stored(lines.select(F.col("customer_key").alias("key")).where("key is not null").distinct(), "arrived-customers")
    theirs = _stored_sums(spark, root, LINES).join(arrived, F.col("customer_key") == F.col("key"), "left_semi")
    rows = customer_kpis(theirs)
    if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
        others = _stored_figures(spark, root, batch_id).join(arrived, F.col("customer_key") == F.col("key"), "left_anti")
        rows = rows.unionByName(others)
    rows.write.mode("overwrite").parquet(f"{root}/customers/batch={batch_id}")


def stream_customer_report(spark: SparkSession, tables_dir: str, as_of: date,
                           files_per_batch: int | None = None) -> DataFrame:
    """Keep a stored row per customer current, and return the customer report as of ``as_of``.

    A batch is reduced to one row per customer, order, product and day, kept for exact distinct
    counts. Then only the customers whose lines arrived get a new stored row. Ages, recency and the
    match with the dimension are left to reading, so the report follows changed customer data, and lines that
    came before their customer find them later. Lines of unknown customers make up one row,
    counted from their kept lines.
    """
    root = stream_root(spark, "stream_customer_report", tables_dir)
    query = (read_fact_stream(spark, tables_dir, files_per_batch).writeStream
             .foreachBatch(each_batch(lambda batch, batch_id: _keep_figures(batch.where(F.col("order_date").isNotNull()), batch_id, root)))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True)
             .queryName("stream_customer_report")
             .start())
    run_to_end(query)
    customers = read_dim_customers(spark, tables_dir)
    keys = customers.select(F.col("customer_key").alias("key"))
    is_known = F.col("customer_key") == F.col("key")
    unknown = _stored_sums(spark, root, LINES).join(keys, is_known, "left_anti").withColumn("customer_key", F.lit(None).cast("bigint"))
    figures = _stored_figures(spark, root).join(keys, is_known, "left_semi").unionByName(customer_kpis(unknown))
    return describe_customers(figures, customers, as_of)


# ---------------------------------------------------------------------------- hourly load volume

def stream_load_volume(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None,
                       late_after_days: int = 7) -> DataFrame:
    """Hourly arrival volume by load time: lines, sales and late lines per one-hour window.

    A stateful streaming aggregation over tumbling windows keeps one row per hour in the
    state store (bounded by the covered time span, not by the number of lines). No
    watermark is set, so a line arriving out of order still updates its hour; each
    micro-batch writes the complete, current table as a snapshot under its batch id.
    """
    root = stream_root(spark, "stream_load_volume", tables_dir)
    late = F.col("order_date").isNotNull() & (days_between("order_date", F.to_date("loaded_at")) > late_after_days)
    hourly = (read_fact_stream(spark, tables_dir, files_per_batch)
              .groupBy(F.window("loaded_at", "1 hour"))
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("sales"),
                   F.count(F.when(late, 1)).alias("late_lines"))
              .select(F.col("window.start").alias("window_start"), "lines", "sales", "late_lines"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/hourly/batch={batch_id}")

    query = (hourly.writeStream.outputMode("complete")
             .foreachBatch(apply)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True)
             .queryName("stream_load_volume")
             .start())
    run_to_end(query)
    return latest_snapshot(spark, f"{root}/hourly").orderBy("window_start")


# ---------------------------------------------------------------------------- reference SQL
# What each stream's stored table holds once it has caught up, as plain SQL over views
# named after the input tables (DuckDB dialect); reports use the default day 2026-01-01.

FACT_SALES_INGEST_SQL = """
SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM fact_sales
"""

STREAM_LOAD_VOLUME_SQL = """
SELECT date_trunc('hour', loaded_at) AS window_start, count(*) AS lines,
       CAST(sum(sales_amount) AS BIGINT) AS sales,
       count(*) FILTER (WHERE order_date IS NOT NULL
                        AND date_diff('day', order_date, CAST(loaded_at AS DATE)) > 7) AS late_lines
FROM fact_sales GROUP BY 1 ORDER BY 1
"""
