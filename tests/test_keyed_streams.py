"""Streams with a state, fed in parts and restarted, against SQL over the whole table."""

from __future__ import annotations

import shutil
from datetime import datetime

import duckdb
import pyarrow.parquet as pq
import pytest

from ledgerlens.plans import quality
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming import jobs, keyed
from tests.compare import assert_matches_sql, normalise

STREAMS = {
    "fact_sales": [(keyed.stream_sales_dedup, keyed.STREAM_SALES_DEDUP_SQL), (keyed.stream_dormant_customers, keyed.STREAM_DORMANT_CUSTOMERS_SQL)],
    "events": [(keyed.stream_visits, keyed.STREAM_VISITS_SQL)],
}


def deliver(source, folder, table, order, parts):
    """Cut a table into files that arrive one after another, in the given order of rows."""
    staged = folder / "staged"
    staged.mkdir()
    (folder / f"{table}.parquet").mkdir()
    con = duckdb.connect()
    con.execute(f"CREATE TABLE t AS SELECT *, ntile({parts}) OVER (ORDER BY {order}) AS part FROM read_parquet('{source}')")
    for i in range(1, parts + 1):
        path = staged / f"part-{i}.parquet"
        con.execute(f"COPY (SELECT * EXCLUDE (part) FROM t WHERE part = {i}) TO '{path}' (FORMAT PARQUET)")
        yield lambda path=path: shutil.copyfile(path, folder / f"{table}.parquet" / path.name)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("table, order, number", [("fact_sales", "loaded_at", 0), ("fact_sales", "loaded_at", 1), ("events", "hash(event_id, ts)", 0)])
def test_parts_and_restarts_change_nothing(spark, data_root, tmp_path, tables, table, order, number):
    job, sql = STREAMS[table][number]
    steps = list(deliver(f"{data_root}/{tables}/{table}.parquet", tmp_path, table, order, 5))
    for step in (steps[:1], steps[1:4], steps[4:]):
        for deliver_part in step:
            deliver_part()
        job(spark, str(tmp_path), files_per_batch=1)
    out = job(spark, str(tmp_path), files_per_batch=1)
    assert out.count() > 0
    assert_matches_sql(out, sql, str(tmp_path))
    whole = job(spark, f"{data_root}/{tables}")  # all rows in one batch
    assert normalise(whole.collect()) == normalise(out.collect())


def test_copies_count_again_after_the_delay(spark, tmp_path):
    """Invented loads of one line: the second and third copy are redelivered, the last one comes after the delay."""
    times = [datetime(2024, 1, 1), datetime(2024, 1, 1), datetime(2024, 1, 31), datetime(2024, 1, 31, 0, 0, 1), datetime(2024, 2, 20)]
    rows = ", ".join(f"('A', 1, 1, DATE '2024-01-01', NULL, NULL, 5, 1, 5, TIMESTAMP '{t}')" for t in times)
    names = ", ".join([*quality.LINE_COLUMNS, "loaded_at"])
    duckdb.execute(f"COPY (SELECT order_number, product_key::BIGINT AS product_key, customer_key::BIGINT AS customer_key, order_date, shipping_date::DATE AS shipping_date, "
                   f"due_date::DATE AS due_date, sales_amount::BIGINT AS sales_amount, quantity::BIGINT AS quantity, price::BIGINT AS price, loaded_at "
                   f"FROM (VALUES {rows}) AS t({names})) TO '{tmp_path}/fact_sales.parquet' (FORMAT PARQUET)")
    kept = keyed.stream_sales_dedup(spark, str(tmp_path))
    assert sorted(row["loaded_at"] for row in kept.collect()) == [times[0], times[3]]
    files = [file for path in kept.inputFiles() for file in [pq.ParquetFile(path.removeprefix("file://")).metadata] if file.num_rows]
    assert {file.row_group(0).column(0).compression for file in files} == {"ZSTD"}  # state and table hold every line


def test_work_on_batches_is_planned_at_run_time(spark, tmp_path):
    """Otherwise each shuffle has a fixed number of tasks, which grow with the batch."""
    spark.range(10).write.parquet(f"{tmp_path}/in")
    plans = []

    def write(batch, batch_id):
        counted = batch.groupBy("id").count()
        plans.append((len(counted.collect()), counted._jdf.queryExecution().executedPlan().toString()))

    stream = spark.readStream.schema("id bigint").parquet(f"{tmp_path}/in").writeStream.foreachBatch(jobs.each_batch(write))
    jobs.run_to_end(stream.option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start())
    assert [n for n, _ in plans] == [10] and "AdaptiveSparkPlan" in plans[0][1]


def test_visits_end_after_the_pause(spark, tmp_path):
    """Invented events: a pause of exactly 30 minutes ends a visit, a copy of an event doesn't count, a late event joins two visits."""
    at = lambda minute: datetime(2024, 1, 1, minute // 60, minute % 60)
    row = lambda i, minute: (i, at(minute), 1, "purchase", 2.5, None)
    schema = read_table(spark, str(tmp_path), "events").schema if (tmp_path / "events.parquet").exists() else keyed.EVENTS
    write = lambda rows: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "events.parquet"))
    spans = lambda: sorted((r["visit_start"], r["visit_end"], r["events"], r["purchase_value"]) for r in keyed.stream_visits(spark, str(tmp_path)).collect())
    write([row(1, 0), row(2, 29), row(2, 29), row(3, 59), row(4, 100)])
    assert spans() == [(at(0), at(29), 2, 5.0), (at(59), at(59), 1, 2.5), (at(100), at(100), 1, 2.5)]
    write([row(5, 80), row(1, 0)])
    assert spans() == [(at(0), at(29), 2, 5.0), (at(59), at(100), 3, 7.5)]


def test_closed_visits_are_appended_and_forgotten(spark, data_root):
    tables = f"{data_root}/sf0.001"
    all_visits = {tuple(r) for r in keyed.stream_visits(spark, tables).collect()}
    closed = [tuple(r) for r in keyed.stream_visits(spark, tables, latest="1 hour").collect()]
    assert len(set(closed)) == len(closed) > 0.9 * len(all_visits)
    assert set(closed) <= all_visits
