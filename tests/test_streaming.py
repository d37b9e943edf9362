"""Streaming jobs: fed in several micro-batches and restarted, they end equal to the batch results.

The fact table is split into files by load time and delivered in two rounds; the job is
run after each round (a restart from its checkpoint) and once more with nothing new.
"""

from __future__ import annotations

import shutil
import uuid
from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from ledgerlens.plans import trends
from ledgerlens.sources.tables import read_dim_customers, read_fact_sales
from ledgerlens.streaming import jobs as streaming
from tests.compare import assert_matches_sql, normalise

PARTS = 4
AS_OF = date(2026, 1, 1)


@pytest.fixture(scope="module")
def delivery(tmp_path_factory, data_root):
    """A tables folder whose fact table is a folder of files, filled in two deliveries."""
    source = f"{data_root}/odd"
    folder = tmp_path_factory.mktemp("delivered")
    for name in ("dim_customers", "dim_products", "customer_updates"):
        shutil.copyfile(f"{source}/{name}.parquet", folder / f"{name}.parquet")
    fact = folder / "fact_sales.parquet"
    fact.mkdir()
    staged = tmp_path_factory.mktemp("staged")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW f AS SELECT *, ntile({PARTS}) OVER (ORDER BY loaded_at, order_number) AS part "
                f"FROM read_parquet('{source}/fact_sales.parquet')")
    for i in range(1, PARTS + 1):
        con.execute(f"COPY (SELECT * EXCLUDE (part) FROM f WHERE part = {i}) TO '{staged}/part-{i}.parquet' "
                    f"(FORMAT PARQUET)")

    def deliver(parts):
        for i in parts:
            shutil.copyfile(staged / f"part-{i}.parquet", fact / f"part-{i}.parquet")

    return str(folder), str(Path(source)), deliver


def _rounds(job, delivery):
    folder, _, deliver = delivery
    deliver([1, 2])
    job(folder)
    deliver([3, 4])
    job(folder)
    return job(folder)


def test_ingest_keeps_every_line_once(spark, delivery):
    folder, source, _ = delivery
    out = _rounds(lambda d: streaming.ingest_fact_sales(spark, d, files_per_batch=1), delivery)
    assert_matches_sql(out, streaming.FACT_SALES_INGEST_SQL, folder)


def test_monthly_trend_equals_batch(spark, delivery):
    folder, _, _ = delivery
    out = _rounds(lambda d: streaming.stream_sales_by_month(spark, d, files_per_batch=1), delivery)
    assert_matches_sql(out, trends.SALES_BY_MONTH_SQL, folder, ordered=True)


def test_monthly_trend_passes_batches_without_dates(spark, data_root, tmp_path):
    fact = tmp_path / "fact_sales.parquet"
    fact.mkdir()
    lines = read_fact_sales(spark, f"{data_root}/odd")
    parts = {"dated": lines.where("order_date is not null"), "undated": lines.where("order_date is null"), "empty": lines.limit(0)}
    for name in ("undated", "empty", "dated", "undated", "empty"):
        for i, file in enumerate(Path(_written(parts[name], tmp_path)).glob("*.parquet")):
            shutil.copyfile(file, fact / f"{name}-{len(list(fact.iterdir()))}-{i}.parquet")
        out = streaming.stream_sales_by_month(spark, str(tmp_path))
    assert normalise(out.collect()) == normalise(trends.sales_trend(lines, "month").collect())


def _written(frame, folder):
    path = f"{folder}/staged-{uuid.uuid4().hex}"
    frame.coalesce(1).write.parquet(path)
    return path


def test_hourly_volume_equals_batch(spark, delivery):
    folder, _, _ = delivery
    out = _rounds(lambda d: streaming.stream_load_volume(spark, d, files_per_batch=1), delivery)
    assert_matches_sql(out, streaming.STREAM_LOAD_VOLUME_SQL, folder, ordered=True)
