"""Publishing results as stored tables and session views.

Each run of a table is written to a folder of its own below the session's checkpoint folder (see
``session.checkpoint_dir``), and only then recorded in the table's list of runs. ``published``
reads the latest recorded run, in any session: readers see either the previous complete output or
the new one, and a failed run leaves the previous output readable. Older run folders are
left in place for the operator's retention policy; nothing here deletes data.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir

RUNS_SCHEMA = "finished_at timestamp_ntz, path string"


def output_root(spark: SparkSession) -> str:
    return f"{checkpoint_dir(spark)}/tables"


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def read_if_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _latest(spark: SparkSession, name: str) -> str | None:
    row = read_if_stored(spark, f"{output_root(spark)}/{name}/runs", RUNS_SCHEMA).orderBy(F.desc("finished_at")).first()
    return row["path"] if row else None


def published(spark: SparkSession, name: str) -> DataFrame:
    """The latest complete run of table ``name``."""
    path = _latest(spark, name)
    if path is None:
        raise LookupError(f"table {name} has not been published yet")
    return spark.read.parquet(path)


def is_published(spark: SparkSession, name: str) -> bool:
    return _latest(spark, name) is not None


def publish(df: DataFrame, name: str, view: bool = True) -> DataFrame:
    """Store ``df`` as the current run of table ``name``, register view ``name`` over it, and return the stored rows."""
    spark = df.sparkSession
    path = f"{output_root(spark)}/{name}/data/{new_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(datetime.now(), path)], RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{output_root(spark)}/{name}/runs")
    stored = spark.read.parquet(path)
    if view:
        stored.createOrReplaceTempView(name)
    return stored


def append(df: DataFrame, name: str) -> None:
    """Add rows to table ``name``, which only ever grows."""
    df.write.mode("append").parquet(f"{output_root(df.sparkSession)}/{name}/rows")


def appended(spark: SparkSession, name: str, schema: str) -> DataFrame:
    """All rows added to table ``name``; none if there are none yet."""
    return read_if_stored(spark, f"{output_root(spark)}/{name}/rows", schema)
