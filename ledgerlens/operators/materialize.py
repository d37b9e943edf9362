"""Cutting lineage: store an intermediate result once and read it back in later stages.

An intermediate that several later stages read (the baskets of the pair and set mining,
for instance) would otherwise be recomputed from the fact table by each of them. A
reliable checkpoint writes it once below the session's checkpoint folder, which on a
cluster is shared storage, so a lost executor costs a re-read of the stored partitions
rather than a re-scan of the input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now, store it reliably and return a DataFrame reading the stored rows.

    Uses the context's checkpoint folder; when only ``spark.checkpoint.dir`` is set on the
    session, a folder below it is registered first.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{checkpoint_dir(spark)}/lineage")
    return df.checkpoint(eager=True)


def spread(lines: DataFrame) -> DataFrame:
    """``lines`` dealt to tasks of the session's advised size, the lines of an order together.

    Reading gives a task whole row groups, which may hold millions of lines, and a grouping that counts distinct
    orders or products right after it keeps nearly all of them in the task's hash table. Call this before such a grouping.
    """
    return lines.hint("rebalance", F.col("order_number"))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the session's checkpoint folder that no other run uses."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once as a compressed table and read back; for large tables, a fraction of a checkpoint's size.

    Later steps read the same rows even if an executor is lost, and its lineage ends here.
    """
    path = new_folder(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
