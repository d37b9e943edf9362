"""Ranking, running shares and top-k, distributed.

A window with no ``partitionBy`` sorts every row in a single task. That is fine for a few
hundred months or categories, but not for ranking all customers of a large business, so
``rank_with_running_sum`` ranks and accumulates over the whole table in parallel:

1. range-partition rows on the sort order and store them with their partition id. Spark
   samples the keys for the bounds, so a second partitioning could draw others; the ranks
   and the offsets below must come from the same one;
2. number rows and accumulate the value inside each partition;
3. total each partition (one row per partition, a bounded side) and turn those totals
   into offsets with a window over the partition ids;
4. add each partition's offset to its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.materialize import materialize

_PID = "__pid"


def rank_with_running_sum(df: DataFrame, order: Sequence[Column], value: str | None, *,
                          rank_col: str = "rank", running_col: str = "running_sum",
                          partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (1..n in ``order``) and, if ``value`` is given, its running sum up to each row.

    ``order`` must be a total order (end it with a unique key) so ranks are deterministic.
    Null values of ``value`` count as 0 in the running sum.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    amount = F.coalesce(F.col(value), F.lit(0)) if value else F.lit(0)
    parted = materialize(df.repartitionByRange(n, *order).withColumn(_PID, F.spark_partition_id()))
    in_part = Window.partitionBy(_PID).orderBy(*order)
    local = (parted
             .withColumn("__local_rank", F.row_number().over(in_part))
             .withColumn("__local_sum",
                         F.sum(amount).over(in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    # One row per partition: at most ``n`` rows, so the offsets side is small by construction.
    totals = local.groupBy(_PID).agg(F.count(F.lit(1)).alias("__rows"), F.sum(amount).alias("__sum"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID,
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__rows_before"),
        F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__sum_before"))
    out = local.join(F.broadcast(offsets), _PID)
    out = out.withColumn(rank_col, (F.col("__local_rank") + F.col("__rows_before")).cast("long"))
    if value:
        out = out.withColumn(running_col, (F.col("__local_sum") + F.col("__sum_before")).cast("long"))
    return out.drop(_PID, "__local_rank", "__local_sum", "__rows_before", "__sum_before")


def ntile_of_rank(rank: Column, count: Column, tiles: int) -> Column:
    """Tile number 1..``tiles`` of a 1-based ``rank`` among ``count`` rows.

    Same split as SQL ``ntile``: consecutive groups whose sizes differ by at most one,
    the larger groups first. Computed from the rank, so no single-task window is needed.
    """
    q = F.call_function("div", count, F.lit(tiles))
    r = count % tiles
    big = r * (q + 1)
    return (F.when(rank <= big, F.call_function("div", rank - 1, q + 1) + 1)
            .otherwise(r + F.call_function("div", rank - big - 1, F.greatest(q, F.lit(1))) + 1)).cast("int")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` (a total order), numbered from 1.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before the shuffle,
    so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long")).where(F.col(rank_col) <= k)


def grand_total(df: DataFrame, value: str) -> Column:
    """The sum of ``value`` over all rows of ``df``, as a scalar usable on any row.

    Planned as a scalar subquery: computed once by a separate aggregation and passed to
    the tasks as a constant, without moving rows to one partition.
    """
    return df.select(F.sum(value)).scalar()


def row_total(df: DataFrame) -> Column:
    """The number of rows of ``df`` as a scalar (see ``grand_total``)."""
    return df.select(F.count(F.lit(1))).scalar()
