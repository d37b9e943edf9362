"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the undirected links ``a`` - ``b``.

    Each round gives every node the least label among its neighbours and then that label's own
    label, so labels travel twice as far each time. Nodes without links are absent.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = stored(both, "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component"))
    labels = stored(labels, "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        least = labels.join(near, "node").select("node", F.least("component", "near").alias("label"), F.col("component").alias("old"))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        found = least.join(jump, "label").select("node", F.least("label", "next").alias("component"), "old")
        found = stored(found, "labels")
        labels = found.select("node", "component")
        if found.where(F.col("component") != F.col("old")).isEmpty():
            return labels
