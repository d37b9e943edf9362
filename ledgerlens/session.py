"""Session settings the analyses rely on, and where durable intermediate output goes."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that matter for the plans in this package. AQE re-plans joins and shuffles at
# run time (small dimension sides become broadcasts, skewed fact partitions are split,
# tiny shuffle partitions are coalesced). The sizes bound what one task reads: order lines take
# 10 to 30 times their stored size in a task's sorts and hash tables, most where distinct orders are counted.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # one customer has a tenth of all lines: with 16 partitions, that is three times what the others hold
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# For analyses of order lines. A fixed number of shuffle partitions grows with the table, and AQE can join
# partitions but not cut those of a grouping. So shuffles begin with many, as many as tasks can write without sorting; small ones are joined again.
SALES_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
    # lines of a very large customer are also split where a grouping by customer follows the join
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ledgerlens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, pass ``master=None`` and leave resources to the launcher; size
    ``shuffle_partitions`` so one partition holds roughly 128-256 MB of shuffle data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = RECOMMENDED_CONF | SALES_CONF
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Turn on the runtime settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def apply_sales_conf(spark: SparkSession) -> None:
    """Turn on the settings for analyses of order lines on an existing session."""
    for key, value in SALES_CONF.items():
        spark.conf.set(key, value)


_OUTPUT_DIR_KEY = "ledgerlens.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and durable job output.

    Jobs that store tables, streaming checkpoints or lineage cuts write below it, so on a
    cluster it must be a shared file system path (HDFS, object store). It is read from the
    session (``spark.checkpoint.dir``) and never invented here. The same folder across runs
    is what lets a streaming job resume from its last committed point.
    """
    path = _conf(spark, "spark.checkpoint.dir") or _conf(spark, _OUTPUT_DIR_KEY)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no checkpoint folder is set: start the session with spark.checkpoint.dir "
            "pointing at a shared folder")
    return str(path).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set (local runs, tests)."""
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        spark.conf.set(_OUTPUT_DIR_KEY, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_dir(spark)
