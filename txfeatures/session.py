"""Spark session settings and shared storage locations.

The feature jobs read and write whole tables, so they need a folder every
executor can reach. That folder comes from the session's
``spark.checkpoint.dir``; only a local-mode session (one machine) may fall
back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC so zoned input lands on a stable day,
# adaptive execution for partition coalescing and skewed joins.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Listing a table with many date folders runs as a Spark job; bound its
    # task count so that it stays a few waves, not one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(master: str | None = "local[*]", app_name: str = "txfeatures",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master=None`` leaves the master to the launcher (``spark-submit``).
    ``shuffle_partitions=None`` leaves the shuffle width to the cluster's
    settings, except on a ``local`` master, where it is 8.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is None and master is not None and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode.

    On a cluster the folder must be shared storage named by the cluster in
    ``spark.checkpoint.dir``; a machine-local folder would be lost with its
    executor, so its absence is an error there.
    """
    context_dir = spark.sparkContext.getCheckpointDir()
    current = spark.conf.get("spark.checkpoint.dir", None) or context_dir
    if current:
        if not context_dir:
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running jobs")
    folder = tempfile.mkdtemp(prefix="txfeatures-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint folder for one run's tables."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
