"""Session helpers: a sensible local/cluster session and scratch storage.

Scratch data (materialised intermediates, checkpoints, exports made by the
jobs) goes under the session's ``spark.checkpoint.dir``, which on a cluster
must name shared storage that survives executor loss.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session setting: folder of a clean swap table for reports to read instead of the raw records.
CLEAN_SWAPS = "spark.swaplens.cleanSwaps"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "swaplens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the reports assume.

    Timestamps in the data are zone-less, so the session time zone is pinned to
    UTC; adaptive execution re-plans joins and coalesces partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared scratch folder named by the session (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running jobs")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for this run."""
    return f"{checkpoint_root(spark)}/swaplens/{name}-{uuid.uuid4().hex[:12]}"
