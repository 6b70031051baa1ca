"""Session helpers: recommended settings and shared folders for durable state.

Jobs never pick machine-local folders themselves. Lineage is cut with
``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``; result tables go to the session's warehouse
(``spark.sql.warehouse.dir``); streaming checkpoints live under the
checkpoint folder. A folder is only chosen here when the session has none.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "meridian",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set from the config if needed.

    Reads ``SparkContext.getCheckpointDir()`` first, then the
    ``spark.checkpoint.dir`` setting. When neither is present the folder
    ``_checkpoints`` under the warehouse is used, so a cluster whose
    warehouse is shared storage still gets a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_path(spark, "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_path(spark: SparkSession, *parts: str) -> str:
    """A path under the session's warehouse folder."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, *parts)


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Checkpoint location of a named streaming query, the same for every application.

    It lies in the configured folder itself: the folder that Spark makes in it
    for ``checkpoint()`` is a new one for each application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or warehouse_path(spark, "_checkpoints")
    return os.path.join(root, "streams", name)
