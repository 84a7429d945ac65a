"""Spark session settings and the shared work folder.

Every job in this package is a lazy DataFrame plan; the session decides how it
runs.  ``build_session`` gives the settings the jobs are written for: UTC as
the session time zone (all readings are UTC instants), adaptive query
execution so joins against small dimension tables become broadcast joins only
after their real size is known, and skew-join splitting.

Jobs that write tables (feature store, forecast log, CSV exports, streaming
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be on shared storage on a cluster;
only a local session may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}
# Local sessions run every task in the driver's JVM, so the heap is the only memory setting.
LOCAL_DRIVER_MEMORY = "16g"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "airtide",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_ROOTS: dict[str, str] = {}


def use_checkpoint_root(spark: SparkSession, root: str) -> None:
    """Name the shared folder for a session started without ``spark.checkpoint.dir`` (tests, local runs)."""
    _LOCAL_ROOTS[spark.sparkContext.applicationId] = root
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``.  When it is unset, a local session
    gets a fresh temporary folder (recorded so later jobs share it); a cluster
    session raises, because a machine-local folder would not survive the loss
    of an executor.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = _LOCAL_ROOTS.get(spark.sparkContext.applicationId)
    if not root:
        if not _is_local(spark):
            raise ValueError(f"set {CHECKPOINT_CONF} to a shared folder before running write jobs")
        use_checkpoint_root(spark, tempfile.mkdtemp(prefix="airtide-"))
        root = _LOCAL_ROOTS[spark.sparkContext.applicationId]
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "airtide", f"{name}-{uuid.uuid4().hex[:12]}")
