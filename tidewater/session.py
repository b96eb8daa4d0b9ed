"""Session helpers: settings every job relies on, and where jobs may write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume. UTC makes date parts of event times and the
# parsing of zone-less ISO text independent of the machine's zone.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Texts can be long, and each Python worker holds a whole batch of them.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    # Of a repeated field name in a JSON object the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidewater") -> SparkSession:
    """A session for local runs and tests; on a cluster use the cluster's own builder."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session (idempotent)."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session. Only a local session without one gets a fresh
    private folder, so tests can run; a cluster session must name its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-ckpt-"))
    return sc.getCheckpointDir()


def shared_path(spark: SparkSession, name: str) -> str:
    """A folder under the checkpoint root that all runs share."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "tidewater-work", name)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for a job's own outputs."""
    return shared_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")
