"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps and adaptive execution, which
# re-plans joins from measured sizes, coalesces small shuffle partitions and
# splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs cut long lineages and keep streaming state in this folder, which
    every executor can reach; it is read from the session. Only a local-mode
    session (one machine, so its temporary folder is shared by all tasks)
    gets a fresh folder when none is configured; a cluster session without
    the setting is an error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that cut lineage need a shared folder")
        configured = tempfile.mkdtemp(prefix="gridledger-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/gridledger/{job}/{uuid.uuid4().hex}"
