"""Session settings the jobs rely on, applied to a session the caller owns."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that change results, not only speed:
# - UTC so that arrival days, hourly windows and event times are stable;
# - a repeated JSON key keeps its last value instead of failing the parse;
# - a repeated map key (a JSON object read as a map) keeps its last value.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

# Settings that only affect the physical plan.
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs to an existing session."""
    for key, value in {**TUNING_CONF, **REQUIRED_CONF}.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path (HDFS, S3, ...), and
    the jobs put checkpoints and intermediate tables below it. When nothing is
    configured and the session runs in local mode, a fresh folder is created
    and registered, since a local session has only one machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        base = tempfile.mkdtemp(prefix="ledgerline-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique path below the shared folder for one run of a job.

    Nothing is created; the writer or stream that uses the path creates it.
    """
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
