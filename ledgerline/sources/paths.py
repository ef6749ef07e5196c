"""Small file-system checks on Hadoop paths (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Sorted ids of the ``batch_id=<n>`` folders directly below ``path``."""
    out = []
    for name in child_names(spark, path):
        if name.startswith("batch_id="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def has_committed_batches(spark: SparkSession, checkpoint: str) -> bool:
    """True when a streaming checkpoint has recorded at least one batch."""
    return bool(child_names(spark, f"{checkpoint.rstrip('/')}/offsets"))


def require_fresh_output(spark: SparkSession, checkpoint: str, output: str,
                         holds_output) -> None:
    """Refuse to start a new checkpoint on an output that already holds batches.

    Batch ids restart at 0 with a new checkpoint, so the new run would
    replace the old run's batch folders.
    """
    if not has_committed_batches(spark, checkpoint) and holds_output(output):
        raise ValueError(f"{output} already holds batches written under another checkpoint; "
                         "use its checkpoint or a new output folder")
