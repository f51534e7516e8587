"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins and coalesces shuffle
# partitions at run time, and splits skewed partitions of a join.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "smogflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and landed outputs.

    This is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without one gets a fresh temporary folder, which is then set as the
    checkpoint folder; a cluster session without a shared folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="smogflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared working folder."""
    root = work_root(spark)
    path = _join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(_local(path), exist_ok=True)
    return path


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
