"""Folders on the file system that Spark uses, shared by jobs that run at the same time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _open(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    system, place = _open(spark, path)
    return system.exists(place)


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether the folder is there and has anything that readers see."""
    system, place = _open(spark, path)
    return system.exists(place) and any(not s.getPath().getName().startswith((".", "_")) for s in system.listStatus(place))


def make(spark: SparkSession, path: str) -> None:
    """Make the folder unless it is there, so that a stream can wait for its first file."""
    system, place = _open(spark, path)
    system.mkdirs(place)


def publish(df: DataFrame, path: str) -> None:
    """Write ``df`` as the Parquet folder ``path``, which appears with all of its files at once.

    Rows are written to a hidden folder beside it, which then gets its name.  A folder
    that is there already stays as it is, since others may have read it.  The file system
    must rename folders in one step, as HDFS and local ones do.
    """
    spark = df.sparkSession
    if exists(spark, path):
        return
    parent, name = path.rstrip("/").rsplit("/", 1)
    hidden = f"{parent}/.{name}-{uuid.uuid4().hex}"
    df.write.parquet(hidden)
    system, place = _open(spark, path)
    if not system.rename(_open(spark, hidden)[1], place):
        raise OSError(f"cannot rename {hidden} to {path}")
