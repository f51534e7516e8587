"""Tables, working folders and files shared by the corpus jobs."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.session import fresh_dir


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of the folder ``base``, which any Spark file system may hold."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never costs more than the tasks it was running.
    """
    path = fresh_dir(df.sparkSession, name) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder, for use inside tasks."""
    return fs.FileSystem.from_uri(uri if ":" in uri else f"file://{uri}")


def lookup(rows: DataFrame, keys: DataFrame, on: list[str], spread: Column, salts: int = 16) -> DataFrame:
    """Inner join whose hot keys are dealt over ``salts`` tasks.

    ``keys`` holds each key once and is copied to every salt; ``spread`` is a
    column of ``rows`` that differs within a key.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    copies = keys.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [*on, "_salt"]).drop("_salt")
