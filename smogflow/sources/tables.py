"""Batch and streaming readers of the landed tables.

Every reader passes an explicit schema, so a scan never infers types and the
Parquet reader can prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smogflow import schemas

RAW_RECORDS = "raw_records"
CITY_READINGS = "city_readings"
WINDOW_MEANS = "window_means"
RAW_LANDINGS = "raw_landings"
FEED_LIST = "feed_list"
FEED_RESPONSES = "feed_responses"

_SCHEMAS: dict[str, StructType] = {
    RAW_RECORDS: schemas.TOPIC_RECORD,
    CITY_READINGS: schemas.TOPIC_RECORD,
    WINDOW_MEANS: schemas.TOPIC_RECORD,
    RAW_LANDINGS: schemas.LANDING,
    FEED_LIST: schemas.FEED_LIST,
    FEED_RESPONSES: schemas.FEED_RESPONSES,
}


def table_path(base: str, name: str) -> str:
    """Location of a landed table under ``base`` (a folder of ``<name>.parquet``)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch scan of one landed table with its explicit schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(base, name))


def stream_table(
    spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming scan of a folder of Parquet files of one table.

    Files are picked up in arrival order; progress is kept in the query's
    checkpoint so a restart resumes after the last committed file.
    """
    reader = spark.readStream.schema(_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def raw_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, RAW_RECORDS)


def city_readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CITY_READINGS)


def window_means(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, WINDOW_MEANS)


def feed_list(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, FEED_LIST)


def feed_responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, FEED_RESPONSES)
