"""Landing checks over the three topic tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogflow.functions import times
from smogflow.operators import positions, records
from smogflow.session import fresh_dir
from smogflow.sources import tables

TOPIC_TABLES = (tables.RAW_RECORDS, tables.CITY_READINGS, tables.WINDOW_MEANS)


def _positions(spark: SparkSession, base: str) -> DataFrame:
    parts = [
        tables.read_table(spark, base, name).select("topic", "partition", "offset", "timestamp")
        for name in TOPIC_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def record_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per topic: table rows, and distinct records (partition, offset)."""
    per_record = _positions(spark, base).groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return per_record.groupBy("topic").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
    )


def partition_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: records, offset range, gaps inside it and record time range."""
    per_record = _positions(spark, base).groupBy("topic", "partition", "offset").agg(
        F.min("timestamp").alias("timestamp")
    )
    p = per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
    )
    return p.select(
        "topic", "partition", "records", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        times.truncate_ms("min_ts").alias("min_ts"),
        times.truncate_ms("max_ts").alias("max_ts"),
    )


def _lag_quantile(lags: DataFrame, percent: int) -> DataFrame:
    """Per partition, the smallest ``lag_ms`` that ``percent`` % of the rows don't exceed.

    Exact, without sorting a whole partition's lags in one task: running counts
    per minute of lag find the minute that holds the value, and only that
    minute's distinct lags are then counted through.
    """
    counts = lags.groupBy("partition", "lag_ms").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("minute", times.floor_ms("lag_ms", times.MINUTE_MS))
    minutes = counts.groupBy("partition", "minute").agg(F.sum("n").alias("n"))
    whole, upto = Window.partitionBy("partition"), Window.partitionBy("partition").orderBy("minute")
    needed = F.ceil(F.sum("n").over(whole) * percent / F.lit(100).cast("decimal(3,0)")).cast("bigint")
    hit = minutes.select("partition", "minute", needed.alias("needed"), (F.sum("n").over(upto) - F.col("n")).alias("before"), "n")
    hit = hit.where("before < needed AND needed <= before + n").drop("n")
    inside = counts.join(hit, ["partition", "minute"])
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("partition").orderBy("lag_ms"))
    inside = inside.withColumn("reached", reached).where("reached >= needed")
    return inside.groupBy("partition").agg(F.min("lag_ms").alias(f"p{percent}_lag_ms"))


def raw_topic_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per partition of the raw topic: how long records took from record time to first landing.

    ``unlogged`` counts records without a landing; they have no lag.
    """
    position = ["partition", "offset"]
    recs = tables.raw_records(spark, base).groupBy(*position).agg(F.min("timestamp").alias("timestamp"))
    landed = tables.read_table(spark, base, tables.RAW_LANDINGS).groupBy(*position).agg(F.min("landed_at").alias("landed_at"))
    lag = times.epoch_ms("landed_at") - times.epoch_ms("timestamp")
    lags = recs.join(landed, position, "left").select("partition", lag.alias("lag_ms"))
    totals = lags.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag_ms").isNull()).alias("unlogged"),
        F.min("lag_ms").alias("min_lag_ms"),
        F.avg("lag_ms").alias("mean_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    p95 = _lag_quantile(lags.where("lag_ms IS NOT NULL"), 95)
    return totals.join(p95, "partition", "left").select(
        "partition", "records", "unlogged", "min_lag_ms", "mean_lag_ms", "p95_lag_ms", "max_lag_ms"
    )


def read_topics_from_time(spark: SparkSession, base: str, start: dt.datetime = dt.datetime(2025, 6, 20)) -> DataFrame:
    """The records of all three topics from ``start`` (UTC) on, partition by partition.

    Where reading begins is also written as a table, which the stream jobs take as the
    ``positions`` of their topic.
    """
    found = []
    for name in TOPIC_TABLES:
        topic, place = tables.read_table(spark, base, name), fresh_dir(spark, f"positions-{name}") + "/first"
        positions.start_positions(topic, start).write.parquet(place)
        found.append(records.distinct_records(positions.from_positions(topic, spark.read.parquet(place))))
    return found[0].unionByName(found[1]).unionByName(found[2])
