"""Records that pass through Kafka, whose reader and writer columns the test stands in for."""

from pyspark.sql import functions as F

from smogflow.operators import records
from smogflow.sources import topics


def _published(written, first):
    """What a consumer sees: new positions and times, and the headers as they were."""
    return topics.kafka_frame(written).select(
        "key", "value", "topic", F.lit(0).alias("partition"), (F.monotonically_increasing_id() + first).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"), "headers")


def test_records_published_twice_are_copies(spark):
    rows = [(r * (1 << 43) + i, f"{i} in {r}") for r in (1, 2) for i in range(20)]
    answers = spark.createDataFrame(rows, "response_id long, value string").coalesce(1)
    time = F.lit("2025-07-01 00:00:00.123").cast("timestamp")
    written = topics.topic_records(
        answers, topics.RAW_TOPIC, F.lit(None), F.col("value"), time, *topics.response_position(F.col("response_id")))
    read = topics.from_kafka(_published(written, 0).union(_published(written, 500)))
    assert read.count() == 2 * len(rows)
    once = records.distinct_records(read).select(written.columns)
    assert sorted(map(str, once.collect())) == sorted(map(str, written.collect()))
    assert written.select("partition").distinct().count() == topics.RAW_PARTITIONS


def test_records_without_own_position_keep_that_of_kafka(spark):
    answers = spark.createDataFrame([("a",), ("b",)], "value string").coalesce(1)
    written = topics.topic_records(answers, "t", F.lit(None), F.col("value"), F.current_timestamp())
    plain = _published(written, 7).withColumn("headers", F.when(F.col("value") == F.lit(b"a"), F.col("headers")))
    assert [(r.partition, r.offset) for r in topics.from_kafka(plain).collect()] == [(0, 7), (0, 8)]
