"""Explicit schemas of every table and topic the jobs read.

Nothing is inferred: the raw topic is schema-on-read JSON, but the record
layouts around it are fixed.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Layout of a topic record as Spark's Kafka source delivers it.  Parquet
# landings of a topic keep the same columns.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
TOPIC_COLUMNS = [f.name for f in TOPIC_RECORD.fields]
# A topic record is identified by its position.
RECORD_ID = ["topic", "partition", "offset"]

# When a topic record reached the landing folder.
LANDING = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])

# Feeds to poll.
FEED_LIST = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

# Raw HTTP responses of the collector, one row per fetch.
FEED_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

# Typed reading stream: one AQI value per city and record time.
READING = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("aqi", T.DoubleType()),
])
