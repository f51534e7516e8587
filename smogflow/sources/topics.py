"""Topic records: the layout shared by Kafka and its Parquet landings.

A topic is read either from Kafka or from a Parquet folder with the same
record columns (``key, value, topic, partition, offset, timestamp,
timestampType``).  Jobs only see DataFrames in that layout, so switching the
transport changes one option and nothing else.

When a Parquet landing is written, each output record keeps the position of
the record it came from; that position is the record's identity, so a
retried write that overwrites its target never adds a second copy.  In Kafka,
where nothing can be overwritten, the position travels in a header and readers
put it back, so a record that was published twice is a copy like any other.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow import schemas
from smogflow.functions import codecs
from smogflow.operators import positions
from smogflow.sources import folders

PARQUET = "parquet"
KAFKA = "kafka"

# Names of the topics the jobs exchange.
RAW_TOPIC = "air-raw"
READINGS_TOPIC = "air-by-city"
MEANS_TOPIC = "air-mean-30m"
# Header that carries the record time through a Kafka topic, whose sink
# cannot set the record timestamp itself.
TIME_HEADER = "record_time_ms"
# Header with the record's own partition and offset, 8 bytes each.
POSITION_HEADER = "record_position"
# Partitions over which the answers of feeds are spread in the raw topic.
RAW_PARTITIONS = 16


class Topic(NamedTuple):
    """A topic that a stream job reads while others may still write it.

    ``location`` is a Parquet folder or, for Kafka, the topic name.  ``options`` go to
    Spark's reader: ``maxOffsetsPerTrigger`` bounds a micro-batch from Kafka,
    ``maxFilesPerTrigger`` one from Parquet.  ``positions`` is a table of
    ``operators.positions.start_positions`` where reading begins; without it that is the
    earliest record.
    """

    location: str
    fmt: str = PARQUET
    options: Mapping[str, str] = {}
    positions: str | None = None


def stream_topic(spark: SparkSession, source: str | Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """The records of a topic as a stream; a string names a Parquet folder, which may still be missing."""
    topic = source if isinstance(source, Topic) else Topic(source)
    options = dict(topic.options)
    if topic.fmt == PARQUET:
        folders.make(spark, topic.location)
        options["recursiveFileLookup"] = "true"  # folders that appear later must not add a partition column
        if max_files_per_trigger:
            options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    records = read_topic(spark, topic.location, topic.fmt, streaming=True, options=options)
    return positions.from_positions(records, spark.read.parquet(topic.positions)) if topic.positions else records


def read_topic(
    spark: SparkSession,
    location: str,
    fmt: str = PARQUET,
    streaming: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a topic from the earliest offset, in the topic record layout.

    ``location`` is a Parquet folder or, for Kafka, the topic name (broker
    options in ``options``).
    """
    reader = spark.readStream if streaming else spark.read
    if fmt == KAFKA:
        opts = {"subscribe": location, "startingOffsets": "earliest", "includeHeaders": "true"}
        opts.update(options or {})
        return from_kafka(reader.format("kafka").options(**opts).load())
    return reader.schema(schemas.TOPIC_RECORD).options(**(options or {})).parquet(location)


def from_kafka(records: DataFrame) -> DataFrame:
    """Records as Kafka returns them, with the time and position that their headers carry."""
    def carried(name: str) -> Column:
        return F.get(F.filter("headers", lambda h: h["key"] == F.lit(name)), F.lit(0))["value"]

    position = carried(POSITION_HEADER)
    own = {
        "timestamp": F.timestamp_millis(codecs.bytes_to_long(carried(TIME_HEADER))),
        "partition": codecs.bytes_to_long(F.substring(position, 1, 8)).cast("int"),
        "offset": codecs.bytes_to_long(F.substring(position, 9, 8)),
    }
    return records.withColumns({name: F.coalesce(value, name) for name, value in own.items()}).select(*schemas.TOPIC_COLUMNS)


def topic_records(
    df: DataFrame,
    topic: str,
    key: Column,
    value: Column,
    timestamp: Column,
    partition: Column | None = None,
    offset: Column | None = None,
) -> DataFrame:
    """Build records in the topic layout from encoded key and value columns."""
    return df.select(
        key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        (partition if partition is not None else F.lit(None)).cast("int").alias("partition"),
        (offset if offset is not None else F.lit(None)).cast("bigint").alias("offset"),
        timestamp.cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def own_position(batch: int = 0) -> tuple[Column, Column]:
    """A partition and offset for each record written: the writing task, and the row number there.

    Offsets of a later ``batch`` lie above those of all earlier ones.
    """
    row_bits = F.lit((1 << 33) - 1)
    return F.spark_partition_id(), F.lit(batch << 33) + F.monotonically_increasing_id().bitwiseAND(row_bits)


def response_position(response_id: Column) -> tuple[Column, Column]:
    """Partition and offset of a feed's answer in the raw topic: the same whenever it is published again."""
    return F.pmod(response_id, F.lit(RAW_PARTITIONS)), response_id


def kafka_frame(records: DataFrame) -> DataFrame:
    """Columns the Kafka sink takes, with the record's time and position carried in headers."""
    position = F.concat(codecs.long_to_bytes(F.col("partition").cast("long")), codecs.long_to_bytes(F.col("offset")))
    carried = {TIME_HEADER: codecs.long_to_bytes(F.unix_millis("timestamp")), POSITION_HEADER: position}
    headers = [F.struct(F.lit(name).alias("key"), value.alias("value")) for name, value in carried.items()]
    return records.select("key", "value", "topic", F.array(*headers).alias("headers"))


def write_topic(
    records: DataFrame,
    target: str,
    fmt: str = PARQUET,
    mode: str = "errorifexists",
    options: dict[str, str] | None = None,
) -> None:
    """Write topic records to a Parquet folder or, for Kafka, to the broker.

    An existing Parquet target is refused unless ``mode`` says otherwise
    (``overwrite`` replaces it, so a retried job writes each record once).

    Kafka options should enable idempotence and ``acks=all``
    (``kafka.enable.idempotence``, ``kafka.acks``).
    """
    if fmt == KAFKA:
        opts = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}
        opts.update(options or {})
        kafka_frame(records).write.format("kafka").options(**opts).save()
        return
    records.write.mode(mode).parquet(target)
