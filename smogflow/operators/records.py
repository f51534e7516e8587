"""Record identity and decoding of topic tables.

A landed topic can hold the same record more than once (a re-landed batch).
A record is identified by ``(topic, partition, offset)``; copies are equal in
every column, so keeping any one of them is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogflow import schemas
from smogflow.functions import codecs, times

NULL_KEY = "null_key"
BAD_VALUE = "bad_value"


def distinct_records(df: DataFrame, keys: Sequence[str] = schemas.RECORD_ID) -> DataFrame:
    """One row per record identity (a hash shuffle on the identity columns).

    The offset goes first, as it tells most records apart when they are sorted.
    """
    return df.dropDuplicates(list(reversed(keys)))


def with_record_time(df: DataFrame, source: str = "timestamp", target: str = "ts") -> DataFrame:
    """Record time truncated to milliseconds, the precision of topic timestamps."""
    return df.withColumn(target, times.truncate_ms(source))


def is_valid_reading():
    """A reading record is usable when it has a key and an 8-byte value."""
    return F.col("key").isNotNull() & (F.octet_length("value") == 8)


def with_value_bits(records: DataFrame) -> DataFrame:
    """Add ``_bits``, the value's 8 bytes as an integer, so that a double is made from it in one reading of the bytes."""
    return records.withColumn("_bits", F.when(F.octet_length("value") == 8, codecs.bytes_to_long("value")))


def decode_readings(records: DataFrame) -> DataFrame:
    """Decode readings-topic records into ``partition, offset, ts, city, aqi, reject_reason``.

    ``reject_reason`` is ``null_key`` for a missing key, else ``bad_value`` for
    a value that is null or not exactly 8 bytes; city and aqi are then null.
    """
    reason = (
        F.when(F.col("key").isNull(), F.lit(NULL_KEY))
        .when(F.coalesce(F.octet_length("value") != 8, F.lit(True)), F.lit(BAD_VALUE))
    )
    return with_value_bits(records).select(
        "topic",
        "partition",
        "offset",
        times.truncate_ms("timestamp").alias("ts"),
        codecs.decode_text("key").alias("city"),
        F.when(reason.isNull(), codecs.bits_to_double("_bits")).alias("aqi"),
        reason.alias("reject_reason"),
    )


def valid_readings(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Valid readings as ``topic, partition, offset, ts, city, aqi``.

    Invalid records are filtered before the identity shuffle, so only rows
    that count are moved.
    """
    df = with_value_bits(records.where(is_valid_reading())).select(
        "topic",
        "partition",
        "offset",
        times.truncate_ms("timestamp").alias("ts"),
        codecs.decode_text("key").alias("city"),
        codecs.bits_to_double("_bits").alias("aqi"),
    )
    return distinct_records(df) if distinct else df
