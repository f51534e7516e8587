"""Jobs over the raw topic: keyless records whose value is a JSON payload.

Each record is parsed once; every later column is taken from that one parse.
Copies of a record (same topic, partition and offset) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.functions import codecs, payload, text, times
from smogflow.operators import late, records, scan, windows
from smogflow.sources import tables, topics

FAIL = "fail"
QUARANTINE = "quarantine"


def raw_text(recs: DataFrame) -> DataFrame:
    """Raw records as ``topic, partition, offset, ts, payload`` (UTF-8 text, nothing parsed)."""
    return recs.select(
        "topic",
        "partition",
        "offset",
        times.truncate_ms("timestamp").alias("ts"),
        codecs.decode_text("value").alias("payload"),
    )


def read_raw_records(spark: SparkSession, base: str) -> DataFrame:
    """The raw topic from the earliest offset as text records with position and time."""
    recs = records.distinct_records(tables.raw_records(spark, base))
    return raw_text(recs).drop("topic")


def classify(raw: DataFrame) -> DataFrame:
    """Add the parsed ``city``, ``aqi`` and ``reject_reason`` to raw text records.

    The JSON parse is its own column, so every later field reads that one
    parse instead of parsing the text again.
    """
    parsed = raw.withColumn("_json", payload.payload_json("payload"))
    classified = parsed.select(
        *raw.columns, payload.classify_payload(F.col("payload"), F.col("_json")).alias("_p")
    )
    return classified.select(*raw.columns, "_p.city", "_p.aqi", "_p.reject_reason")


def split(df: DataFrame, keep, columns: list[str]) -> DataFrame:
    """Rows where ``keep`` holds, without a filter that the optimizer could
    push below the parse (which would parse every record a second time)."""
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.when(keep, F.array(row))))


def parse_raw(raw: DataFrame, on_error: str = FAIL) -> tuple[DataFrame, DataFrame]:
    """Split raw text records into readings and rejects.

    Returns ``(readings, rejects)``.  In ``fail`` mode (the default) the
    readings raise an error naming the reason and position of an invalid
    record as soon as one is met, and there are no rejects; in
    ``quarantine`` mode invalid records go to the rejects with their
    ``reject_reason``.
    """
    c = classify(raw)
    if on_error == FAIL:
        message = F.concat(
            F.lit("invalid raw record ("), F.col("reject_reason"),
            F.lit(") at partition "), F.col("partition").cast("string"),
            F.lit(" offset "), F.col("offset").cast("string"),
        )
        bad = F.col("reject_reason").isNotNull()
        readings = c.select(
            "topic", "partition", "offset", "ts",
            F.when(bad, F.raise_error(message).cast("string")).otherwise(F.col("city")).alias("city"),
            F.when(bad, F.raise_error(message).cast("double")).otherwise(F.col("aqi")).alias("aqi"),
        )
        return readings, raw.limit(0).select("partition", "offset", "ts", "payload", F.lit(None).cast("string").alias("reject_reason"))
    if on_error != QUARANTINE:
        raise ValueError(f"on_error must be {FAIL!r} or {QUARANTINE!r}, not {on_error!r}")
    ok = F.col("reject_reason").isNull()
    readings = split(c, ok, ["topic", "partition", "offset", "ts", "city", "aqi"])
    rejects = split(c, ~ok, ["partition", "offset", "ts", "payload", "reject_reason"])
    return readings, rejects


def raw_records(spark: SparkSession, base: str) -> DataFrame:
    """The raw topic as text records, each once."""
    return raw_text(records.distinct_records(tables.raw_records(spark, base)))


def aqi_per_city(spark: SparkSession, base: str, on_error: str = QUARANTINE) -> DataFrame:
    """Typed readings ``(partition, offset, ts, city, aqi)``, one per valid raw record."""
    readings, _ = parse_raw(raw_records(spark, base), on_error)
    return readings.drop("topic")


def aqi_per_city_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine output: raw records that fail validation, with their first reason."""
    _, rejects = parse_raw(raw_records(spark, base), QUARANTINE)
    return rejects


def aqi_per_city_fail_mode(spark: SparkSession, base: str) -> DataFrame:
    """Run the parse in its default ``fail`` mode and report how it ended.

    One row: ``outcome`` is ``completed`` with the number of readings, or
    ``stopped`` with the reason named by the error.
    """
    readings, _ = parse_raw(raw_records(spark, base), FAIL)
    try:
        n = readings.select("city", "aqi").where(F.col("city").isNotNull() | F.col("aqi").isNotNull()).count()
        row = ("completed", n, None, None)
    except Exception as err:  # the job stops on its first invalid record
        text = str(err)
        reason = next((r for r in payload.PAYLOAD_REASONS if f"({r})" in text), None)
        start = text.find("invalid raw record")
        row = ("stopped", None, reason, text[start:] if start >= 0 else text)
    return spark.createDataFrame(
        [row], "outcome string, readings bigint, reject_reason string, message string"
    )


def reject_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Every raw record with its first failing reason, null when valid."""
    return classify(raw_records(spark, base)).select("partition", "offset", "reject_reason")


def reject_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rejected raw records per UTC day and reason."""
    c = split(classify(raw_records(spark, base)), F.col("reject_reason").isNotNull(), ["ts", "reject_reason"])
    return c.groupBy(times.utc_day("ts").alias("day"), "reject_reason").agg(
        F.count(F.lit(1)).alias("records")
    )


def payload_member_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many raw payloads that are JSON objects carry each top-level member name."""
    valid = F.when(payload.is_json("payload"), F.array_distinct(F.json_object_keys("payload")))
    members = raw_records(spark, base).select(F.explode(valid).alias("member"))
    return members.groupBy("member").agg(F.count(F.lit(1)).alias("records"))


def city_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """City spellings that differ only by case, outer white space or Unicode form.

    Readings are first reduced to one row per exact spelling; only those
    small rows are grouped by the folded name.
    """
    readings, _ = parse_raw(raw_records(spark, base), QUARANTINE)
    spellings = readings.groupBy("city").agg(F.count(F.lit(1)).alias("readings"))
    keyed = spellings.withColumn("variant_key", text.fold_city_name("city"))
    groups = keyed.groupBy("variant_key").agg(F.count(F.lit(1)).alias("_spellings"))
    return (
        keyed.join(groups.where(F.col("_spellings") >= 2), "variant_key", "left_semi")
        .select("variant_key", "city", "readings")
    )


def measurements(raw: DataFrame) -> DataFrame:
    """``ts, city, pollutant, v`` of every component that is an object with a number ``v``.

    Whether the payload has a usable AQI does not matter.
    """
    parsed = raw.select(
        "ts", payload.is_json("payload").alias("_ok"),
        F.from_json(payload.marked_texts("payload"), payload.COMPONENTS_SCHEMA, payload.STRICT_JSON).alias("_json"))
    values = F.when(F.col("_ok") & F.col("_json.city.name").isNotNull(), payload.component_values("_json.components"))
    city = F.ltrim("_json.city.name", F.lit("\0"))  # the mark of a name that begins like an object
    return parsed.select("ts", city.alias("city"), F.inline(values)).where("v IS NOT NULL")


def pollutant_daily_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean and peak of each pollutant per city and UTC day, from the payloads' ``components``."""
    return measurements(raw_records(spark, base)).groupBy("city", times.utc_day("ts").alias("day"), "pollutant").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean_value"), F.max("v").alias("max_value")
    )


def payload_size_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: records, null values, and total and largest payload size in bytes."""
    recs = records.distinct_records(
        tables.raw_records(spark, base).select("topic", "partition", "offset", "timestamp", "value")
    )
    size = F.octet_length("value")
    return recs.groupBy(times.utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.max(size).cast("bigint").alias("max_bytes"),
    )


def readings_topic(readings: DataFrame) -> DataFrame:
    """Readings as readings-topic records: UTF-8 city key, 8-byte double value, record time kept."""
    return topics.topic_records(
        readings,
        topics.READINGS_TOPIC,
        key=codecs.encode_text("city"),
        value=codecs.encode_double("aqi"),
        timestamp=F.col("ts"),
        partition=F.col("partition"),
        offset=F.col("offset"),
    )


def encode_readings(spark: SparkSession, base: str) -> DataFrame:
    """Each valid raw reading encoded as a readings-topic record."""
    readings, _ = parse_raw(raw_records(spark, base), QUARANTINE)
    return readings_topic(readings).select("partition", "offset", "key", "value", "timestamp")


def raw_to_mean_aqi(
    spark: SparkSession,
    base: str,
    size: str | int = times.DEFAULT_WINDOW,
    grace: str | int | None = None,
    chunk_size: int = scan.DEFAULT_CHUNK,
) -> DataFrame:
    """Windowed mean AQI straight from raw payloads: parse, validate, drop late, aggregate.

    Parsing and the mean run as one job; no readings topic is written in
    between, so the record time of each payload is kept exactly.
    """
    raw = raw_text(tables.raw_records(spark, base))
    readings, _ = parse_raw(raw, QUARANTINE)
    kept = late.drop_late(readings, size, grace, chunk_size, distinct=True)
    return windows.window_means(kept, size).select(
        "city", "window_start", "window_end", "n", "total", "mean_aqi"
    )


def run_aqi_per_city(
    spark: SparkSession,
    raw_location: str,
    readings_target: str,
    quarantine_target: str,
    on_error: str = FAIL,
    fmt: str = topics.PARQUET,
    options: dict[str, str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Parse a landed raw topic into the readings topic.

    Readings are written as readings-topic records (UTF-8 city key, 8-byte
    double value, record time kept).  In ``quarantine`` mode rejected records
    are written to ``quarantine_target`` with their reason; in ``fail`` mode
    (the default) the job stops at the first invalid record and writes
    nothing it has not finished.
    """
    raw = raw_text(records.distinct_records(topics.read_topic(spark, raw_location)))
    if on_error == QUARANTINE:
        raw = classify(raw).cache()
    try:
        readings, rejects = parse_raw(raw.select("topic", "partition", "offset", "ts", "payload"), on_error)
        topics.write_topic(readings_topic(readings), readings_target, fmt, mode=mode, options=options)
        if on_error == QUARANTINE:
            rejects.write.mode(mode).parquet(quarantine_target)
    finally:
        raw.unpersist()


def run_raw_to_mean_aqi(
    spark: SparkSession,
    raw_location: str,
    means_target: str,
    quarantine_target: str,
    size: str | int = times.DEFAULT_WINDOW,
    grace: str | int | None = None,
    mode: str = "errorifexists",
) -> None:
    """Parse, validate, drop late records and average in one job; write the mean topic.

    Rejected records go to ``quarantine_target`` with their reason.
    """
    from smogflow.plans import means as mean_jobs

    raw = raw_text(topics.read_topic(spark, raw_location))
    classified = classify(raw).cache()
    try:
        readings, rejects = parse_raw(classified.select(*raw.columns), QUARANTINE)
        rejects.dropDuplicates(["partition", "offset"]).write.mode(mode).parquet(quarantine_target)
        kept = late.drop_late(readings, size, grace, distinct=True)
        topics.write_topic(mean_jobs.means_topic(windows.window_means(kept, size)), means_target, mode=mode)
    finally:
        classified.unpersist()
