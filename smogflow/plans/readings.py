"""Reports over the readings topic (city key, 8-byte double AQI).

Valid readings have a key and a value of exactly 8 bytes.  Cities compare
exactly: case, white space and Unicode form make different cities.  Copies
of one record (same topic, partition and offset) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogflow.functions import codecs, times
from smogflow.operators import late, ranking, records, scan, windows
from smogflow.sources import tables

READING_COLUMNS = ["partition", "offset", "ts", "city", "aqi"]


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return records.valid_readings(tables.city_readings(spark, base))


def decode_readings(spark: SparkSession, base: str) -> DataFrame:
    """Every record of the readings topic decoded, with ``reject_reason`` for bad ones."""
    recs = records.distinct_records(tables.city_readings(spark, base))
    return records.decode_readings(recs).drop("topic")


def mean_aqi_of(
    recs: DataFrame,
    size: str | int = times.DEFAULT_WINDOW,
    grace: str | int | None = None,
    chunk_size: int = scan.DEFAULT_CHUNK,
) -> DataFrame:
    """Windowed mean of readings-topic records, late records dropped by stream time.

    Null keys and values that are not 8 bytes are skipped before anything
    else; copies of a record are removed in the same shuffle that orders each
    partition for the stream-time replay.
    """
    valid = records.valid_readings(recs, distinct=False)
    kept = late.drop_late(valid, size, grace, chunk_size, distinct=True)
    return windows.window_means(kept, size).select(
        "city", "window_start", "window_end", "n", "total", "mean_aqi"
    )


def mean_aqi(
    spark: SparkSession,
    base: str,
    size: str | int = times.DEFAULT_WINDOW,
    grace: str | int | None = None,
) -> DataFrame:
    """Mean AQI per city and 30-minute window, late records dropped (grace 23 h 30 min)."""
    return mean_aqi_of(tables.city_readings(spark, base), size, grace)


def mean_aqi_hourly(spark: SparkSession, base: str) -> DataFrame:
    """The windowed mean with 60-minute windows; the grace follows from the size (23 h)."""
    return mean_aqi(spark, base, size="60 minutes")


def window_totals(spark: SparkSession, base: str) -> DataFrame:
    """Count and sum of valid readings per city and 30-minute window, none dropped as late."""
    return windows.window_totals(_readings(spark, base)).select(
        "city", "window_start", "window_end", "n", "total"
    )


def tumbling_window(spark: SparkSession, base: str) -> DataFrame:
    """Every record with its epoch-aligned 30-minute window ``[start, end)``."""
    recs = records.distinct_records(
        tables.city_readings(spark, base).select("topic", "partition", "offset", "timestamp")
    )
    return windows.with_window(records.with_record_time(recs)).select(
        "partition", "offset", "ts", "window_start", "window_end"
    )


def readings_per_city(spark: SparkSession, base: str) -> DataFrame:
    """Number of valid readings per city."""
    return _readings(spark, base).groupBy("city").agg(F.count(F.lit(1)).alias("readings"))


def late_data_flags(spark: SparkSession, base: str) -> DataFrame:
    """Exact replay of the late filter: stream time and ``is_late`` per valid reading."""
    valid = records.valid_readings(tables.city_readings(spark, base), distinct=False)
    return late.flag_late(valid).select(
        "partition", "offset", "city", "ts", "window_end", "stream_time", "is_late"
    )


def late_record_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per city: valid readings, late ones, and the largest lateness in ms."""
    valid = records.valid_readings(tables.city_readings(spark, base), distinct=False)
    flagged = late.flag_late(valid)
    lateness = times.epoch_ms("stream_time") - times.epoch_ms("ts")
    return flagged.groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("is_late"), 1)).alias("late"),
        F.max(F.when(F.col("is_late"), lateness)).alias("max_lateness_ms"),
    )


def mean_changelog(
    spark: SparkSession, base: str, chunk_size: int = scan.DEFAULT_CHUNK
) -> DataFrame:
    """Running mean of each city window after every kept reading, in (partition, offset) order."""
    valid = records.valid_readings(tables.city_readings(spark, base), distinct=False)
    kept = windows.with_window(late.drop_late(valid, chunk_size=chunk_size))
    running = scan.running_aggregates(
        kept,
        by=["city", "window_start"],
        order=["partition", "offset"],
        chunk=["partition", F.floor(F.col("offset") / F.lit(chunk_size)).cast("bigint")],
        aggs={"n": ("count", F.lit(1)), "_total": ("sum", "aqi")},
    )
    return running.select(
        "partition", "offset", "city", "window_start", "n",
        (F.col("_total") / F.col("n")).alias("mean_aqi"),
    )


def daily_mean_aqi(spark: SparkSession, base: str) -> DataFrame:
    """Per city and UTC day: readings, mean, and min / max over non-NaN values."""
    r = _readings(spark, base).withColumn("day", times.utc_day("ts"))
    not_nan = F.when(~F.isnan("aqi"), F.col("aqi"))
    return r.groupBy("city", "day").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum("aqi") / F.count(F.lit(1))).alias("mean_aqi"),
        F.min(not_nan).alias("min_aqi"),
        F.max(not_nan).alias("max_aqi"),
    )


def missing_windows(
    spark: SparkSession, base: str, size: str | int = times.DEFAULT_WINDOW
) -> DataFrame:
    """Per city, the windows between its first and last reading that have no reading."""
    size_ms = times.duration_ms(size)
    per_window = (
        _readings(spark, base)
        .select("city", times.window_start_ms("ts", size_ms).alias("ws"))
        .distinct()
    )
    per_city = per_window.groupBy("city").agg(
        F.min("ws").alias("first_ms"),
        F.max("ws").alias("last_ms"),
        F.count(F.lit(1)).alias("windows_with_data"),
    )
    span = (F.col("last_ms") - F.col("first_ms")) / F.lit(size_ms) + F.lit(1)
    return per_city.select(
        "city",
        F.timestamp_millis("first_ms").alias("first_window"),
        F.timestamp_millis("last_ms").alias("last_window"),
        "windows_with_data",
        (span.cast("bigint") - F.col("windows_with_data")).alias("missing_windows"),
    )


def cities_per_window(spark: SparkSession, base: str) -> DataFrame:
    """Per 30-minute window across the topic: distinct cities and readings."""
    per_city = (
        windows.with_window(_readings(spark, base))
        .groupBy("window_start", "city")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    return per_city.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum("readings").alias("readings"),
    )


def _finite(c: str):
    col = F.col(c)
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)


def top_cities_by_mean(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` cities with the highest mean of finite AQI values."""
    per_city = (
        _readings(spark, base)
        .select("city", _finite("aqi").alias("aqi"))
        .where(F.col("aqi").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("aqi").alias("mean_aqi"))
    )
    best = ranking.top_k(per_city, k, [F.col("mean_aqi").desc(), F.col("city").asc()])
    return best.select("rank", "city", "readings", "mean_aqi")


def busiest_cities(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` cities with the most valid readings and their share of all readings."""
    per_city = _readings(spark, base).groupBy("city").agg(F.count(F.lit(1)).alias("readings"))
    total = per_city.select(F.sum("readings")).scalar()
    best = ranking.top_k(per_city, k, [F.col("readings").desc(), F.col("city").asc()])
    return best.select(
        "rank", "city", "readings", (F.col("readings") / total).cast("double").alias("share")
    )


def city_peak_window(spark: SparkSession, base: str) -> DataFrame:
    """Per city, the 30-minute window with the highest mean (ties: earliest window)."""
    means = windows.window_means(_readings(spark, base)).where(~F.isnan("mean_aqi"))
    order_key = F.struct(F.col("mean_aqi"), -times.epoch_ms("window_start"))
    best = means.groupBy("city").agg(
        F.max_by(F.struct("window_start", "n", "mean_aqi"), order_key).alias("best")
    )
    return best.select("city", "best.window_start", "best.n", "best.mean_aqi")


def nonfinite_readings(spark: SparkSession, base: str) -> DataFrame:
    """Per city, readings that are NaN, infinite, negative or zero."""
    aqi = F.col("aqi")
    inf = F.lit(float("inf"))
    return _readings(spark, base).groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.isnan(aqi), 1)).alias("nan"),
        F.count(F.when(aqi == inf, 1)).alias("pos_inf"),
        F.count(F.when(aqi == -inf, 1)).alias("neg_inf"),
        F.count(F.when((aqi < 0) & (aqi != -inf), 1)).alias("negative"),
        F.count(F.when(aqi == 0, 1)).alias("zero"),
    )


# Rank accuracy of the approximate percentiles: the rank error is at most
# n / accuracy, well inside the 1 % the reports promise.
PERCENTILE_ACCURACY = 10_000


def approx_median_aqi_per_city(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median of finite AQI values per city (rank error under 1 %)."""
    finite = _readings(spark, base).select("city", _finite("aqi").alias("aqi")).where(
        F.col("aqi").isNotNull()
    )
    return finite.groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("aqi", 0.5, PERCENTILE_ACCURACY).alias("median_aqi"),
    )


def approx_distinct_cities_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: exact valid readings and an estimate of distinct cities (HyperLogLog++)."""
    r = _readings(spark, base).withColumn("day", times.utc_day("ts"))
    return r.groupBy("day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("city", rsd=0.01).alias("cities"),
    )


def approx_daily_aqi_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: approximate 50th, 90th and 99th percentile of finite AQI values."""
    r = (
        _readings(spark, base)
        .select(times.utc_day("ts").alias("day"), _finite("aqi").alias("aqi"))
        .where(F.col("aqi").isNotNull())
    )
    q = r.groupBy("day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("aqi", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("q"),
    )
    return q.select(
        "day", "readings",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def readings_by_feed(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings matched to the listed feed whose display name equals the city.

    Readings are first reduced to one row per city, so the join sees one row
    per city however skewed the topic is; Spark picks a broadcast join at run
    time only when a side is measured small.  Unmatched cities are pooled into
    one row with a null feed.
    """
    finite = _finite("aqi")
    per_city = _readings(spark, base).groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(finite).alias("finite_sum"),
        F.count(finite).alias("finite_n"),
    )
    feeds = tables.feed_list(spark, base).select("feed_id", "feed", "display_name")
    joined = feeds.join(per_city, feeds["display_name"] == per_city["city"], "full_outer")
    matched = joined.where(F.col("display_name").isNotNull()).select(
        "feed_id", "feed",
        F.coalesce(F.col("n"), F.lit(0)).alias("readings"),
        F.try_divide(F.col("finite_sum"), F.col("finite_n")).alias("mean_aqi"),
    )
    unmatched = (
        joined.where(F.col("display_name").isNull())
        .groupBy()
        .agg(F.sum("n").alias("readings"), F.try_divide(F.sum("finite_sum"), F.sum("finite_n")).alias("mean_aqi"))
        .where(F.col("readings").isNotNull())
        .select(
            F.lit(None).cast("bigint").alias("feed_id"), F.lit(None).cast("string").alias("feed"),
            F.col("readings").cast("bigint").alias("readings"), "mean_aqi",
        )
    )
    return matched.unionByName(unmatched)


def current_city_aqi(spark: SparkSession, base: str) -> DataFrame:
    """The latest valid reading of every city.

    Of readings with the same time the one with the greatest partition and
    offset counts.  Copies of a record cannot change a maximum, so none are
    removed, and only one value per city is decoded.
    """
    valid = tables.city_readings(spark, base).where(records.is_valid_reading())
    newest = F.struct(times.truncate_ms("timestamp").alias("ts"), "partition", "offset", "value")
    latest = valid.groupBy("key").agg(F.max(newest).alias("r"))
    return latest.select(codecs.decode_text("key").alias("city"), "r.ts", codecs.decode_double("r.value").alias("aqi"))


def high_aqi_episodes(
    spark: SparkSession, base: str, threshold: float = 100.0, size: str | int = times.DEFAULT_WINDOW
) -> DataFrame:
    """Unbroken spells of windows whose mean AQI is above ``threshold``, per city.

    A window without readings ends a spell.  Means within 1e-9 of the
    threshold count as equal to it, so the order of summing cannot matter.
    """
    mean = F.col("mean_aqi")
    high = windows.window_means(_readings(spark, base), size).where(~F.isnan(mean) & (mean > threshold + 1e-9 * abs(threshold)))
    # Within a spell, the window's number and its rank grow alike.
    number = F.unix_millis("window_start") / F.lit(times.duration_ms(size))
    rank = F.row_number().over(Window.partitionBy("city").orderBy("window_start"))
    return high.withColumn("_spell", number.cast("bigint") - rank).groupBy("city", "_spell").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("mean_aqi").alias("peak_aqi"),
    ).drop("_spell")


def run_mean_aqi(
    spark: SparkSession,
    readings_location: str,
    means_target: str,
    size: str | int = times.DEFAULT_WINDOW,
    grace: str | int | None = None,
    mode: str = "errorifexists",
) -> None:
    """Windowed means of a landed readings topic, written as the mean topic.

    Keys are the UTF-8 city followed by the 8-byte window start; values the
    mean as an 8-byte double.
    """
    from smogflow.plans import means as mean_jobs
    from smogflow.sources import topics

    out = mean_aqi_of(topics.read_topic(spark, readings_location), size, grace)
    topics.write_topic(mean_jobs.means_topic(out), means_target, mode=mode)
