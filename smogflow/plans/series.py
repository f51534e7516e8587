"""Readings made ready for analysis: suspect ones set apart, and even series of means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogflow.functions import times
from smogflow.operators import records, windows
from smogflow.session import fresh_dir
from smogflow.sources import tables

SPIKE_FACTOR = 6.0
LONGEST_GAP = 12  # windows: 6 hours
_FINITE = "NOT isnan(aqi) AND abs(aqi) < double('infinity')"
_ROUNDING = 1e-9


def judge_readings(readings: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Add ``median_aqi`` of the city's day and the ``reason`` why a reading is suspect, null for a good one.

    The reasons are ``not_finite``, ``negative`` and ``spike``: further from the median than
    ``factor`` times the median distance from it.  Medians are taken over the distinct
    values with their counts, so readings are not gathered by city.
    """
    dated = readings.withColumn("day", times.utc_day("ts"))
    values = dated.where(_FINITE).groupBy("city", "day", "aqi").agg(F.count("*").alias("n"))
    medians = values.groupBy("city", "day").agg(F.percentile("aqi", 0.5, F.col("n")).alias("median_aqi"))
    distance = F.abs(F.col("aqi") - F.col("median_aqi"))
    limits = values.join(medians, ["city", "day"]).groupBy("city", "day").agg(
        F.first("median_aqi").alias("median_aqi"), F.percentile(distance, 0.5, F.col("n")).alias("_spread"))
    reason = (
        F.when(~F.expr(_FINITE), "not_finite").when(F.col("aqi") < 0, "negative")
        .when(distance > factor * F.col("_spread") + _ROUNDING, "spike")
    )
    return dated.join(limits, ["city", "day"], "left").withColumn("reason", reason).drop("_spread", "day")


JUDGED = "partition int, offset long, city string, ts timestamp, aqi double, median_aqi double, reason string, suspect boolean"


def run_clean_readings(readings: DataFrame, target: str, factor: float = SPIKE_FACTOR) -> None:
    """Write every reading once: good ones to ``target/suspect=false``, the others to ``target/suspect=true``."""
    judged = judge_readings(readings, factor).select("partition", "offset", "city", "ts", "aqi", "median_aqi", "reason")
    judged.withColumn("suspect", F.col("reason").isNotNull()).write.partitionBy("suspect").parquet(target)


def suspect_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings that are not finite, negative or far from the city's day; the others go to a cleaned table."""
    target = fresh_dir(spark, "clean-readings") + "/readings"
    run_clean_readings(records.valid_readings(tables.city_readings(spark, base)), target)
    return spark.read.schema(JUDGED).parquet(target).where("suspect").drop("suspect")


def fill_gaps(means: DataFrame, longest_gap: int = LONGEST_GAP, size: str = times.DEFAULT_WINDOW) -> DataFrame:
    """An even series from ``city, window_start, mean_aqi``: gaps of up to ``longest_gap`` windows lie on a straight line.

    Filled windows have ``filled`` true.  Longer gaps stay open, and nothing is added
    before a city's first window or after its last.
    """
    step, start = times.duration_ms(size), times.epoch_ms("window_start")
    following = F.lead(F.struct(start.alias("at"), F.col("mean_aqi").alias("mean"))).over(Window.partitionBy("city").orderBy("window_start"))
    missing = F.coalesce((F.col("_next.at") - start) / step - 1, F.lit(0)).cast("int")
    rows = means.withColumn("_next", following).withColumn("_gap", missing)
    last = F.when(F.col("_gap") <= longest_gap, F.col("_gap")).otherwise(F.lit(0))
    rows = rows.withColumn("_at", F.explode(F.sequence(F.lit(0), last)))
    slope = (F.col("_next.mean") - F.col("mean_aqi")) / (F.col("_gap") + 1)
    filled = F.col("_at") > 0
    return rows.select(
        "city", F.timestamp_millis(start + F.col("_at").cast("long") * step).alias("window_start"),
        F.when(filled, F.col("mean_aqi") + slope * F.col("_at")).otherwise(F.col("mean_aqi")).alias("mean_aqi"), filled.alias("filled"))


def gap_filled_means(spark: SparkSession, base: str) -> DataFrame:
    """30-minute means per city without short gaps; readings that are not finite count as missing."""
    finite = records.valid_readings(tables.city_readings(spark, base)).where(_FINITE)
    return fill_gaps(windows.window_means(finite))
