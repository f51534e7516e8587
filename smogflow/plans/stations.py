"""What raw payloads tell beside the AQI: pollutants, daily outlooks, and the stations themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogflow.functions import payload, times
from smogflow.plans import payloads
from smogflow.session import fresh_dir
from smogflow.sources import folders, tables

HOUR_MS = 3_600_000
NOWCAST_HOURS = 12
LEAST_WEIGHT = 0.5
PARTICULATES = ("pm25", "pm10")


def hourly_nowcast(measured: DataFrame) -> DataFrame:
    """``hours`` and ``nowcast`` of each city, pollutant and hour from ``ts, city, pollutant, v``.

    The NowCast is a mean of the last twelve hourly means in which an hour weighs less the
    longer ago it is, and the less so the steadier the values are.  It needs two of the
    last three hours.
    """
    hour = times.floor_ms(times.epoch_ms("ts"), HOUR_MS)
    means = measured.groupBy("city", "pollutant", hour.alias("_hour")).agg(F.avg("v").alias("mean"))
    ages = means.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(NOWCAST_HOURS - 1))))
    hours = ages.groupBy("city", "pollutant", F.timestamp_millis(F.col("_hour") + F.col("age") * HOUR_MS).alias("hour")).agg(
        F.array_sort(F.collect_list(F.struct("age", "mean"))).alias("means"),  # twelve at most
        F.count(F.when(F.col("age") < 3, 1)).alias("recent"), F.min("mean").alias("low"), F.max("mean").alias("high"))
    weight = F.when(F.col("high") == 0, 1.0).otherwise(F.greatest(F.col("low") / F.col("high"), F.lit(LEAST_WEIGHT)))

    def total(term) -> F.Column:
        return F.aggregate("means", F.lit(0.0), lambda s, x: s + term(x))

    weighted = total(lambda x: x["mean"] * F.pow("weight", x["age"])) / total(lambda x: F.pow("weight", x["age"]))
    found = hours.where("recent >= 2").withColumn("weight", weight)
    return found.select("city", "pollutant", "hour", F.size("means").cast("long").alias("hours"), weighted.alias("nowcast"))


def nowcast_particulates(spark: SparkSession, base: str) -> DataFrame:
    """The current fine and coarse dust level per city and hour; negative measurements are left out."""
    measured = payloads.measurements(payloads.raw_records(spark, base))
    return hourly_nowcast(measured.where(F.col("pollutant").isin(*PARTICULATES) & (F.col("v") >= 0)))


def outlook_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """How far the daily outlooks were from the day's mean AQI, by number of days ahead."""
    classified = payloads.classify(payloads.raw_records(spark, base))
    accepted = payloads.split(classified, F.col("reject_reason").isNull(), ["city", "ts", "aqi", "payload"])
    accepted = accepted.select("city", times.utc_day("ts").alias("day"), "aqi", payload.daily_outlooks("payload").alias("outlooks"))
    # Each record gives its own value and its outlooks for other days, so that it is parsed once for both.
    finite = F.when(~F.isnan("aqi") & (F.abs("aqi") < float("inf")), F.col("aqi"))
    own = F.array(F.struct("day", F.lit(None).cast("int").alias("days_ahead"), finite.alias("v")))
    outlooks = F.transform(
        F.filter("outlooks", lambda x: x["days_ahead"].isNotNull() & x["avg"].isNotNull()),
        lambda x: F.struct(F.date_add("day", x["days_ahead"]).alias("day"), x["days_ahead"].alias("days_ahead"), x["avg"].alias("v")))
    none = F.array().cast("array<struct<day: date, days_ahead: int, v: double>>")
    values = accepted.select("city", F.inline(F.concat(own, F.coalesce(outlooks, none)))).where("v IS NOT NULL")
    # Equal values of a city's many records become one row before outlooks meet the measured day.
    equal = values.groupBy("city", "day", "days_ahead", "v").agg(F.count("*").alias("n"))
    day, is_own = Window.partitionBy("city", "day"), F.col("days_ahead").isNull()
    measured = F.sum(F.when(is_own, F.col("v") * F.col("n"))).over(day) / F.sum(F.when(is_own, F.col("n"))).over(day)
    counted = equal.withColumn("measured", measured).where("days_ahead IS NOT NULL AND measured IS NOT NULL").withColumnRenamed("v", "avg")
    number = F.sum("n")
    return counted.groupBy("days_ahead").agg(
        number.alias("outlooks"), (F.sum(F.col("avg") * F.col("n")) / number).alias("mean_outlook"),
        (F.sum(F.col("measured") * F.col("n")) / number).alias("mean_measured"),
        (F.sum(F.abs(F.col("avg") - F.col("measured")) * F.col("n")) / number).alias("mean_abs_error"))


PLACE = ["city", "latitude", "longitude"]


def station_versions(sightings: DataFrame) -> DataFrame:
    """Each run of equal name and place of a station as one version, from ``station_id, ts, partition, offset`` and ``PLACE``.

    Runs are found within each day first, so that a busy station is spread over tasks.
    Only those few are then ordered for the whole station and joined where they are equal.
    """
    place, order = F.struct(*PLACE), F.struct("ts", "partition", "offset")

    def runs(rows: DataFrame, within: list[str], at) -> DataFrame:
        ordered = Window.partitionBy(*within).orderBy(at)
        new = F.coalesce(~F.lag("place").over(ordered).eqNullSafe(F.col("place")), F.lit(True))
        found = rows.withColumn("_new", new.cast("long")).withColumn("run", F.sum("_new").over(ordered))
        return found.groupBy(*within, "run").agg(F.min("at").alias("at"), F.first("place").alias("place"), F.sum("records").alias("records"))

    rows = sightings.select("station_id", times.utc_day("ts").alias("day"), order.alias("at"), place.alias("place"), F.lit(1).alias("records"))
    versions = runs(runs(rows, ["station_id", "day"], "at").drop("run", "day"), ["station_id"], "at")
    following = F.lead("at.ts").over(Window.partitionBy("station_id").orderBy("run"))
    return versions.select(
        "station_id", F.col("run").alias("version"), "place.*", F.col("at.ts").alias("valid_from"), following.alias("valid_to"), "records")


def update_stations(raw: DataFrame, folder: str, batch: int) -> DataFrame:
    """Merge a batch of raw text records into the stored register of stations; returns the whole register.

    Under ``folder`` every batch keeps its sightings, and the register after it.  Stations
    that the batch doesn't mention are taken over; the others are worked out again from all
    of their sightings, so late and repeated records give the same table as one run over
    everything.  Batches are numbered from 0, and one that is already stored changes nothing.
    """
    spark = raw.sparkSession
    seen = raw.select("partition", "offset", "ts", payload.station("payload").alias("_s")).where("_s IS NOT NULL")
    folders.publish(seen.select("partition", "offset", "ts", "_s.*").dropDuplicates(["partition", "offset"]), f"{folder}/sightings/{batch}")
    paths = [f"{folder}/sightings/{i}" for i in range(batch + 1)]
    touched = spark.read.parquet(paths[-1]).select("station_id").distinct()
    sightings = spark.read.parquet(*paths).join(touched, "station_id", "left_semi").dropDuplicates(["partition", "offset"])
    register = station_versions(sightings)
    if batch:
        others = spark.read.parquet(f"{folder}/register/{batch - 1}").join(touched, "station_id", "left_anti")
        register = register.unionByName(others)
    folders.publish(register, f"{folder}/register/{batch}")
    return spark.read.parquet(f"{folder}/register/{batch}")


def station_history(spark: SparkSession, base: str) -> DataFrame:
    """Every name and place that a measuring station has had, with the time it was valid."""
    return update_stations(payloads.raw_text(tables.raw_records(spark, base)), fresh_dir(spark, "stations"), 0)
