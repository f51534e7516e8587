"""Byte layouts: doubles, windowed keys, and round trips."""

import math
import random
import struct

from pyspark.sql import functions as F

from smogflow.functions import codecs, times


def test_double_round_trip(spark):
    rnd = random.Random(7)
    vals = [0.0, -0.0, 1.0, -1.0, 57.0, 5e-324, -5e-324, 2.2250738585072014e-308,
            1.7976931348623157e308, float("inf"), float("-inf"), float("nan"), 0.1]
    vals += [struct.unpack(">d", struct.pack(">Q", rnd.getrandbits(64)))[0] for _ in range(500)]
    df = spark.createDataFrame([(v, struct.pack(">d", v)) for v in vals], "x double, b binary")
    for r in df.select("x", codecs.encode_double("x").alias("e"), codecs.decode_double("b").alias("d")).collect():
        if math.isnan(r.x):
            assert bytes(r.e).hex().upper() == "7FF8000000000000"
            assert math.isnan(r.d)
        else:
            assert bytes(r.e) == struct.pack(">d", r.x)
            assert struct.pack(">d", r.d) == struct.pack(">d", r.x)


def test_golden_bytes(spark):
    df = spark.createDataFrame([("paris", 57.0, 1704067200000)], "c string, x double, s long")
    r = df.select(
        F.hex(codecs.encode_text("c")).alias("k"),
        F.hex(codecs.encode_double("x")).alias("v"),
        F.hex(codecs.encode_window_key("c", "s")).alias("wk"),
    ).first()
    assert r.k == "7061726973"
    assert r.v == "404C800000000000"
    assert r.wk == "70617269730000018CC251F400"


def test_window_key_round_trip(spark):
    df = spark.createDataFrame([("Évry ", 1748736000000), ("", 0), ("x", -1800000)], "c string, s long")
    keyed = df.select("c", "s", codecs.encode_window_key("c", "s").alias("k"))
    for r in keyed.select("c", "s", codecs.window_key_city("k").alias("c2"), codecs.window_key_start_ms("k").alias("s2")).collect():
        assert (r.c2, r.s2) == (r.c, r.s)


def test_bad_lengths_decode_to_null(spark):
    df = spark.createDataFrame([(b"\x00\x01\x02\x03",), (None,), (b"",)], "b binary")
    assert [r[0] for r in df.select(codecs.decode_double("b")).collect()] == [None, None, None]


def test_window_floor_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1748737800000,), (1748737799999,)], "ms long").select(
        F.timestamp_millis("ms").alias("ts")
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([(r[0], r[1]) for r in df.select(times.window_start_ms("ts"), F.unix_date(times.utc_day("ts"))).collect()])
        assert results[0] == results[1]
        assert results[0][0][0] == 1748737800000
        assert results[0][1][0] == 1748736000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_durations():
    assert times.duration_ms("30 minutes") == 1_800_000
    assert times.default_grace_ms("30 minutes") == 84_600_000
    assert times.default_grace_ms("60 minutes") == 82_800_000
    assert times.default_grace_ms("2 days") == 0


def test_readings_take_the_bytes_of_a_value_once(spark, sf0001):
    from smogflow.operators import records
    from smogflow.sources import tables

    for decode in (records.valid_readings, records.decode_readings):
        plan = decode(tables.city_readings(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("conv(") == 1
