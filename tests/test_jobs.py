"""Properties of the jobs over the small tables, and checks against brute force."""

import math

import pytest
from pyspark.sql import functions as F

from smogflow.functions import codecs
from smogflow.plans import  payloads, readings


@pytest.fixture(params=["sf0001", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_readings_and_rejects_partition_the_records(spark, base):
    ok = payloads.aqi_per_city(spark, base)
    bad = payloads.aqi_per_city_rejects(spark, base)
    reasons = payloads.reject_reasons(spark, base)
    n_records = payloads.read_raw_records(spark, base).count()
    assert ok.count() + bad.count() == n_records == reasons.count()
    assert ok.join(bad, ["partition", "offset"]).count() == 0
    by_reason = {r[0]: r[1] for r in reasons.groupBy("reject_reason").count().collect()}
    assert by_reason.get(None, 0) == ok.count()
    assert set(by_reason) <= {None, "malformed_json", "missing_city", "bad_aqi"}


def test_fail_mode_names_a_reason(spark, base):
    row = payloads.aqi_per_city_fail_mode(spark, base).first()
    assert row.outcome == "stopped"
    assert row.reject_reason in ("malformed_json", "missing_city", "bad_aqi")


def test_window_counts_add_up(spark, base):
    totals = readings.window_totals(spark, base).agg(F.sum("n")).first()[0]
    valid = readings.readings_per_city(spark, base).agg(F.sum("readings")).first()[0]
    assert totals == valid


def test_kept_plus_late_is_all(spark, base):
    flags = readings.late_data_flags(spark, base)
    kept = flags.where(~F.col("is_late")).count()
    mean_n = readings.mean_aqi(spark, base).agg(F.sum("n")).first()[0]
    assert kept == mean_n
    last = readings.mean_changelog(spark, base).count()
    assert last == kept


def test_changelog_ends_at_the_mean(spark, base):
    log = readings.mean_changelog(spark, base)
    last = log.groupBy("city", "window_start").agg(
        F.max_by(F.struct("n", "mean_aqi"), F.struct("partition", "offset")).alias("l")
    ).select("city", "window_start", "l.n", "l.mean_aqi")
    m = readings.mean_aqi(spark, base).select("city", "window_start", F.col("n").alias("n2"), F.col("mean_aqi").alias("m2"))
    for r in last.join(m, ["city", "window_start"], "full_outer").collect():
        assert r.n == r.n2
        assert (math.isnan(r.mean_aqi) and math.isnan(r.m2)) or math.isclose(r.mean_aqi, r.m2, rel_tol=1e-9)


def test_encoded_readings_decode_back(spark, base):
    enc = payloads.encode_readings(spark, base)
    dec = enc.select("partition", "offset", codecs.decode_text("key").alias("city"), codecs.decode_double("value").alias("aqi"))
    orig = payloads.aqi_per_city(spark, base).select("partition", "offset", F.col("city").alias("c0"), F.col("aqi").alias("a0"))
    joined = dec.join(orig, ["partition", "offset"], "full_outer").collect()
    assert joined
    for r in joined:
        assert r.city == r.c0
        assert (math.isnan(r.aqi) and math.isnan(r.a0)) or r.aqi == r.a0


def _exact_rank_ok(values, got, q, n):
    values = sorted(values)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(rk - q * n) <= slack + 1 for rk in ranks)


def test_approx_median_rank_bound(spark, base):
    got = {r.city: r for r in readings.approx_median_aqi_per_city(spark, base).collect()}
    finite = (
        readings.decode_readings(spark, base)
        .where(F.col("reject_reason").isNull() & ~F.isnan("aqi") & (F.abs("aqi") != float("inf")))
        .groupBy("city").agg(F.collect_list("aqi").alias("vals"))
        .collect()
    )
    assert len(finite) == len(got)
    for r in finite:
        g = got[r.city]
        assert g.readings == len(r.vals)
        assert _exact_rank_ok(r.vals, g.median_aqi, 0.5, len(r.vals))


def test_approx_distinct_within_bound(spark, base):
    exact = {
        r.day: r.c for r in readings.decode_readings(spark, base)
        .where(F.col("reject_reason").isNull())
        .groupBy(F.to_date("ts").alias("day")).agg(F.countDistinct("city").alias("c")).collect()
    }
    for r in readings.approx_distinct_cities_per_day(spark, base).collect():
        assert abs(r.cities - exact[r.day]) <= 0.05 * exact[r.day]
