"""Payload and envelope parsing on hand-written cases, including broken ones."""

import math

import pytest
from pyspark.sql import functions as F

from smogflow.functions import payload

# Payloads below are made up for the test; some are deliberately broken.
PAYLOAD_CASES = [
    ('{"city":{"name":"Paris"},"aqi":57}', "Paris", 57.0, None),
    ('{"city":{"name":"北京"},"aqi":"57"}', "北京", 57.0, None),
    ('{"city":{"name":""},"aqi":" 1e2 "}', "", 100.0, None),
    ('{"city":{"name":12},"aqi":-5}', "12", -5.0, None),
    ('{"city":{"name":"a","name":"b"},"aqi":"NaN"}', "b", float("nan"), None),
    ('{"city":{"name":"a"},"aqi":"Infinity"}', "a", float("inf"), None),
    ('{"aqi":5.50,"city":{"name":"P","geo":[1,2]},"extra":{"x":[1]}}', "P", 5.5, None),
    ('{"city":{"name":"a"},"aqi":"-"}', None, None, "bad_aqi"),
    ('{"city":{"name":"a"},"aqi":null}', None, None, "bad_aqi"),
    ('{"city":{"name":"a"}}', None, None, "bad_aqi"),
    ('{"city":{"name":"a"},"aqi":true}', None, None, "bad_aqi"),
    ('{"aqi":1}', None, None, "missing_city"),
    ('"Invalid key"', None, None, "missing_city"),
    ("null", None, None, "missing_city"),
    ("[1,2]", None, None, "missing_city"),
    ('{"city":"Paris","aqi":1}', None, None, "missing_city"),
    ('{"city":{"name":null},"aqi":1}', None, None, "missing_city"),
    ('{"city":', None, None, "malformed_json"),
    ("{'city':{'name':'a'},'aqi':1}", None, None, "malformed_json"),
    ('{"city":{"name":"a"},"aqi":NaN}', None, None, "malformed_json"),
    ("", None, None, "malformed_json"),
    (None, None, None, "malformed_json"),
]


def test_payload_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_ ) in enumerate(PAYLOAD_CASES)], "i int, t string")
    got = {r.i: r for r in df.select("i", payload.parse_payload("t").alias("p")).select("i", "p.*").collect()}
    for i, (text, city, aqi, reason) in enumerate(PAYLOAD_CASES):
        r = got[i]
        assert r.reject_reason == reason, text
        assert r.city == city, text
        if aqi is None:
            assert r.aqi is None, text
        elif math.isnan(aqi):
            assert math.isnan(r.aqi), text
        else:
            assert r.aqi == aqi, text


# Envelopes made up for the test, as a collector would receive them.
ENVELOPE_CASES = [
    ('{"data": {"aqi": 5.50, "city": {"name": "P"}}}', {"aqi": 5.5, "city": {"name": "P"}}, True, True),
    ('{"status":"error","data":"Invalid key"}', "Invalid key", False, True),
    ('{"data":null}', None, False, True),
    ('{"status":"x"}', "absent", False, False),
    ("<html><body>502</body></html>", "absent", False, False),
    ('{"status":"ok","data":{"city":{"name":"a","name":"b"},"aqi":1}}', {"city": {"name": "b"}, "aqi": 1}, True, True),
    ('{\n  "status": "ok",\n  "data": {"aqi": 7, "city": {"name": "\\u00c9vry"}}\n}', {"aqi": 7, "city": {"name": "Évry"}}, True, True),
]


def test_envelope_cases(spark):
    import json

    df = spark.createDataFrame([(i, b) for i, (b, *_ ) in enumerate(ENVELOPE_CASES)], "i int, b string")
    rows = {r.i: r for r in df.select("i", payload.unwrap_envelope("b").alias("e")).select("i", "e.*").collect()}
    for i, (body, data, is_object, ok) in enumerate(ENVELOPE_CASES):
        r = rows[i]
        assert r.envelope_ok == ok, body
        assert r.is_object == is_object, body
        if ok:
            assert json.loads(r.payload) == data, body
        else:
            assert r.payload is None, body


def test_string_data_keeps_quotes(spark):
    df = spark.createDataFrame([('{"data":"Invalid key"}',)], "b string")
    assert df.select(payload.unwrap_envelope("b")["payload"]).first()[0] == '"Invalid key"'


def test_each_body_is_checked_once(spark):
    df = spark.createDataFrame([('{"data":{"aqi":1}}',)], "body string").select(F.when(F.length("body") > 0, payload.unwrap_envelope("body")).alias("e"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("json_object_keys") + plan.count("jsonObjectKeys") == 1


@pytest.mark.parametrize("reason", payload.PAYLOAD_REASONS)
def test_reasons_are_named(reason):
    assert reason in ("malformed_json", "missing_city", "bad_aqi")
