"""Jobs that feed each other: polled feeds to means, written means read back, repeated runs."""

import pytest

from smogflow.functions import payload
from smogflow.plans import  readings


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' {"a":1} ', True), ('{"z":1,"z":2}', True), ("null", True), ('"x"', True),
    ('{"a":1} xyz', False), ('{"a":1},{"b":2}', False), ('{"a":1}]', False), ('{"a":1', False), ("", False), ("{'a':1}", False), ('{"a":NaN}', False), (None, False),
])
def test_strict_json(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(payload.is_json("t")).first()
    assert row[0] is valid


def test_reasons_of_odd_but_valid_json(spark):
    texts = ['{"city":{"name":"a"},"aqi":1} xyz', '{"city":"x","aqi":1,"z":1,"z":2}', '{"city":{"name":"a"},"aqi":1}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", payload.parse_payload("t").alias("p")).orderBy("i")
    assert [r.p.reject_reason for r in rows.collect()] == ["malformed_json", "missing_city", None]
    body = spark.createDataFrame([('{"data":{"a":1}} trailing',)], "b string").select(payload.unwrap_envelope("b").alias("e")).first()
    assert body.e.envelope_ok is False
