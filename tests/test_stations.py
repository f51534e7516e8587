"""Pollutants, outlooks and stations against plain Python. Single payloads are made up for the test."""

import datetime as dt
import json
import math
from collections import defaultdict

import pytest

from smogflow import schemas
from smogflow.functions import payload
from smogflow.plans import payloads, stations
from smogflow.session import fresh_dir
from tests.helpers import rows_of_spark, same_rows

EPOCH = dt.datetime(1970, 1, 1)


def _strict(text):
    def refuse(constant):
        raise ValueError(constant)
    try:
        return json.loads(text, parse_constant=refuse)
    except (TypeError, ValueError):
        return None


def _is_number(value):
    return isinstance(value, (int, float)) and not isinstance(value, bool)


@pytest.fixture(scope="module", params=["sf0001", "odd_dir"])
def records(spark, request):
    """Folder, and ``(partition, offset), ts, payload`` of each raw record of it."""
    base = request.getfixturevalue(request.param)
    rows = payloads.raw_records(spark, base).select("partition", "offset", "ts", "payload").collect()
    return base, [((r.partition, r.offset), r.ts, _strict(r.payload)) for r in rows]


def _same(found, expected):
    same, why = same_rows(rows_of_spark(found), expected)
    assert same, why


def _components(rows):
    for _, ts, value in rows:
        city = value.get("city") if isinstance(value, dict) else None
        name, parts = (city.get("name") if isinstance(city, dict) else None), value.get("components") if isinstance(value, dict) else None
        for pollutant, x in (parts.items() if name is not None and isinstance(parts, dict) else ()):
            if isinstance(x, dict) and _is_number(x.get("v")):
                yield ts, name if isinstance(name, str) else json.dumps(name), pollutant, float(x["v"])


def test_nowcast(spark, records):
    hours = defaultdict(list)
    for ts, city, pollutant, v in _components(records[1]):
        if pollutant in ("pm25", "pm10") and v >= 0:
            hours[city, pollutant, (ts - EPOCH) // dt.timedelta(hours=1)].append(v)
    means, expected = {k: sum(v) / len(v) for k, v in hours.items()}, []
    for city, pollutant, hour in {(c, p, h + k) for c, p, h in means for k in range(3)}:
        found = {k: means[city, pollutant, hour - k] for k in range(12) if (city, pollutant, hour - k) in means}
        if sum(k < 3 for k in found) >= 2:
            high = max(found.values())
            w = max(0.5, min(found.values()) / high) if high else 1
            value = sum(m * w**k for k, m in found.items()) / sum(w**k for k in found)
            expected.append((city, pollutant, EPOCH + dt.timedelta(hours=hour), len(found), value))
    assert expected
    _same(stations.nowcast_particulates(spark, records[0]), expected)


def test_outlook_accuracy(spark, records):
    base, rows = records
    accepted = {(r.partition, r.offset): r for r in payloads.aqi_per_city(spark, base).collect()}
    measured, outlooks = defaultdict(list), []
    for place, ts, value in rows:
        if place in accepted:
            own = accepted[place]
            if math.isfinite(own.aqi):
                measured[own.city, ts.date()].append(own.aqi)
            daily = value["outlook"].get("daily") if isinstance(value.get("outlook"), dict) else None
            for x in daily if isinstance(daily, list) else []:
                if isinstance(x, dict) and _is_number(x.get("avg")) and isinstance(x.get("day"), str) and x["day"][:1] == "d" and x["day"][1:].isdigit():
                    outlooks.append((own.city, ts.date() + dt.timedelta(days=int(x["day"][1:])), int(x["day"][1:]), x["avg"]))
    found = defaultdict(list)
    for city, day, ahead, avg in outlooks:
        if (city, day) in measured:
            found[ahead].append((avg, sum(measured[city, day]) / len(measured[city, day])))
    expected = [
        (k, len(v), sum(a for a, _ in v) / len(v), sum(m for _, m in v) / len(v), sum(abs(a - m) for a, m in v) / len(v)) for k, v in found.items()]
    assert expected
    _same(stations.outlook_accuracy(spark, base), expected)


def _versions(rows):
    seen, out = defaultdict(list), []
    for place, ts, value in rows:
        city, number = (value.get("city"), value.get("station_id")) if isinstance(value, dict) else (None, None)
        geo = city.get("geo") if isinstance(city, dict) else None
        if type(number) is int and abs(number) < 2**63 and isinstance(geo, list) and len(geo) > 1 and all(map(_is_number, geo[:2])) and isinstance(city.get("name"), str):
            seen[number].append((ts, *place, (city["name"], float(geo[0]), float(geo[1]))))
    for number, found in seen.items():
        own = []
        for ts, _, _, place in sorted(found):
            if own and own[-1][0] == place:
                own[-1][2] += 1
            else:
                own.append([place, ts, 1])
        ends = [x[1] for x in own[1:]] + [None]
        out += [(number, i, *place, ts, end, n) for i, ((place, ts, n), end) in enumerate(zip(own, ends), 1)]
    return out


def test_station_history(spark, records):
    expected = _versions(records[1])
    assert len(expected) > len({row[0] for row in expected})
    _same(stations.station_history(spark, records[0]), expected)


def test_later_batches_give_the_same_register(spark, odd_dir):
    raw = payloads.raw_records(spark, odd_dir)
    folder = fresh_dir(spark, "register")
    for batch, part in enumerate(("offset % 3 = 1", "offset % 3 = 0", "offset % 3 > 0", "offset < 0")):
        found = stations.update_stations(raw.where(part), folder, batch)
    _same(found, rows_of_spark(stations.station_history(spark, odd_dir)))


def test_strings_are_not_taken_for_objects(spark):
    texts = [
        '{"city": {"name": "{x"}, "components": {"a": {"v": 1}, "b": "{\\"v\\":7}", "c": "{", "d": {"v": "2"}, "a": {"v": 3, "v": 4}}}',
        '{"city": {"name": "y\\\\"}, "components": {"a": {"v": 5}}} z', '{"city": {"name": "y"}, "components": "{\\"a\\":{\\"v\\":1}}"}']
    raw = spark.createDataFrame([(dt.datetime(2025, 6, 1), t) for t in texts], "ts timestamp, payload string")
    assert [tuple(r)[1:] for r in payloads.measurements(raw).collect()] == [("{x", "a", 4.0)]
    outlook = '{"outlook": {"daily": [1, "{\\"avg\\":1,\\"day\\":\\"d1\\"}", {"avg": 2, "day": "d2"}, {"avg": "3", "day": "d3"}, {"avg": 4, "day": "x"}, null, {"avg": 5, "avg": 6, "day": "d0"}]}}'
    found = spark.createDataFrame([(outlook,)], "t string").select(payload.daily_outlooks("t")).first()[0]
    assert [(x.days_ahead, x.avg) for x in found if x and x.days_ahead is not None and x.avg is not None] == [(2, 2.0), (0, 6.0)]


def test_only_whole_json_has_members(spark, tmp_path):
    rows = [(None, text.encode(), "t", 0, i, dt.datetime(2025, 6, 1), 0) for i, text in enumerate(['{"a":1} xyz', '{"a":1,"b":2,"a":3}', "[1]", "{'a':1}"])]
    spark.createDataFrame(rows, schemas.TOPIC_RECORD).write.parquet(f"{tmp_path}/raw_records.parquet")
    assert sorted(tuple(r) for r in payloads.payload_member_counts(spark, str(tmp_path)).collect()) == [("a", 1), ("b", 1)]


def test_outlooks_and_measured_values_come_from_one_reading(spark, sf0001):
    plan = stations.outlook_accuracy(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
