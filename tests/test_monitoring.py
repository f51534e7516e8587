"""Feed coverage and pollutant reports on small made-up tables."""

import datetime as dt

from smogflow import schemas
from smogflow.plans import payloads
from smogflow.session import fresh_dir

NOON = dt.datetime(2025, 6, 1, 12)


def test_pollutant_daily_means(spark):
    base = fresh_dir(spark, "pollutants")
    texts = [
        '{"city":{"name":"a"},"aqi":null,"components":{"o3":{"v":1},"co":{"v":9},"co":{"v":2,"v":4},"x":5,"y":{"v":"7"},"z":{"v":null},"n":null}}',
        '{"city":{"name":"a"},"components":{"o3":{"v":2.5}}}',
        '{"city":{"name":null},"components":{"o3":{"v":100}}}',
        '{"city":"a","components":{"o3":{"v":100}}}',
        '{"city":{"name":"a"},"components":[{"v":100}]}',
        '{"city":{"name":"a"},"components":{"o3":{"v":100}}} more',
        "5",
    ]
    rows = [(None, text.encode(), "raw", 0, i, NOON, 0) for i, text in enumerate(texts)]
    rows += rows[:1] + [(None, None, "raw", 0, 99, NOON, 0)]
    spark.createDataFrame(rows, schemas.TOPIC_RECORD).write.parquet(f"{base}/raw_records.parquet")
    got = sorted((r.city, r.pollutant, r.n, r.mean_value, r.max_value) for r in payloads.pollutant_daily_means(spark, base).collect())
    assert got == [("a", "co", 1, 4.0, 4.0), ("a", "o3", 2, 1.75, 2.5)]
