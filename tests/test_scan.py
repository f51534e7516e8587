"""Chunked running aggregates against a brute-force running aggregate."""

import random

from pyspark.sql import functions as F

from smogflow.operators import scan


def _brute(rows, key):
    out = {}
    by = {}
    for r in sorted(set(rows), key=lambda r: (r[0], r[1])):
        by.setdefault(r[0], []).append(r)
    for g, rs in by.items():
        m = None
        for p, o, v in [(r[0], r[1], r[2]) for r in rs]:
            m = v if m is None else max(m, v)
            out[(p, o)] = m
    return out


def test_running_max_with_small_chunks_and_copies(spark):
    rnd = random.Random(3)
    rows = []
    for p in range(3):
        off = rnd.randint(0, 50)
        for _ in range(200):
            off += rnd.randint(1, 4)
            rows.append((p, off, rnd.randint(-1000, 1000)))
    rows += rows[:40]  # copies of records, as a re-landed batch leaves them
    df = spark.createDataFrame(rows, "p int, o long, v long")
    got = scan.running_aggregates(
        df, by=["p"], order=["o"], chunk=[F.floor(F.col("o") / 7)],
        aggs={"m": ("max", "v"), "c": ("count", F.lit(1)), "s": ("sum", "v")}, distinct=True,
    ).collect()
    want = _brute(rows, None)
    assert len(got) == len(set(rows))
    counts = {}
    sums = {}
    for p, o, v in sorted(set(rows)):
        counts[p] = counts.get(p, 0) + 1
        sums[p] = sums.get(p, 0) + v
        counts[(p, o)] = counts[p]
        sums[(p, o)] = sums[p]
    for r in got:
        assert r.m == want[(r.p, r.o)]
        assert r.c == counts[(r.p, r.o)]
        assert r.s == sums[(r.p, r.o)]
