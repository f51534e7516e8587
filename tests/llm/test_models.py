"""Quality scores and whitening. All texts and vectors are made up for the test."""

import random

import numpy as np
import pytest

from smogflow.llm.quality import FEATURES, Machine, rate, train
from smogflow.llm.whitening import whiten


def _texts(rng, n):
    """Plain sentences are good, the same with strewn signs are bad."""
    rows = []
    for i in range(n):
        words = [rng.choice(["river", "stone", "walks", "under", "bright", "the", "a", "house"]) for _ in range(rng.randint(5, 60))]
        bad = i % 5 == 0
        rows.append((i, " ".join(w + "%%%" * (bad and rng.random() < 0.5) for w in words) + ".", 0 if bad else 1))
    return rows


def test_held_out_quality_is_told(spark):
    rows = _texts(random.Random(1), 600)
    docs = spark.createDataFrame([(i, text, 7, "kept") for i, text, _ in rows], "doc_id long, text string, score int, label string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows[:400]] + [(401, None), (402, 9), (None, 1)], "doc_id long, label int")
    found = {r.doc_id: r for r in rate(docs, train(docs, labels)).collect()}
    assert sum(found[i].predicted == label for i, _, label in rows[400:]) >= 196
    assert all(0 <= r.score <= 1 and r.label == "kept" for r in found.values())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 300_000), (3, "x" * 300_000)], "doc_id long, text string")
    scores = [r.score for r in rate(odd, train(docs, labels)).orderBy("doc_id").collect()]
    assert len(scores) == 4 and scores[0] == scores[1] and scores[2] == scores[3]


def test_quality_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "one"), (2, None)], "doc_id long, text string")
    for labels, expected in (([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)):
        machine = train(docs, spark.createDataFrame(labels, "doc_id long, label int"))
        assert [r.score for r in rate(docs, machine).collect()] == pytest.approx([expected] * 2)
    assert rate(docs.limit(0), machine).count() == 0


def test_metadata_counts_when_asked_for(spark):
    docs = spark.createDataFrame([(i, "the same words", "ab"[i % 2]) for i in range(80)], "doc_id long, text string, site string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, label int")
    rows = rate(docs, train(docs, labels, ["site"]), ["site"]).collect()
    assert all(r.predicted == r.doc_id % 2 for r in rows)


def test_pairs_are_summed_in_linear_time():
    rng = np.random.default_rng(2)
    machine = Machine(0.3, rng.normal(size=FEATURES), rng.normal(size=(FEATURES, 3)) / 9)
    row = np.where(rng.random(FEATURES) < 0.02, rng.random(FEATURES), 0)
    on = np.flatnonzero(row)
    total = 0.3 + row @ machine.weights
    total += sum(machine.factors[i] @ machine.factors[j] * row[i] * row[j] for i in on for j in on if i < j)
    assert machine.scores(row[None])[0] == pytest.approx(1 / (1 + np.exp(-total)))


def _whitened(spark, rows, **options):
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int"), **options)
    return found, {r.vec_id: r for r in found.rows.collect()}


def test_whitened_rows_are_uncorrelated(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    odd = [(900, None, 1), (901, [float("inf")] * 6, 1), (902, [None] * 6, 1), (903, [1.5, 2.0], 1), (904, [1.5, 2.0, 0.0, 0.0, 0.0, 0.0], None)]
    found, rows = _whitened(spark, [(i, v, 1) for i, v in enumerate(vectors.tolist())] + odd, components=4)
    grid = np.floor(64 * np.vstack((vectors, [[1.5, 2, 0, 0, 0, 0]] * 2)).astype(float)).astype(np.int64) + 1_000_000
    ids = [*range(300), 903, 904]
    assert sorted(rows) == ids and found.n == 302 and found.identity_error < 1e-9
    assert [rows[i].deviation for i in ids] == ((302 * grid - grid.sum(axis=0)) ** 2).sum(axis=1).tolist()
    centred = grid - grid.mean(axis=0)
    variance, directions = np.linalg.eigh(centred.T @ centred / 302)
    assert found.explained == pytest.approx((variance[::-1] / variance.sum())[:4].tolist())
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    whitened = np.array([rows[i].whitened for i in ids])
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-8)


def test_vectors_without_variance(spark):
    found, rows = _whitened(spark, [(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)])
    assert found.explained == [] and rows[1].whitened == [] and rows[2].deviation == 0
    found, rows = _whitened(spark, [(i, [float(i), 5.0], 1) for i in range(5)])
    assert found.explained == pytest.approx([1.0]) and len(rows[3].whitened) == 1
    empty = spark.createDataFrame([(1, None), (2, [])], "vec_id long, embedding array<float>")
    assert whiten(empty) is None and whiten(empty.limit(0)) is None
