"""Document quality by a factorisation machine.

A document is described by its hashed distinct words, by grades of its structure such as
the share of symbols or of repeated words, and by further columns on request.  The machine
gives each of these features a weight, and each pair of them one too: the inner product of
two short vectors.  The sum over all pairs is half of the squared sum of these vectors less
the sum of their squares, so scoring takes time in proportion to the features.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from smogflow.llm.language import held_out
from smogflow.llm.storage import table
from smogflow.llm.words import utf8, word_hashes

TRAINING_TEXTS = 4000  # for each of the two labels, about; the model is fitted on a sample of this size
WORD_BUCKETS, METADATA_BUCKETS = 1024, 128
STEPS = 12  # grades of each structural mark
MARKS = ("distinct words", "word length", "symbols", "digits", "capitals", "stops", "lines", "length")
FEATURES = WORD_BUCKETS + METADATA_BUCKETS + len(MARKS) * (STEPS + 1)
FACTORS, ROUNDS, RATE = 4, 40, 0.02
_BATCH, _STEP_ROWS = 512, 128


def _bytes_in(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode(), np.uint8)


_STOPS, _DIGITS, _CAPITALS = _bytes_in(".!?"), _bytes_in("0123456789"), np.arange(65, 91)
_SYMBOLS = _bytes_in("#$%&*+/<=>@[\\]^_`{|}~")


class Machine(NamedTuple):
    """Weights of a factorisation machine: one for each feature, and a row of factors for each."""

    intercept: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """How likely each row is a good one, from 0 to 1."""
        pairs = ((features @ self.factors) ** 2 - features**2 @ self.factors**2).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.intercept + features @ self.weights + pairs, -500, 500)))


def _structure(text: bytes, words: np.ndarray) -> list[float]:
    """The marks of a text, each from 0 to 1."""
    found, size, n = np.bincount(np.frombuffer(text, np.uint8), minlength=256), max(1, len(text)), max(1, len(words))
    marks = [
        len(np.unique(words)) / n, size / n / 20, found[_SYMBOLS].sum() / size * 5, found[_DIGITS].sum() / size * 5,
        found[_CAPITALS].sum() / size * 5, found[_STOPS].sum() / size * 20, found[10] / size * 20, np.log10(size) / 6]
    return [min(1.0, x) for x in marks]


def features(batch: pa.RecordBatch, metadata: Sequence[str] = ()) -> np.ndarray:
    """A row of features for each whole text of the batch; a null text counts as an empty one."""
    out = np.zeros((batch.num_rows, FEATURES))
    for row, text in zip(out, utf8(batch["text"])):
        words = word_hashes(text)
        buckets = np.unique(words >> np.uint64(32)) % WORD_BUCKETS
        row[buckets] = 1
        row[:WORD_BUCKETS] /= max(1.0, np.sqrt(row[:WORD_BUCKETS].sum()))  # or long texts would outweigh everything
        grades = (np.array(_structure(text, words)) * STEPS).astype(int)
        row[WORD_BUCKETS + METADATA_BUCKETS + np.arange(len(MARKS)) * (STEPS + 1) + grades] = 1
    for name in metadata:
        buckets = [zlib.crc32(f"{name} {value}".encode()) % METADATA_BUCKETS for value in batch[name].to_pylist()]
        out[np.arange(len(out)), WORD_BUCKETS + np.array(buckets, int)] = 1
    return out


def fit(given: np.ndarray, labels: np.ndarray) -> Machine:
    """The machine for rows of features, by small steps against the slope of the log loss."""
    rng = np.random.default_rng(1)
    # Weights and factors side by side; the intercept is the weight of a feature that all rows have.
    given = np.hstack((given, np.ones((len(given), 1), given.dtype)))
    table_ = np.hstack((np.zeros((given.shape[1], 1)), rng.normal(0, 0.05, (given.shape[1], FACTORS)))).astype(np.float32)
    table_[-1] = 0
    mean, spread, step = np.zeros_like(table_), np.zeros_like(table_), 0
    for _ in range(ROUNDS):
        order = rng.permutation(len(given))
        for chosen in (order[i : i + _STEP_ROWS] for i in range(0, len(order), _STEP_ROWS)):
            x, factors = given[chosen], table_[:, 1:]
            sums = x @ factors
            total = x @ table_[:, 0] + (sums**2 - x**2 @ factors**2).sum(axis=1) / 2
            error = ((1 / (1 + np.exp(-np.clip(total, -50, 50))) - labels[chosen]) / len(chosen)).astype(np.float32)
            slope = np.column_stack((x.T @ error, x.T @ (error[:, None] * sums) - (x**2).T @ error[:, None] * factors))
            slope[-1, 1:] = 0
            step += 1
            mean += 0.1 * (slope - mean)  # steps scaled by the usual size of each slope (Adam)
            spread += 0.001 * (slope**2 - spread)
            table_ -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return Machine(float(table_[-1, 0]), table_[:-1, 0].astype(float), table_[:-1, 1:].astype(float))


def train(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), sample: int = TRAINING_TEXTS) -> Machine:
    """Fit the machine on the texts of ``docs`` that ``labels`` (``doc_id, label``: 1 is good, 0 bad) marks.

    About ``sample`` texts of each label are used, chosen by a hash, or all if there are
    fewer; other labels are left out.  Without texts of both labels there is nothing to
    tell apart: then every score is 1, 0 or, if there are none at all, 0.5.
    """
    labels = labels.where("label IN (0, 1)").select("doc_id", F.col("label").cast("double").alias("_label"))
    sizes = {r[0]: r[1] for r in labels.groupBy("_label").agg(F.count("*")).collect()}
    if len(sizes) < 2:
        return Machine({0.0: -500.0, 1.0: 500.0}.get(next(iter(sizes), None), 0.0), np.zeros(FEATURES), np.zeros((FEATURES, 1)))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = labels.where(draw < F.when(F.col("_label") == 1, sample / sizes[1.0]).otherwise(sample / sizes[0.0]))
    texts = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "_label", "text", *metadata)  # bounded by the sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _BATCH) for i in range(0, batch.num_rows, _BATCH)):
                packed = [row.tobytes() for row in features(part, metadata).astype(np.float32)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["_label"], pa.array(packed, pa.binary())], names=["doc_id", "label", "features"])

    rows = texts.mapInArrow(run, "doc_id long, label double, features binary").toArrow().sort_by("doc_id")
    given = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return fit(given, rows["label"].to_numpy())


def rate(docs: DataFrame, machine: Machine, metadata: Sequence[str] = ()) -> DataFrame:
    """Add ``score``, how likely the text is a good one, and ``predicted``, 1 from a score of 0.5, to ``docs``.

    Only ``text`` and the columns of ``metadata``, which must be those of the training,
    count.  Other columns and repeated rows stay; columns named like the new ones are replaced.
    """
    rows = docs.select(*[f"`{c}`" for c in docs.columns if c not in ("score", "predicted")])
    schema = StructType([*rows.schema, StructField("score", DoubleType()), StructField("predicted", IntegerType())])
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _BATCH) for i in range(0, batch.num_rows, _BATCH)):
                score = shared.value.scores(features(part, metadata))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=[*part.schema.names, "score", "predicted"])

    return rows.mapInArrow(run, schema)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document, by a model that never saw the labels of held-out ones."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    labels = table(spark, base, "labels").select("doc_id", F.col("quality").alias("label"))
    kept_apart = held_out("doc_id", folds=3, fold=1)
    rated = rate(docs, train(docs, labels.where(~kept_apart)))
    return rated.select("doc_id", kept_apart.alias("held_out"), "score", "predicted")
