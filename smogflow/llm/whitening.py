"""Whitening of embeddings with distributed block matrices.

Vectors are put on a grid of whole numbers, so that their count and sums are exact at any
size.  The centred rows become a block matrix, whose transpose times itself gives the
scatter of the dimensions.  Only that small square matrix reaches the driver, where it is
split into principal components.  The rows times the scaled components are the result:
uncorrelated, each component with variance 1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.storage import settle, table
from smogflow.llm.top_k import usable

COMPONENTS = 32
SCALE, OFFSET = 64, 1_000_000  # a component c counts as floor(SCALE * c) + OFFSET
_BLOCK_ROWS = 8192
_BLOCKS_A_TASK = 4
_ROW_BITS = 33


class Whitened(NamedTuple):
    """Whitened rows, ``vec_id, deviation, whitened``, and what holds for all of them."""

    rows: DataFrame
    n: int
    explained: list[float]  # each component's share of the variance
    identity_error: float  # largest difference between the rows' covariance and the identity


def _blocks(rows: DataFrame, column: str, n: int, width: int) -> BlockMatrix:
    """``index`` and an array column as a matrix of ``n`` rows in blocks."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(column).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(_BLOCK_ROWS, width)


def _covariance(matrix: BlockMatrix, n: int) -> np.ndarray:
    """Covariance of the columns of a centred matrix of ``n`` rows; its blocks are multiplied in many tasks."""
    splits = -(-n // (_BLOCK_ROWS * _BLOCKS_A_TASK))
    model = matrix._java_matrix_wrapper._java_model
    return BlockMatrix(model.transpose().multiply(model, splits), matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray() / n


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``index``, counting from 0 without gaps, to a stored table with ``_place`` from ``monotonically_increasing_id``."""
    task = F.shiftright("_place", _ROW_BITS)
    sizes = sorted(rows.groupBy(task.alias("task")).agg(F.count("*")).collect())  # a row for each task that wrote rows
    starts = np.cumsum([0] + [size for _, size in sizes]).tolist()
    first = rows.sparkSession.createDataFrame([(t, start) for (t, _), start in zip(sizes, starts)], "_task long, _first long")
    index = F.col("_first") + F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return rows.join(first, task == F.col("_task")).withColumn("index", index).drop("_task", "_first", "_place")


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, offset: int = OFFSET) -> Whitened | None:
    """Project ``vec_id, embedding`` on up to ``components`` principal components, each scaled to variance 1.

    Rows whose vector is null or holds a null or non-finite component are dropped; shorter
    vectors end in zeros.  Repeated rows count and come back as often as they are there,
    and further columns are ignored.  ``deviation`` is the exact sum over the dimensions of
    (n*x - sum)^2, for n rows and whole numbers x; a value beyond a long stops the job.
    Components without variance don't exist, so equal vectors have none.  Without any
    usable row the result is None.
    """
    grid = F.transform("embedding", lambda c: F.floor(scale * c.cast("double")) + F.lit(offset).cast("long"))
    kept = vectors.where(usable("embedding")).select("vec_id", grid.alias("x"), F.monotonically_increasing_id().alias("_place"))
    kept = settle(kept, "vector-grid")
    n, width = kept.agg(F.count("*"), F.max(F.size("x"))).first()
    if not width:
        return None
    padded = F.concat("x", F.array_repeat(F.lit(offset).cast("long"), F.lit(width) - F.size("x")))
    rows = _numbered(kept).withColumn("x", padded)
    sums = [r[1] for r in sorted(rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect())]
    far = F.zip_with("x", F.array(*(F.lit(s).cast("long") for s in sums)), lambda x, total: x * F.lit(n) - total)
    rows = rows.select("vec_id", "index", far.alias("far"))

    centred = _blocks(rows.withColumn("centred", F.transform("far", lambda x: x / F.lit(float(n)))), "centred", n, width)
    variance, directions = np.linalg.eigh(_covariance(centred, n))
    order = np.argsort(-variance)[:components]
    order = order[variance[order] > variance.max() * width * np.finfo(float).eps]
    scaled = directions[:, order] / np.sqrt(variance[order])
    k = len(order)
    deviation = F.aggregate("far", F.lit(0).cast("long"), lambda total, x: total + x * x).alias("deviation")
    if not k:
        return Whitened(rows.select("vec_id", deviation, F.array().cast("array<double>").alias("whitened")), n, [], 0.0)

    sc = vectors.sparkSession.sparkContext
    weights = BlockMatrix(sc.parallelize([((0, 0), Matrices.dense(width, k, scaled.ravel(order="F")))], 1), width, k)
    projected = callMLlibFunc("getIndexedRows", centred.multiply(weights).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    projected = settle(projected.select("index", vector_to_array("vector").alias("whitened")), "whitened-rows")
    error = np.abs(_covariance(_blocks(projected, "whitened", n, k), n) - np.eye(k)).max()
    whitened = rows.select("vec_id", "index", deviation).join(projected, "index").drop("index")
    return Whitened(whitened, n, (variance[order] / variance.sum()).tolist(), float(error))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every component of every whitened embedding, with the figures by which the whitening is judged."""
    found = whiten(table(spark, base, "embeddings"))
    if found is None:
        found = Whitened(spark.createDataFrame([], "vec_id long, deviation long, whitened array<double>"), 0, [], 0.0)
    shares = F.array(*map(F.lit, found.explained)).cast("array<double>")
    rows = found.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened"))
    return rows.select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("_at")).alias("explained"), F.lit(found.identity_error).alias("identity_error"))
