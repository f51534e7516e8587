"""Exact top-k search by inner product, term at a time.

Queries and rows meet block by block.  In a task, the vectors' components are terms:
each term's postings, the rows that have it with their weights, are scattered into a
dense array of scores for the queries that have it too.  Each query then keeps its best
rows of the block, and the blocks' winners are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogflow.llm.storage import table

TOP = 5
QUERY_BLOCK, ROW_BLOCK = 1024, 4096
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def usable(vector: str) -> Column:
    """Whether a vector is there and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones end in zeros."""
    column = column.combine_chunks()
    sizes, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner product of each query with each row, all of whole numbers."""
    terms = min(queries.shape[1], rows.shape[1])
    exact = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * terms < 2**53
    if not exact:  # beyond what doubles hold: Python's integers
        queries, rows = (np.vectorize(int, otypes=[object])(x) for x in (queries, rows))
    total = np.zeros((len(queries), len(rows)), queries.dtype)
    for term in range(terms):
        having, posting = np.flatnonzero(queries[:, term]), np.flatnonzero(rows[:, term])
        if len(having) == len(queries) and len(posting) == len(rows):
            total += np.outer(queries[:, term], rows[:, term])
        elif len(having) and len(posting):
            total[np.ix_(having, posting)] += np.outer(queries[having, term], rows[posting, term])
    return total


def search(queries: DataFrame, rows: DataFrame, top: int = TOP, scale: int = 256) -> DataFrame:
    """The ``top`` rows with the highest inner product for each query.

    Both sides have ``vec_id, embedding``; each component x counts as floor(scale * x).
    A query never finds its own vec_id.  Ties go to the smaller vec_id.  Vectors that are
    null or hold a null or non-finite component take no part, and a query without other
    rows has no result.  Returns ``query_id, rank, vec_id, score``.
    """
    queries, rows = (x.where(usable("embedding")).select("vec_id", "embedding") for x in (queries, rows))
    query_blocks, row_blocks = -(-queries.count() // QUERY_BLOCK) or 1, -(-rows.count() // ROW_BLOCK) or 1

    def block(own: str, blocks: int, other: str, others: int) -> list[Column]:
        return [F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other)]

    left = queries.select("*", *block("query_block", query_blocks, "row_block", row_blocks))
    right = rows.select("*", *block("row_block", row_blocks, "query_block", query_blocks))

    def run(asked: pa.Table, stored: pa.Table) -> pa.Table:
        if not len(asked) or not len(stored):
            return _FOUND.empty_table()
        ids = stored["vec_id"].to_numpy()
        total = scores(*(np.floor(scale * matrix(x["embedding"])) for x in (asked, stored)))
        found = []
        for query, row in zip(asked["vec_id"].to_pylist(), total):
            others = np.flatnonzero(ids != query)
            own, names = row[others], ids[others]
            if len(own) > top:
                best = np.flatnonzero(own >= np.partition(own, -top)[-top])
                own, names = own[best], names[best]
            for i in np.lexsort((names, -own))[:top]:
                found.append((query, names[i], max(-(2**63), min(2**63 - 1, int(own[i])))))
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(x, pa.int64()) for x in columns], schema=_FOUND)

    pairs = left.groupBy("query_block", "row_block").cogroup(right.groupBy("query_block", "row_block"))
    found = pairs.applyInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = table(spark, base, "embeddings")
    return search(vectors.where(F.col("vec_id") % 50 == 0), vectors)
