"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by its nearest reference points, the pivots.  Vectors close to
each other have nearly the same ones.  Each pivot of each label has an inverted list of
the vectors near it; two vectors that meet in a list and share enough pivots are
compared exactly.  Pivots are ordered from rare to common, and a vector is left out of
the lists of its last few: whoever shares enough pivots with it also shares an earlier
one.  So no link below the limit is ever reported, and only pairs whose
pivots differ almost wholly can be missed.

Equal vectors are one entry with a count.  A list yields link counts and the links that
span its parts, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.graph import compare_in_blocks, components, spanning_edges
from smogflow.llm.storage import lookup, settle, table
from smogflow.llm.top_k import matrix, usable

LEAST_COSINE = 0.98
PIVOTS = 128  # reference points: a fixed number of rows, chosen by a hash
PIVOT_COSINE = 0.9  # no two pivots are closer, or near copies would pick among pivots of their own kind by chance
NEAREST = 8
LEAST_SHARED = 3
_BLOCK = 2048
_DRAWN = 4096


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small components stay finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _padded(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))[:, :width]


def choose_pivots(entries: DataFrame) -> np.ndarray:
    """Up to ``PIVOTS`` unit vectors of ``content, embedding``, none within ``PIVOT_COSINE`` of another.

    Rows are drawn by a hash, and again from those far from all pivots so far, until there
    are enough pivots or every row is close to one.  Those near few of the rows drawn first
    come first; this order decides how long the lists are, not what is found.
    """
    points, left, sample = np.zeros((0, 0)), entries.select("content", "embedding"), None
    while len(points) < PIVOTS and (rows := left.count()):
        share = F.pmod(F.xxhash64("content"), F.lit(2**32)) < int(2**32 * min(1.0, _DRAWN / rows))
        drawn = _unit(matrix(left.where(share).toArrow().sort_by("content")["embedding"]))
        width = max(points.shape[1], drawn.shape[1])
        points, drawn = _padded(points, width), _padded(drawn, width)
        sample = drawn if sample is None else sample
        while len(drawn) and len(points) < PIVOTS:
            points = np.vstack((points, drawn[:1]))
            drawn = drawn[drawn @ points[-1] <= PIVOT_COSINE]

        def far(batches, points=points):
            for batch in batches:
                if batch.num_rows:
                    own = _padded(_unit(matrix(pa.chunked_array([batch["embedding"]]))), points.shape[1])
                    yield batch.filter(pa.array((own @ points.T).max(axis=1) <= PIVOT_COSINE))

        left = entries.select("content", "embedding").mapInArrow(far, left.schema)
    if sample is None:
        return points
    uses = np.bincount(_nearest(_padded(sample, points.shape[1]), points).ravel(), minlength=len(points))
    return points[np.argsort(uses, kind="stable")]


def _nearest(unit: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Numbers of the pivots nearest to each unit vector, in ascending order."""
    return np.sort(np.argsort(-unit @ points.T, axis=1, kind="stable")[:, :NEAREST].astype(np.int32), axis=1)


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links between the rows of ``vec_id, embedding, label`` with equal labels and a cosine of ``least`` or more.

    Returns each row's ``vec_id, n_links, component_id, kept``; the smallest vec_id of a
    component is kept.  Rows whose label or vector is null, or whose vector is zero or
    holds a null or non-finite component, link with nothing.
    """
    linkable = F.col("label").isNotNull() & usable("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(linkable, F.lit(False)).alias("linkable"))
    named = rows.withColumn("content", F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    entries = named.where("linkable").groupBy("content").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    entries = settle(entries, "vector-entries")
    points = choose_pivots(entries)
    near = min(NEAREST, len(points))
    enough = min(LEAST_SHARED, near)

    def describe(batches):
        for batch in batches:
            own = _unit(matrix(pa.chunked_array([batch["embedding"]]))) if batch.num_rows else np.zeros((0, points.shape[1]))
            order = _nearest(_padded(own, points.shape[1]), points)
            lists = pa.ListArray.from_arrays(np.arange(0, order.size + 1, near or 1, dtype=np.int32), order.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "pivots"])

    described = entries.select("id", "copies", "label", "embedding").mapInArrow(
        describe, "id long, copies long, label " + dict(entries.dtypes)["label"] + ", embedding " + dict(entries.dtypes)["embedding"] + ", pivots array<int>")
    # The first pivot that two vectors share has the other shared ones behind it in both.
    listed = described.withColumn("pivot", F.explode(F.slice("pivots", 1, max(1, near - enough + 1))))

    def compare(part: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
        ids, copies, pivot = part["id"].to_numpy(), part["copies"].to_numpy(), part["pivot"][0].as_py()
        unit, has = _unit(matrix(part["embedding"])), np.zeros((len(part), len(points)), np.float32)
        np.put_along_axis(has, np.array(part["pivots"].to_pylist()), 1, axis=1)
        shared = has[left] @ has[right].T
        earlier = has[left, :pivot] @ has[right, :pivot].T  # a pair counts in the first list it shares
        links = (shared >= enough) & (earlier == 0) & (unit[left] @ unit[right].T >= least) & (ids[left][:, None] != ids[right])
        counts = np.zeros(len(part), np.int64)
        counts[left] += links @ copies[right]
        if not np.array_equal(left, right):
            counts[right] += links.T @ copies[left]
        a, b = (ids[side[at]] for side, at in zip((left, right), np.nonzero(links)))
        kept, some = spanning_edges(a, b), np.flatnonzero(counts)
        return pa.table({
            "a": np.concatenate((ids[some], a[kept])), "b": np.concatenate((ids[some], b[kept])),
            "links": np.concatenate((counts[some], np.zeros(len(kept), np.int64)))})

    found = settle(compare_in_blocks(listed, ["label", "pivot"], "id", _BLOCK, compare, "a long, b long, links long"), "vector-links")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    parts = components(found.where("a <> b").select("a", "b")).withColumnRenamed("node", "id")
    classes = entries.select("content", "id", "copies").join(links, "id", "left").join(parts, "id", "left").select(
        "content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = lookup(named.where("linkable").select("vec_id", "content"), classes, ["content"], F.col("vec_id")).drop("content")
    alone = rows.where("NOT linkable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate links, groups and kept rows of the embedding table."""
    return link_vectors(table(spark, base, "embeddings"))
