"""Links between rows: block-wise comparison of groups, and connected components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogflow.llm.storage import lookup, settle


def compare_in_blocks(
    rows: DataFrame, group: list[str], key: str, block_rows: int,
    compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table], schema: str,
) -> DataFrame:
    """Call ``compare`` for every two rows of a group, with at most about two blocks of rows in a task.

    A group larger than ``block_rows`` is dealt into blocks by ``key``, and each pair of
    blocks is a task of its own.  ``compare(rows, left, right)`` gets the positions of the
    rows on either side; for a block with itself both are the same.
    """
    blocks = rows.groupBy(*group).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("_blocks"))
    dealt = lookup(rows, blocks, group, F.col(key))
    dealt = dealt.withColumn("_own", F.pmod(F.xxhash64(key, F.lit("block")), "_blocks").cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    dealt = dealt.withColumn("_low", F.least("_own", "_other")).withColumn("_high", F.greatest("_own", "_other"))

    def run(part: pa.Table) -> pa.Table:
        own, low, high = (part[c].to_numpy() for c in ("_own", "_low", "_high"))
        return compare(part, np.flatnonzero(own == low), np.flatnonzero(own == high))

    return dealt.drop("_blocks", "_other").groupBy(*group, "_low", "_high").applyInArrow(run, schema)


def spanning_edges(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Positions of the links that join parts not yet joined by earlier ones."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for i, (a, b) in enumerate(zip(left.tolist(), right.tolist())):
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
            kept.append(i)
    return kept


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    Alternating stars: each round hangs the larger neighbours of a node, then the smaller
    ones, on its smallest neighbour, until every part is a star.  The rounds grow with
    the logarithm of the longest path.  Nodes without links are not listed.
    """
    def smallest(links: DataFrame, many: int) -> DataFrame:
        """Each link with the smallest neighbour of ``a``; nodes with ``many`` links or more don't go through a shuffle."""
        least = links.groupBy("a").agg(F.min("b").alias("_b"), F.count("*").alias("_n")).select("a", F.least("a", "_b").alias("least"), "_n")
        hubs = F.broadcast(least.where(F.col("_n") >= many).drop("_n"))
        others = links.join(hubs, "a", "left_anti").join(least.where(F.col("_n") < many).drop("_n"), "a")
        return links.join(hubs, "a").unionByName(others)

    links, before = settle(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before, many = state, 1 + state[0] // 100  # so few nodes, 200 at most, have so many of the links
        both = links.union(links.select("b", "a"))
        large = smallest(both, many).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = smallest(settle(large.distinct(), "large-stars"), many)
        ends = F.explode(F.array("a", "b")).alias("a")
        links = settle(small.select(ends, F.col("least").alias("b")).where("a <> b").distinct(), "links")
