"""Exact near-duplicate join on word shingles, partitioned by shingle.

The order of all shingle hashes is cut into ranges, and every task counts one range: which
shingles of which documents occur elsewhere.  Only a document of whose shingles at least
the limit's share occurs elsewhere can have a link, so the others are done.

Of the rest, each document's rarest shared shingles, as many as a partner must have one
of, gather documents that may be linked into groups.  Within a group the order is cut
into fragments again: a pair's overlap is counted in each fragment and summed.  A group
yields the links that span its parts, never all pairs, and equal sets are one entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.graph import compare_in_blocks, components, spanning_edges
from smogflow.llm.storage import lookup, settle, table
from smogflow.llm.words import shingles, utf8

LEAST_PERCENT = 80
WORDS = 5
COMMON_SHARE = 0.01  # shingles of so many documents skip the counting: they occur elsewhere for certain
_DOCS_PER_RANGE = 4096  # sets the number of ranges, so that a task's share stays the same at every size
_BATCH = 2000
_BLOCK = 1024
_FRAGMENT = 4096
_COMMON = 255  # rarity of common shingles
_COLUMNS = ("docs", "sizes", "counts", "low", "high", "rarity")
_PACKED = pa.schema([("part", pa.int32())] + [(name, pa.binary()) for name in _COLUMNS])
_PACKED_SQL = "part int, " + ", ".join(f"{name} binary" for name in _COLUMNS)
_SETS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("content", pa.string()), ("codes", pa.binary())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


class Entries(NamedTuple):
    """Shingles of documents: equal-length columns of document, its set size, 48-bit code and rarity (0 is rarest)."""

    docs: np.ndarray
    sizes: np.ndarray
    codes: np.ndarray
    rarity: np.ndarray

    def at(self, chosen: np.ndarray) -> Entries:
        return Entries(*(x[chosen] for x in self))

    def packed(self, parts: np.ndarray) -> list[tuple]:
        """A row of a few bytes an entry for each part, with its documents in order."""
        order = np.lexsort((self.docs, parts))
        own, parts, rows = self.at(order), parts[order], []
        for start, end in zip(*_runs(parts)):
            docs = own.docs[start:end]
            first, ends = _runs(docs)
            rows.append((
                int(parts[start]), docs[first].astype("<i8").tobytes(), own.sizes[start:end][first].astype("<u4").tobytes(), (ends - first).astype("<u4").tobytes(),
                own.codes[start:end].astype("<u4").tobytes(), (own.codes[start:end] >> np.uint64(32)).astype("<u2").tobytes(), own.rarity[start:end].astype("u1").tobytes()))
        return rows

    @staticmethod
    def unpacked(rows: pa.Table) -> Entries:
        docs, sizes, counts, low, high, rarity = (
            np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in zip(_COLUMNS, ("<i8", "<u4", "<u4", "<u4", "<u2", "u1")))
        return Entries(np.repeat(docs, counts), np.repeat(sizes, counts), low | high.astype(np.uint64) << np.uint64(32), rarity)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins and ends."""
    edges = np.flatnonzero(values[1:] != values[:-1]) + 1
    ends = np.append(edges, len(values)) if len(values) else edges
    return np.append(0, edges)[: len(ends)], ends


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(x, f.type) for x, f in zip(list(zip(*rows)) or [[] for _ in schema], schema)], schema=schema)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, their set sizes, and their 48-bit shingle codes one after the other."""
    for batch in batches:
        for part in (batch.slice(i, _BATCH) for i in range(0, batch.num_rows, _BATCH)):
            sets = [shingles(text, words) for text in utf8(part["text"])]
            yield part["doc_id"].to_numpy(), np.fromiter(map(len, sets), np.int64, len(sets)), np.concatenate(sets) >> np.uint64(16)


def shingle_counts(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, n`` for each document, and a row ``code, n`` for each shingle common in a batch of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sizes, codes in _sets(batches, words):
            codes, found = np.unique(codes, return_counts=True)
            often = found >= max(2, COMMON_SHARE * len(ids))
            yield pa.RecordBatch.from_arrays([
                pa.array([*ids.tolist(), *[None] * int(often.sum())], pa.int64()), pa.array([*[None] * len(ids), *codes[often].tolist()], pa.int64()),
                pa.array(np.concatenate((sizes, found[often])))], names=["doc_id", "code", "n"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, code long, n long")


def shared_shingles(docs: DataFrame, common: np.ndarray, ranges: int, words: int = WORDS) -> DataFrame:
    """The shingles of each document that others have too, packed, with ``part`` a hash of the document.

    ``common`` lists codes that many documents have, in order; ``ranges`` is a power of 2.
    """
    shift = np.uint64(49 - ranges.bit_length())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sizes, codes in _sets(batches, words):
            entries = Entries(np.repeat(ids, sizes), np.repeat(sizes, sizes), codes, np.full(len(codes), _COMMON, np.uint8))
            known = np.isin(codes, common)
            rows = entries.at(~known).packed((codes[~known] >> shift).astype(np.int64))
            # Common ones need no counting: a part of this batch alone, below 0, hands them on.
            rows += entries.at(known).packed(np.full(known.sum(), -1 - int(ids[0]) % (1 << 30)) if len(ids) else known[:0])
            yield from _rows(rows, _PACKED).to_batches()

    def count(rows: pa.Table) -> pa.Table:
        entries = Entries.unpacked(rows)
        if rows["part"][0].as_py() >= 0:
            order = np.argsort(entries.codes)
            starts, ends = _runs(entries.codes[order])
            times = np.repeat(ends - starts, ends - starts)
            shared = times > 1
            entries = entries.at(order[shared])._replace(rarity=np.log2(times[shared]).astype(np.uint8))
        spread = entries.docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
        return _rows(entries.packed(spread.astype(np.int64) % ranges), _PACKED)

    dealt = docs.select("doc_id", "text").mapInArrow(deal, _PACKED_SQL)
    return dealt.groupBy("part").applyInArrow(count, _PACKED_SQL)


def linkable_sets(shared: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """Documents that share enough shingles for a link: ``doc_id, n, content, codes``.

    ``codes`` are the shared ones, rarest first.  ``content`` is equal for equal sets.
    """
    def choose(rows: pa.Table) -> pa.Table:
        entries, out = Entries.unpacked(rows), []
        entries = entries.at(np.lexsort((entries.codes, entries.rarity, entries.docs)))
        for start, end in zip(*_runs(entries.docs)):
            doc_id, n = int(entries.docs[start]), int(entries.sizes[start])
            if 100 * int(end - start) >= percent * n:
                codes = entries.codes[start:end].astype("<u8").tobytes()
                out.append((doc_id, n, hashlib.sha256(codes).hexdigest() if end - start == n else str(doc_id), codes))
        return _rows(out, _SETS)

    return shared.groupBy("part").applyInArrow(choose, "doc_id long, n long, content string, codes binary")


def _index_codes(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest codes of each set, of which a partner has one at least."""
    for batch in batches:
        ids, codes = [], []
        for doc_id, n, packed in zip(batch["doc_id"].to_pylist(), batch["n"].to_pylist(), batch["codes"].to_pylist()):
            own = np.frombuffer(packed, "<i8")
            own = own[: len(own) + 1 - -(-percent * n // 100)]
            ids.append(np.full(len(own), doc_id))
            codes.append(own)
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(codes)), pa.array(np.concatenate(ids))], names=["code", "doc_id"])


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each left with each right set: counted in fragments of the code order, and summed."""
    sides = [(np.repeat(np.arange(len(x)), list(map(len, x))), np.concatenate(x)) for x in (left, right)]
    order = np.intersect1d(np.unique(sides[0][1]), np.unique(sides[1][1]), assume_unique=True)
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(order), _FRAGMENT):
        fragment, present = order[start : start + _FRAGMENT], []
        for (rows, codes), sets in zip(sides, (left, right)):
            at = np.minimum(np.searchsorted(fragment, codes), len(fragment) - 1)
            inside = fragment[at] == codes
            present.append(np.zeros((len(sets), len(fragment)), np.float32))
            present[-1][rows[inside], at[inside]] = 1
        total += present[0] @ present[1].T
    return total


def link_documents(docs: DataFrame, words: int = WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` of their union or more.

    ``docs`` has unique ``doc_id`` and ``text``.  Returns ``doc_id, n_shingles, component_id``
    for each, with the smallest doc_id that links lead to.  A text with fewer than ``words``
    words has its whole sequence as one shingle; a null text, or one without words, has none
    and links with nothing.  Further columns are ignored.
    """
    counts = settle(shingle_counts(docs, words), "shingle-counts")
    sizes = counts.where("doc_id IS NOT NULL").select("doc_id", F.col("n").alias("n_shingles"))
    size = sizes.count()
    ranges = 1 << max(2, (size // _DOCS_PER_RANGE).bit_length())
    # At most (mean set size / COMMON_SHARE) codes can be so common.
    often = counts.where("code IS NOT NULL").groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= max(2, COMMON_SHARE * size))
    common = np.sort(often.select("code").toArrow()["code"].to_numpy().astype(np.uint64))

    found = settle(linkable_sets(shared_shingles(docs, common, ranges, words), percent), "shingle-sets")
    sets = found.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("codes").alias("codes"))
    sets = settle(sets, "distinct-sets")

    index = sets.select("doc_id", "n", "codes").mapInArrow(lambda x: _index_codes(x, percent), "code long, doc_id long")
    index = settle(index, "shingle-index")
    first = index.groupBy("code").agg(F.min("doc_id").alias("b"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    maybe = lookup(index, first, ["code"], F.col("doc_id")).select(F.col("doc_id").alias("a"), "b")
    groups = components(maybe).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))

    def compare(rows: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
        ids, n = rows["doc_id"].to_numpy(), rows["n"].to_numpy()
        codes = [np.frombuffer(x, "<u8") for x in rows["codes"].to_pylist()]
        both = overlaps([codes[i] for i in left], [codes[i] for i in right]).astype(np.int64)
        linked = 100 * both >= percent * (n[left][:, None] + n[right] - both)
        a, b = (ids[side[at]] for side, at in zip((left, right), np.nonzero(linked)))
        kept = spanning_edges(a, b)
        return pa.table([pa.array(a[kept]), pa.array(b[kept])], schema=_LINKS)

    links = compare_in_blocks(sets.select("doc_id", "n", "codes").join(groups, "doc_id"), ["group"], "doc_id", _BLOCK, compare, "a long, b long")
    named = components(links).withColumnRenamed("node", "_id")
    classes = sets.select("content", F.col("doc_id").alias("_id")).join(named, "_id", "left").select("content", F.coalesce("component", "_id").alias("component_id"))
    linked = lookup(found.select("doc_id", "content"), classes, ["content"], F.col("doc_id")).select("doc_id", "component_id")
    return sizes.join(linked, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the corpus."""
    return link_documents(table(spark, base, "documents"))
