"""Removing passages that repeat earlier ones, by winnowing.

A window is a run of a fixed number of words, wherever it begins in a line.  Its few words
in a row with the smallest hash are its mark, so two equal windows always have the same
one, and neighbouring windows mostly share theirs: those make a stretch.  Only stretches
whose mark is found in several places go on.  A stretch that equals an earlier one as a
whole is a repeat; among the others, which lie at the ends of repeats, the windows are
compared one by one.  Together they reach both ways, word by word, to the ends of every
repeated passage that is long enough.  The first copy stays and later ones go.

Hashes are compared range by range.  What a task's documents repeat among themselves is
settled before they are sent, so a range gets a common passage once from each batch of
documents, however many have it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.storage import settle, table
from smogflow.llm.words import word_hashes

LEAST_WORDS = 50  # shorter repeats, such as headings and licence lines, stay
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_DOCS_PER_RANGE = 4096  # sets the number of ranges, so that a task's share stays the same at every size
_HELD = 500_000  # stretches or windows that a task compares before it sends them
_WORD = re.compile(rb"\S+\s*")
_KINDS = {"docs": "<i8", "first": "<u4", "last": "<u4", "contents": "<u8", "marks": "<u8", "shared": "<u8"}
_PACKED = pa.schema([("part", pa.int32())] + [(name, pa.binary()) for name in _KINDS])
_PACKED_SQL = "part int, " + ", ".join(f"{name} binary" for name in _KINDS)
_FOUND = pa.schema([("doc_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("repeats", pa.bool_())])
_FOUND_SQL = "doc_id long, first int, last int, repeats boolean"


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class Passages:
    """Hashes of any run of words of a text; equal runs have equal hashes."""

    def __init__(self) -> None:
        self.up, self.down = _powers(_BASE, 1024), _powers(_INVERSE, 1024)

    def read(self, text: str | None) -> int:
        """Take up a text and return its number of words, which end at ASCII white space."""
        words = word_hashes((text or "").encode(), fold=False)
        if len(words) > len(self.up):
            self.up, self.down = _powers(_BASE, 2 * len(words)), _powers(_INVERSE, 2 * len(words))
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.up[: len(words)], out=self.sums[1:])
        return len(words)

    def hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from each ``first`` up to before ``end``."""
        mixed = (self.sums[end] - self.sums[first]) * self.down[first] + (end - first).astype(np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


class Stretches(NamedTuple):
    """Windows in a row: their document, the first words of the first and last one, and hashes of all words and of the mark.

    Mark 0 stands for one that is known to be in several places.
    """

    docs: np.ndarray
    first: np.ndarray
    last: np.ndarray
    contents: np.ndarray
    marks: np.ndarray

    def at(self, chosen: np.ndarray) -> Stretches:
        return Stretches(*(x[chosen] for x in self))

    def originals(self) -> tuple[Stretches, Stretches]:
        """The first stretch of each content, and the later ones."""
        own = self.at(np.lexsort((self.first, self.docs, self.contents)))
        new = np.append(True, own.contents[1:] != own.contents[:-1])[: len(own.docs)]
        source = np.flatnonzero(new)[np.cumsum(new) - 1]
        # A document that comes twice is no repeat of itself.
        later = (own.docs != own.docs[source]) | (own.first != own.first[source])
        return own.at(new), own.at(later)


def stretches(passages: Passages, words: int, least: int) -> tuple[np.ndarray, ...]:
    """``first, last, content, mark`` of each stretch of a text."""
    size = max(1, least // 6)
    at = np.arange(words - size + 1)
    marks = passages.hashes(at, at + size)
    # The smallest hash of each window, with its place in the lower half.
    lowest, reach, width = (marks & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), 1, least - size + 1
    while reach < width:
        step = min(reach, width - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    place = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))
    last = np.concatenate((first[1:] - 1, [len(place) - 1]))
    return first, last, passages.hashes(first, last + least), marks[place[first]]


def _several(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    _, at, times = np.unique(values, return_inverse=True, return_counts=True)
    return times[at] > 1


def _packed(own: Stretches, parts: np.ndarray, shared: np.ndarray, shared_parts: np.ndarray) -> pa.Table:
    """A row for each part, with its stretches and its marks that are known to be shared."""
    order, shared_order = np.argsort(parts, kind="stable"), np.argsort(shared_parts, kind="stable")
    own, parts, shared, shared_parts = own.at(order), parts[order], shared[shared_order], shared_parts[shared_order]
    names = np.union1d(parts, shared_parts)
    edges = [np.searchsorted(x, names, side) for x in (parts, shared_parts) for side in ("left", "right")]
    columns = [names.astype(np.int32)] + [
        [x[a:b].astype(kind).tobytes() for a, b in zip(*edges[:2])] for x, kind in zip(own, _KINDS.values())
    ] + [[shared[a:b].tobytes() for a, b in zip(*edges[2:])]]
    return pa.table([pa.array(x, f.type) for x, f in zip(columns, _PACKED)], schema=_PACKED)


def _dealt(found: Iterator[tuple[int, tuple[np.ndarray, ...]]], ranges: int) -> Iterator[pa.RecordBatch]:
    """Stretches of a task's documents, dealt to the range of their mark.

    Those whose mark several others of the batch have need no further count and are dealt
    by content, so that a common mark doesn't fill its range; the range is told of it.
    Parts below 0 hold what is known to be a repeat.
    """
    shift = np.uint64(65 - ranges.bit_length())

    def sent(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        own, later = Stretches(*map(np.concatenate, zip(*held))).originals()
        known = _several(own.marks)
        shared = np.unique(own.marks[known])
        parts = (np.where(known, own.contents, own.marks) >> shift).astype(np.int64)
        own.marks[known] = 0
        yield from _packed(own, parts, shared, (shared >> shift).astype(np.int64)).to_batches()
        if len(later.docs):
            bare = later._replace(contents=later.contents[:0], marks=later.marks[:0])
            columns = [[-1 - int(later.docs[0]) % (1 << 30)], *([x.astype(kind).tobytes()] for x, kind in zip(bare, _KINDS.values())), [b""]]
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, _PACKED)], schema=_PACKED)

    held, rows = [], 0
    for doc_id, columns in found:
        held.append((np.full(len(columns[0]), doc_id, np.int64), *columns))
        rows += len(columns[0])
        if rows > _HELD:
            yield from sent(held)
            held, rows = [], 0
    if held:
        yield from sent(held)


def _compared(rows: pa.Table) -> pa.Table:
    """The repeats among the stretches of a part, and originals whose mark others have."""
    columns = [np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in _KINDS.items()]
    own, shared = Stretches(*columns[:-1]), columns[-1]
    if rows["part"][0].as_py() >= 0:
        own, later = own.originals()
        own = own.at((own.marks == 0) | _several(own.marks) | np.isin(own.marks, shared))
    else:
        own, later = own._replace(docs=own.docs[:0], first=own.first[:0], last=own.last[:0]), own
    both = [np.concatenate(x) for x in zip(later[:3], own[:3])]
    both.append(np.arange(len(both[0])) < len(later.docs))
    return pa.table([pa.array(x.astype(f.type.to_pandas_dtype())) for x, f in zip(both, _FOUND)], schema=_FOUND)


def _compare(texts: DataFrame, found: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], ranges: int) -> DataFrame:
    dealt = texts.mapInArrow(lambda batches: _dealt(found(batches), ranges), _PACKED_SQL)
    return dealt.groupBy("part").applyInArrow(_compared, _FOUND_SQL)


def repeated_passages(docs: DataFrame, by_document: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, runs`` for documents with repeats: an array of the first and last word of each.

    ``by_document`` has the rows of ``docs``, partitioned by doc_id.
    """

    def all_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        passages = Passages()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = passages.read(text.as_py())
                if words >= least:
                    yield doc_id, stretches(passages, words, least)

    def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        passages = Passages()
        for batch in batches:
            for doc_id, text, places in zip(batch["doc_id"].to_pylist(), batch["text"], batch["_places"].to_pylist()):
                if places:
                    passages.read(text.as_py())
                    first = np.concatenate([np.arange(p["first"], p["last"] + 1) for p in places])
                    content = passages.hashes(first, first + least)
                    yield doc_id, (first, first, content, content.copy())

    ranges = 1 << max(2, (docs.count() // _DOCS_PER_RANGE).bit_length())
    found = settle(_compare(docs.select("doc_id", "text"), all_stretches, ranges), "passage-stretches")
    # The earliest copy of any window lies in a stretch without an earlier equal.
    places = found.where("NOT repeats").groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("first", "last")).alias("_places"))
    # All columns are kept and no row is filtered, so that Spark deals the texts once for this join and the caller's.
    text = F.when(F.col("_places").isNotNull(), F.col("text")).alias("text")
    columns = [text if c == "text" else F.col(f"`{c}`") for c in by_document.columns]
    single = by_document.join(places.hint("merge"), F.col("doc_id") == F.col("_id"), "left").select(*columns, "_places")
    repeats = found.where("repeats").union(_compare(single, single_windows, ranges).where("repeats"))
    return repeats.groupBy("doc_id").agg(F.collect_list(F.struct("first", (F.col("last") + least - 1).alias("last"))).alias("runs"))


def without_words(text: str, runs: list[dict[str, int]]) -> tuple[str, int]:
    """``text`` without the words of ``runs``, and how many lines went as a whole.

    Blank lines between removed words go too.
    """
    lines = text.encode().split(b"\n")
    sizes = [len(line.split()) for line in lines]
    gone = np.zeros(sum(sizes) + 2, bool)  # with a word that stays at either end
    for run in runs:
        gone[run["first"] + 1 : run["last"] + 2] = True
    kept, at = [], 1
    for line, size in zip(lines, sizes):
        own = gone[at : at + size] if size else gone[at - 1 : at + 1]
        at += size
        if own.all():
            continue
        if size and own.any():
            indent = line[: len(line) - len(line.lstrip())]
            line = indent + b"".join(word for word, out in zip(_WORD.findall(line), own) if not out)
            line = line.rstrip() if own[-1] else line
        kept.append(line)
    return b"\n".join(kept).decode(), len(lines) - len(kept)


def drop_repeated_lines(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without words that lie in a repeated passage of at least ``least`` words.

    A passage may begin and end within a line.  Documents count in order of doc_id, so the
    copy in the smallest one stays; repeats within a document go too.  Adds
    ``lines_removed``, the lines that went as a whole; all other columns stay as they are.
    A null text stays null, and a document that only repeats others ends up empty.
    """
    names = [c for c in docs.columns if c != "lines_removed"]
    by_document = docs.select(*[f"`{c}`" for c in names]).repartition("doc_id")
    runs = repeated_passages(docs, by_document, least).withColumnRenamed("runs", "_runs")
    rows = by_document.join(runs, "doc_id", "left")
    schema = docs.select(*[f"`{c}`" for c in names]).schema.add("lines_removed", "integer")
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch["text"].to_pylist(), [0] * batch.num_rows
            for i, runs in enumerate(batch["_runs"].to_pylist()):
                if runs:
                    texts[i], removed[i] = without_words(texts[i], runs)
            columns = [batch[c] for c in names]
            columns[at] = pa.array(texts, batch["text"].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int32())], names=[*names, "lines_removed"])

    return rows.select(*[f"`{c}`" for c in names], "_runs").mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """The corpus without repeated passages."""
    return drop_repeated_lines(table(spark, base, "documents").select("doc_id", "text"))
