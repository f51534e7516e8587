"""Packing documents into fixed-length training sequences with almost no padding.

Each task packs the documents it reads.  Whole windows are cut from the front
of long documents; what is left of each document waits in a pool.  For every
further window, a subset-sum table over the pool's lengths, kept as the bits of
one integer, finds the lengths whose sum comes closest to the window, and
walking the table back gives how many pieces of each length to take (minimum
bin slack).  Only a gap that no set of whole pieces fills is closed by cutting a piece.

The end of a task's input fills no whole window.  It goes into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.storage import table
from smogflow.llm.words import encoder, utf8

CAPACITY = 4096
END_OF_DOCUMENT = 2
POOL = 1024  # pieces that wait before a window is closed
WIDTH = 4  # bytes of a token id
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_ARROW = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take for the largest sum up to ``capacity``.

    ``counts`` has the number of pieces of each length.  Bit ``s`` of ``sums``
    tells whether some choice among the lengths seen so far adds up to ``s``.
    """
    sums, within, steps = 1, (1 << capacity + 1) - 1, []
    for length in sorted((x for x in counts if x <= capacity), reverse=True):
        steps.append((length, sums))
        for _ in range(min(counts[length], capacity // length)):
            more = (sums | sums << length) & within
            if more == sums:
                break
            sums = more
        if sums >> capacity:
            break
    left, taken = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> left & 1:
            left -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


class _Packer:
    """Pieces of one task: ``(doc_id, start, doc_tokens, ids)`` by length, and the rows made from them."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.pieces = self.tokens = self.bytes = 0
        self.rows: list[tuple] = []

    def put(self, doc_id: int | None, start: int, doc_tokens: int, ids: bytes) -> None:
        if ids:
            self.pool[len(ids) // WIDTH].append((doc_id, start, doc_tokens, ids))
            self.pieces += 1
            self.tokens += len(ids) // WIDTH

    def take(self, length: int) -> tuple:
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        self.pieces -= 1
        self.tokens -= length
        return piece

    def add(self, doc_id: int | None, ids: bytes) -> None:
        size, window = len(ids) // WIDTH, self.capacity * WIDTH
        whole = len(ids) - len(ids) % window
        for at in range(0, whole, window):
            self.emit([(doc_id, at // WIDTH, size, ids[at : at + window])])
        self.put(doc_id, whole // WIDTH, size, ids[whole:])
        while self.pieces >= POOL and self.tokens >= self.capacity:
            self.fill(self.capacity)

    def fill(self, size: int) -> None:
        """Close one sequence of exactly ``size`` tokens; the pool holds at least as many."""
        taken = closest_fill({length: len(x) for length, x in self.pool.items()}, size)
        row = [self.take(length) for length, n in taken.items() for _ in range(n)]
        gap = size - sum(length * n for length, n in taken.items())
        if gap:  # every piece left is longer than the gap
            doc_id, start, doc_tokens, ids = self.take(min(self.pool))
            row.append((doc_id, start, doc_tokens, ids[: gap * WIDTH]))
            self.put(doc_id, start + gap, doc_tokens, ids[gap * WIDTH :])
        self.emit(row)

    def emit(self, row: list[tuple]) -> None:
        offset = 0
        for doc_id, start, doc_tokens, ids in row:
            length = len(ids) // WIDTH
            self.rows.append((doc_id, start, length, doc_tokens, self.sequence, offset, ids))
            offset += length
            self.bytes += len(ids)
        self.sequence += 1

    def finish(self) -> None:
        while self.tokens:
            self.fill(self.capacity if self.tokens >= self.capacity else 1 << self.tokens.bit_length() - 1)

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[] for _ in _ARROW]
        self.rows, self.bytes = [], 0
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, _ARROW)], schema=_ARROW)


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Pack ``doc_id, text`` into sequences; one row for each piece of a document.

    A document is its token ids followed by ``end_id``; a null or empty text is
    that id alone.  ``start`` counts the document's ids before the piece,
    ``offset`` the sequence's.  Every id lies in one piece.  A row repeated in the
    input is packed as often as it comes.  Sequences have ``capacity`` tokens, or
    fewer at a power of two; their numbers are unique but not consecutive.
    No rows give no sequences, and further columns of ``docs`` are ignored.
    """
    end = end_id.to_bytes(WIDTH, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"])):
                packer.add(doc_id, encode(text) + end)
                if packer.bytes > 8 << 20:
                    yield packer.batch()
        packer.finish()
        yield packer.batch()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def packed_pieces(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of the corpus lies after packing, with a checksum of its ids."""
    pieces = pack(table(spark, base, "documents"), tokenizer or default_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
