"""Token ids in length-delimited binary record files, with an index for reads in any order.

A record is framed as ``length (8 bytes) | masked CRC-32C of the length (4) | ids |
masked CRC-32C of the ids (4)``, all little-endian, so common readers of such files
take it as it is.  The ids are unsigned numbers of 2 bytes, or of 4 for a vocabulary
of more than 65,536.

The index is a Parquet table beside the files, with a row for each record.  Spark
commits its rows only for tasks that succeeded, so a file left by a failed or
repeated attempt is in no index and is never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogflow.llm.crc32c import masked
from smogflow.llm.packing import default_tokenizer
from smogflow.llm.storage import open_folder, table
from smogflow.llm.words import encoder, utf8
from smogflow.session import fresh_dir

END_OF_TEXT = 1
INDEX = "doc_id long, shard int, file string, position long, n_tokens long, tokens_before long, id_bytes int"
_FRAME = 16  # bytes of a record besides its ids
_READ = 4 << 20


def _index_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
    columns = list(zip(*rows)) or [[] for _ in kinds]
    names = [x.split()[0] for x in INDEX.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], names=names)


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one record; an error when a length or checksum is wrong."""
    length, check = struct.unpack_from("<QI", record)
    if masked(record[:8]) != check or length != len(record) - _FRAME:
        raise ValueError("record with a damaged length")
    payload = record[12:-4]
    if masked(payload) != struct.unpack("<I", record[-4:])[0]:
        raise ValueError("record with damaged token ids")
    return payload


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_OF_TEXT) -> None:
    """Write the token ids of ``doc_id, text`` under ``folder``, in ascending doc_id order over all files.

    Each text is encoded whole and followed by ``end_id``; null counts as empty.
    Equal doc_ids are ordered by text.  ``folder`` must be new and shared by the cluster.
    Further columns are ignored, and no rows give an empty index.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        width = 2 if words.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        files, root = open_folder(folder)
        shard, position, before = TaskContext.get().partitionId(), 0, 0
        name = f"part-{shard:06d}-{uuid.uuid4().hex}.records"
        with files.open_output_stream(f"{root}/{name}", compression=None, buffer_size=_READ) as out:
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"])):
                    ids = np.append(np.frombuffer(words.encode(text), "<u4"), end_id)
                    record = frame(ids.astype(f"<u{width}").tobytes())
                    out.write(record)
                    rows.append((doc_id, shard, name, position, len(ids), before, width))
                    position, before = position + len(record), before + len(ids)
                yield _index_batch(rows)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, INDEX).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index with ``start``, the number of ids of all documents before."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("_all"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    shards = shards.select("shard", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_earlier"))
    return index.join(shards, "shard").withColumn("start", F.col("_earlier") + F.col("tokens_before")).drop("_earlier")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name, with ``ids`` as little-endian unsigned 32-bit numbers.

    Rows may be any selection of ``read_index`` in any order.  A run of rows that lie
    one behind the other is read at once.  A damaged record stops the read.
    """
    schema = "doc_id long, start long, n_tokens long, ids binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        name, source, held, begin = None, None, b"", 0
        for batch in batches:
            out, size = [], 0
            for r in batch.to_pylist():
                if r["file"] != name:
                    if source:
                        source.close()
                    name, held, begin = r["file"], b"", 0
                    source = files.open_input_file(f"{root}/{name}")
                length, at = r["n_tokens"] * r["id_bytes"] + _FRAME, r["position"] - begin
                if not 0 <= at <= len(held) - length:
                    source.seek(r["position"])
                    held, begin, at = source.read(max(length, _READ)), r["position"], 0
                ids = np.frombuffer(unframe(held[at : at + length]), f"<u{r['id_bytes']}").astype("<u4").tobytes()
                out.append((r["doc_id"], r["start"], r["n_tokens"], ids))
                size += len(ids)
                if size > 8 << 20:
                    yield _records_batch(out)
                    out, size = [], 0
            yield _records_batch(out)
        if source:
            source.close()

    return index.select("doc_id", "start", "file", "position", "n_tokens", "id_bytes").mapInArrow(run, schema)


def _records_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    columns = list(zip(*rows)) or [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], names=["doc_id", "start", "n_tokens", "ids"])


def token_records(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Write the corpus as token records, read the files back and list each document's place and checksum."""
    folder = fresh_dir(spark, "token-records")
    write_records(table(spark, base, "documents"), folder, tokenizer or default_tokenizer())
    records = read_records(read_index(spark, folder), folder)
    return records.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
