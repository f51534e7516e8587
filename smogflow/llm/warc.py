"""Web archives: deduplicating writer and a reader that salvages damaged files.

The writer makes one gzip member for each record, so a record can be read on its own.
A payload that several pages share is stored once, with the last page; the others
become revisit records that refer to it.

The reader checks every record: gzip checksum, version line, length and payload digest.
When one fails, it searches for the next member or version line that passes, goes on
from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.storage import lookup, open_folder, settle, table
from smogflow.session import fresh_dir

LEAST_SHARED_BYTES = 1000  # smaller payloads are stored with each page
_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_END = b"\r\n\r\n"
_STEP = 1 << 14
_WINDOW = 4 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "file string, position long, size long, gap string, page_id long, record_type string, refers_to long, "
    "url string, payload_bytes long, payload_digest string, payload binary")


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + _END
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + _END


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` as archives under ``folder`` and return their names as ``file``.

    A null html is an empty payload.  Of pages with equal payloads of at least
    ``LEAST_SHARED_BYTES`` bytes, the one with the largest page_id keeps it.  Only
    archives of tasks that succeeded are listed.  Further columns are ignored.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    large = pages.select("page_id", payload.alias("payload")).where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
    digests = settle(large.select("page_id", F.sha1("payload").alias("digest")), "payload-digests")
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = lookup(digests, shared, ["digest"], F.col("page_id")).where("page_id <> refers_to").select("page_id", "refers_to")
    rows = pages.select("page_id", "url", "html").join(revisits, "page_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(f"{root}/{name}", compression=None, buffer_size=_WINDOW) as out:
            for batch in batches:
                for r in batch.to_pylist():
                    packer = zlib.compressobj(4, wbits=31)
                    record = _record(r["page_id"], r["url"], (r["html"] or "").encode(), r["refers_to"], date)
                    out.write(packer.compress(record) + packer.flush())
        yield pa.RecordBatch.from_pydict({"file": [name]})

    rows.mapInArrow(run, "file string").write.parquet(f"{folder}/written")
    return pages.sparkSession.read.schema("file string").parquet(f"{folder}/written")


class Record(NamedTuple):
    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


class _Source:
    """Random reads from a file through one window."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file, self.size, self.begin, self.held = file, file.size(), 0, b""

    def read(self, at: int, size: int) -> bytes:
        held_to = self.begin + len(self.held)
        if at < self.begin or at + size > held_to < self.size or at >= held_to:
            self.file.seek(at)
            self.begin, self.held = at, self.file.read(max(size, _WINDOW))
        return self.held[at - self.begin : at - self.begin + size]

    def find(self, at: int) -> int:
        """Where the next member or version line may begin, or the end of the file."""
        while at < self.size:
            part = self.read(at, _STEP)
            found = [i for i in (part.find(_MEMBER), part.find(_VERSION)) if i >= 0]
            if found:
                return at + min(found)
            at += max(1, len(part) - len(_VERSION) + 1)
        return self.size


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _parse(record: bytes) -> Record:
    """One whole record; ValueError says what is wrong with it."""
    head, found, block = record.partition(_END)
    if not record.startswith(_VERSION) or not found:
        raise ValueError("no version line or header")
    fields = _fields(head.partition(b"\r\n")[2])
    if not fields.get("warc-type") or not fields.get("warc-record-id"):
        raise ValueError("no record type or id")
    length = fields.get("content-length", "")
    if not length.isdigit() or len(block) != int(length) + len(_END) or not block.endswith(_END):
        raise ValueError("wrong length")
    http, _, payload = block[: -len(_END)].partition(_END)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if digest and fields.get("warc-type") == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError("wrong payload digest")
    return Record(fields, _fields(http), payload)


def _record_at(source: _Source, at: int) -> tuple[Record, int]:
    """The record at ``at``, compressed or plain, and where it ends."""
    if source.read(at, len(_MEMBER)) == _MEMBER:
        packed, parts, end = zlib.decompressobj(wbits=31), [], at
        try:
            while not packed.eof:
                part = source.read(end, _STEP)
                if not part:
                    raise ValueError("cut off")
                parts.append(packed.decompress(part))
                end += len(part)
                if not parts[0].startswith(_VERSION[: len(parts[0])]):
                    raise ValueError("no version line")
        except zlib.error as error:
            raise ValueError("damaged compression") from error
        return _parse(b"".join(parts)), end - len(packed.unused_data)
    size = _STEP
    while _END not in (head := source.read(at, size)) and len(head) == size:
        size *= 2
    if not head.startswith(_VERSION) or _END not in head:
        raise ValueError("no version line or header")
    head = head.partition(_END)[0]
    length = _fields(head.partition(b"\r\n")[2]).get("content-length", "")
    end = at + len(head) + 2 * len(_END) + (int(length) if length.isdigit() else 0)
    if end > source.size:
        raise ValueError("cut off")
    return _parse(source.read(at, end - at)), end


def salvage(file: pa.NativeFile) -> Iterator[tuple[int, int, Record | str]]:
    """``position, size`` and the record, or why the bytes there were skipped."""
    source = _Source(file)
    at = lost = 0
    why = ""
    while at < source.size:
        try:
            record, end = _record_at(source, at)
        except ValueError as error:
            why = why or str(error)
            at = source.find(at + 1)
            continue
        if at > lost:
            yield lost, at - lost, why
        yield at, end - at, record
        at = lost = end
        why = ""
    if at > lost:
        yield lost, at - lost, why


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def _row(name: str, position: int, size: int, found: Record | str) -> tuple:
    if isinstance(found, str):
        return (name, position, size, found, *[None] * 7)
    fields, revisit = found.fields, found.fields.get("warc-type") == "revisit"
    length = found.http.get("content-length", "")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    return (
        name, position, size, None, _page(fields.get("warc-record-id")), fields.get("warc-type"), _page(fields.get("warc-refers-to")),
        fields.get("warc-target-uri"), int(length) if revisit and length.isdigit() else len(found.payload),
        base64.b32decode(digest).hex() if digest else hashlib.sha1(found.payload).hexdigest(), None if revisit else found.payload)


def read_archives(names: DataFrame, folder: str) -> DataFrame:
    """All records and gaps of the archives named in ``file``.

    A gap has ``gap``, the reason why its bytes hold no valid record, and null in the
    columns of records.  A revisit has the size and digest of the payload it refers to,
    but no payload.
    """
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, RECORDS.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for name in (x for batch in batches for x in batch["file"].to_pylist()):
            rows, held = [], 0
            with files.open_input_file(f"{root}/{name}") as file:
                for position, size, found in salvage(file):
                    rows.append(_row(name, position, size, found))
                    held += len(rows[-1][-1] or b"")
                    if held > _WINDOW or len(rows) > 5000:
                        yield _batch(rows, schema)
                        rows, held = [], 0
            if rows:
                yield _batch(rows, schema)

    # A list of names is too small for Spark to split by size, so the number of tasks is given.
    return names.select("file").repartition(max(1, names.count()), "file").mapInArrow(run, RECORDS)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)


def page_index(pages: DataFrame, names: DataFrame, folder: str) -> DataFrame:
    """What the archives hold of each page, read back without payloads.

    All records and gaps are stored under ``folder/index``, where gaps tell which bytes of
    which archive are damaged.  A page whose record can't be read has null in every other
    column.  A page_id that several rows share has as many rows here.
    """
    read_archives(names, folder).drop("payload").write.parquet(f"{folder}/index")
    found = pages.sparkSession.read.schema(RECORDS).parquet(f"{folder}/index").drop("payload").where("gap IS NULL")
    lost = pages.select(F.col("page_id").cast("long")).exceptAll(found.select("page_id"))
    return found.unionByName(lost, allowMissingColumns=True)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive the crawled pages, read the archives back and list what each page's record holds."""
    folder, pages = fresh_dir(spark, "archives"), table(spark, base, "pages")
    index = page_index(pages, write_archives(pages, folder), folder)
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
