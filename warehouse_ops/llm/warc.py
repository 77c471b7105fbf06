"""Web archives (WARC 1.1): one gzip member per record, written and read by Spark.

Records are compressed in Arrow batches and written with Spark's text writer, so archives
reach any file system that Spark does, and a failed task leaves no half-written archive.
That writer ends each row with a separator, which would stand between the members. A
member's last byte is the top byte of its uncompressed length, zero below 16 MiB: rows
go out without that byte and the separator is a zero byte. Longer records are followed by
an empty member, whose length is zero.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stored

#: Records per archive file; readers hold one compressed archive at a time.
RECORDS_PER_FILE = 5_000
_GZIP = 31
_READ_BYTES = 1 << 16


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
    return packer.compress(data) + packer.flush()


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    """The record's identifier, the same in every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page:{page_id}')}>"


def encode_record(page_id: int | None, url: str | None, payload: bytes, original: int | None,
                  revisit: bool, date: str) -> bytes:
    """One record as gzip members. A revisit carries the HTTP head of the full payload only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
            f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{_digest(payload)}", f"WARC-Block-Digest: sha1:{_digest(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(url.split("\r")).replace("\n", ""))
    if page_id is not None:
        head.append(f"X-Page-ID: {page_id}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {record_id(original)}", f"X-Refers-To-Page-ID: {original}"]
    head.append(f"Content-Length: {len(block)}")
    member = _member("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")
    return member if member[-1] == 0 else member + _member(b"")


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, in order.

    Members are unpacked piece by piece, framed by their content length, and checked against
    their block digest. A damaged or cut archive raises ``ValueError``.
    """
    view, at = memoryview(archive), 0
    while at < len(view):
        unpack, text, end = zlib.decompressobj(_GZIP), bytearray(), -1
        headers: dict[str, str] = {}
        while not unpack.eof:
            piece = view[at:at + _READ_BYTES]
            if not piece:
                raise ValueError("the archive ends within a record")
            text += unpack.decompress(piece)
            at += len(piece) - len(unpack.unused_data)
            if end < 0 and (cut := text.find(b"\r\n\r\n")) >= 0:
                lines = text[:cut].decode("utf-8").split("\r\n")
                headers = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
                end = cut + 4 + int(headers["content-length"])
                start = cut + 4
        if not text:
            continue
        if end < 0 or bytes(text[end:]) != b"\r\n\r\n":
            raise ValueError("a record's length differs from its Content-Length")
        block = bytes(text[start:end])
        if headers.get("warc-block-digest", "") != f"sha1:{_digest(block)}":
            raise ValueError(f"record {headers.get('warc-record-id')} doesn't match its digest")
        yield headers, block


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: for a copy of another page's payload, the page that keeps it.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with the largest
    ``page_id`` keeps it (all rows with that id, if it repeats) and has null, as have pages
    without an equal. Payloads are compared by SHA-1; null pages are empty. A null
    ``page_id`` counts as the smallest, and pages that all lack one keep their payloads.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.withColumn("_digest", F.when(F.octet_length(payload) >= least_bytes, F.sha1(payload.cast("binary"))))
    # stored, so that the join reads a plain table and can split a digest that many pages share
    groups = stored(pages.where(F.col("_digest").isNotNull()).groupBy("_digest").agg(
        F.max("page_id").alias("_original"), F.count(F.lit(1)).alias("_n"))
        .where((F.col("_n") > 1) & F.col("_original").isNotNull()).drop("_n"), "page-digests")
    keeps = F.col("page_id").eqNullSafe(F.col("_original")) | F.col("_original").isNull()
    return (pages.join(groups, "_digest", "left")
            .withColumn("refers_to", F.when(~keeps, F.col("_original"))).drop("_digest", "_original"))


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``page_id``, ``url``, ``html`` and ``refers_to`` as archives under the new folder ``path``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = batch.slice(at, 64).to_pylist()
                yield pa.RecordBatch.from_pydict({"value": pa.array([encode_record(
                    r["page_id"], r["url"], (r["html"] or "").encode(), r["refers_to"],
                    r["refers_to"] is not None, date)[:-1] for r in rows], pa.binary())})

    records = pages.select("page_id", "url", "html", "refers_to").mapInArrow(encode, "value binary")
    (records.select(F.col("value").cast("string")).write.option("lineSep", "\0")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, verified.

    Columns: page_id, url, payload (binary; null for a revisit), payload_bytes and
    payload_digest of the full payload, record_type, refers_to.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for headers, block in read_records(archive.as_buffer()):
                    rows.append(_row(headers, block))
                    held += len(block)
                    if held > 8_000_000 or len(rows) == 1_000:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(decode, "page_id long, url string, payload binary, payload_bytes long, "
                                    "payload_digest string, record_type string, refers_to long")


_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64())])


def _row(headers: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(http.lower().partition(b"content-length:")[2].split(b"\r\n")[0])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    kind = headers["warc-type"]
    if kind == "response" and (len(payload) != length or _digest(payload) != digest):
        raise ValueError(f"the payload of {headers['warc-record-id']} doesn't match its digest")
    number = lambda name: int(headers[name]) if name in headers else None
    return {"page_id": number("x-page-id"), "url": headers.get("warc-target-uri"),
            "payload": payload if kind == "response" else None, "payload_bytes": length, "payload_digest": digest,
            "record_type": kind, "refers_to": number("x-refers-to-page-id")}
