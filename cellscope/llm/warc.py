"""Web pages as WARC archives with an index, and reads through that index.

Every page is a compressed record of its own, so a byte range is enough to read
it.  Writing gives the index: file, offset, length, URL and digest of every
record.  Reading sorts the wanted index rows by position and coalesces
neighbouring byte ranges into one read.

Files are named after the task attempt that writes them, and only attempts that
succeed hand over index rows.  What a lost executor left behind is never read.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Payloads of fewer bytes are always stored, for a reference would take as much room.
REVISIT_BYTES = 100
#: Neighbouring records are read together across gaps of up to GAP_BYTES, and up to READ_BYTES at once.
GAP_BYTES, READ_BYTES = 1 << 16, 1 << 23
#: Compressed bytes of archives for each reading task.
TASK_BYTES = 1 << 22

INDEX = "file string, offset bigint, length bigint, url string, digest string, page_id bigint"
RECORD = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record as a gzip member."""
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
            ("WARC-Date", "1970-01-01T00:00:00Z"),
            ("WARC-Payload-Digest", f"sha256:{digest}"),
            ("Payload-Length", str(len(payload)))]
    if url is not None:
        head.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    block = b""
    if refers_to is None:
        head.append(("Content-Type", "application/http;msgtype=response"))
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload
    else:
        head += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head.append(("Content-Length", str(len(block))))
    return gzip.compress("".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head), "\r\n"]).encode() + block + b"\r\n\r\n", 1, mtime=0)


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _parse(data: bytes) -> dict:
    head, block = zlib.decompress(data, 31).split(b"\r\n\r\n", 1)
    head = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = None
    digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
    if head["WARC-Type"] == "response":
        payload = block[:int(head["Content-Length"])].split(b"\r\n\r\n", 1)[1]
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"record {head['WARC-Record-ID']} is damaged: its payload does not have the digest {digest}")
    return {"page_id": _page(head["WARC-Record-ID"]), "url": head.get("WARC-Target-URI"), "payload_bytes": int(head["Payload-Length"]),
            "payload_digest": digest, "record_type": head["WARC-Type"], "refers_to": _page(head.get("WARC-Refers-To")), "payload": payload}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record for each row of ``pages`` below ``folder`` and return the index.

    Of pages with equal payloads of at least ``REVISIT_BYTES``, the one with
    the smallest id holds the payload and the others refer to it; rows that
    share the smallest id each hold it.  A null ``html`` is an empty payload.
    Pages without an id refer to a page that has one, or else hold their
    payload.  ``folder`` is a new folder that all executors can write to.
    """
    pages = (pages.selectExpr("CAST(page_id AS bigint) page_id", "CAST(url AS string) url", "CAST(coalesce(html, '') AS binary) payload")
             .withColumn("digest", F.sha2("payload", 256)))
    first = (pages.filter(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    marked = pages.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.expr("CASE WHEN NOT first <=> page_id THEN first END").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        out, offset = None, 0
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                data = _record(**page)
                out.write(data)
                rows.append((name, offset, len(data), page["url"], page["digest"], page["page_id"]))
                offset += len(data)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                                                 names=[c.split()[0] for c in INDEX.split(", ")])
        if out is not None:
            out.close()

    return marked.mapInArrow(write, INDEX).checkpoint()


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name: all, or those that a filter on it selects."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for name, start, end, parts in coalesced(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")))):
                with store.open_input_file(f"{path}/{name}") as file:
                    data = file.read_at(end - start, start)
                yield pa.RecordBatch.from_pylist([_parse(data[a - start:a - start + n]) for a, n in parts], schema)

    # The index is small however large the archives are, so their bytes decide on the number of tasks.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    ordered = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, RECORD)


def coalesced(ranges) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted ``file, offset, length`` into reads of ``file, start, end`` with the ranges in each."""
    name, start, end, parts = None, 0, 0, []
    for file, offset, length in ranges:
        if parts and (file != name or offset - end > GAP_BYTES or offset + length - start > READ_BYTES):
            yield name, start, end, parts
            parts = []
        if not parts:
            name, start = file, offset
        end = offset + length
        parts.append((offset, length))
    if parts:
        yield name, start, end, parts
