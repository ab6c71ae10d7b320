"""WARC archives of web pages: writing with deduplicated payloads, and a reader that salvages.

Every record is a gzip member of its own. When a member or a record fails its checks, the reader
looks for the next member or version line from which valid data goes on, and reports the bytes
in between as a gap instead of giving up on the file.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.storage import shared_folder

#: Shorter payloads are stored again instead of being referred to.
LEAST_SHARED_BYTES = 100
#: Records in a file, which a reader takes in whole.
FILE_RECORDS = 2000
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
RECORDS = "page_id long, record_type string, uri string, payload binary, payload_bytes long, payload_digest string, refers_to long"
GAPS = "file string, gap_start long, gap_end long, reason string"


def record(page_id: int | None, uri: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit of the page `original` without it."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if uri is None else re.sub(r"[\r\n]", "", uri),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if original is None else f"<urn:page:{original}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block) + (len(payload) if original is None else 0),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + block + (payload if original is None else b"") + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of (page_id, url, html) to files in the new folder `path`.

    Of rows with equal payloads of at least LEAST_SHARED_BYTES, those with the smallest page_id are
    responses and the others revisits of it. Null html is an empty payload. Rows with a null
    page_id never stand for others.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    first = (
        rows.where(F.octet_length("html") >= LEAST_SHARED_BYTES)
        .groupBy(F.col("digest").alias("same"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    original = F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))
    rows = rows.join(first, rows.digest == first.same, "left").select("page_id", "url", "html", "digest", original.alias("original"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, html, digest, source = (x[row].as_py() for x in batch.columns)
                member = gzip.compress(record(page_id, url, html.encode(), digest, source, date), 6, mtime=0)
                yield pa.RecordBatch.from_arrays([pa.array([member], pa.binary())], ["member"])

    members = rows.mapInArrow(work, "member binary").select(F.col("member").cast("string"))
    # gzip readers skip zero bytes between members
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def parsed(data: bytes, at: int) -> tuple[dict, int]:
    """The record at a place in plain data and where it ends; ValueError if it fails a check."""
    head_end = data.find(b"\r\n\r\n", at)
    if not data.startswith(VERSION, at) or head_end < 0:
        raise ValueError("no record header")
    if data.find(VERSION, at + 1, head_end) >= 0:
        raise ValueError("header cut short")
    fields = dict(x.partition(": ")[::2] for x in data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:])
    fields = {k.lower(): v for k, v in fields.items()}
    start = head_end + 4
    end = start + int(fields.get("content-length", "-1"))
    if end < start or data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    http, _, payload = data[start:end].partition(b"\r\n\r\n")
    length = re.search(rb"(?i)content-length: *(\d+)", http)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    kind = fields.get("warc-type", "")
    if kind == "response" and digest and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError("wrong digest")
    number = {x: re.search(r"<urn:page:(-?\d+)>", fields.get(x, "")) for x in ("warc-record-id", "warc-refers-to")}
    found = {
        "page_id": int(number["warc-record-id"][1]) if number["warc-record-id"] else None,
        "record_type": kind,
        "uri": fields.get("warc-target-uri"),
        "payload": payload if kind == "response" else None,
        "payload_bytes": int(length[1]) if length else len(payload),
        "payload_digest": digest or None,
        "refers_to": int(number["warc-refers-to"][1]) if number["warc-refers-to"] else None,
    }
    return found, end + 4


def member(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at a place and where it ends; ValueError if it is damaged."""
    unzip, parts, place = zlib.decompressobj(31), [], at
    try:
        while not unzip.eof:
            chunk = data[place : place + 65536]
            if not chunk:
                raise ValueError("member cut short")
            parts.append(unzip.decompress(chunk))
            place += len(chunk)
    except zlib.error as error:
        raise ValueError("damaged member") from error
    return b"".join(parts), place - len(unzip.unused_data)


def salvaged(data: bytes) -> Iterator[dict]:
    """All records of a file, zipped or plain, and the gaps between valid ones, in order."""
    at, gap = 0, None

    def closed(end: int) -> list[dict]:
        return [] if gap is None else [{"gap_start": gap[0], "gap_end": end, "reason": gap[1]}]

    while at < len(data):
        if data[at] in b"\0\r\n" and gap is None:
            at += 1
            continue
        try:
            if data.startswith(MEMBER, at):
                content, end = member(data, at)
                found = list(salvaged(content))
                for x in found:
                    if "reason" in x:  # a gap inside a member counts as that whole member
                        x |= {"gap_start": at, "gap_end": end}
            else:
                one, end = parsed(data, at)
                found = [one]
            yield from closed(at)
            yield from found
            at, gap = end, None
        except ValueError as error:
            gap = gap or (at, str(error))
            following = [x for x in (data.find(MEMBER, at + 1), data.find(VERSION, at + 1)) if x >= 0]
            at = min(following, default=len(data))
    yield from closed(len(data))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in a folder, and their damaged stretches: rows with a `reason` are
    gaps, with their bounds in the file, and have no record. Empty files have neither."""
    schema = f"{RECORDS}, {GAPS}"
    names = [x.split()[0] for x in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    kinds = pa.schema([(x.split()[0], types[x.split()[1]]) for x in schema.split(", ")])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                rows: list[dict] = []
                for found in salvaged(content.as_py()):
                    rows.append(dict.fromkeys(names) | found | {"file": file})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(work, schema)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to archives in the shared folder and read these back: each page's payload
    size and digest, and whether its record is a response or refers to another page's."""
    path = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    records = read_archives(spark, path).where("reason is null")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
