"""WARC archives of web pages, written and read back by Spark, with salvage of damaged files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.rows import shared_folder

#: Equal payloads from this many bytes on are stored once.
LEAST_SHARED_BYTES = 1000
PAGES_PER_FILE = 2000
#: A gzip member without content. It follows each record, as the text writer needs a separator.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
MEMBER_START, VERSION_LINE = b"\x1f\x8b\x08", b"WARC/1."
_STEP = 1 << 16
_BATCH_BYTES = 8 << 20

RECORDS = (
    "path string, offset long, length long, problem string, record_type string, record_id string, "
    "target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"
)


def sha1_label(data: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(page_id: object, url: str | None, payload: bytes, digest: str, n_bytes: int, refers_to: object) -> bytes:
    """One record: an HTTP response, or a revisit that has its headers only and names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Block-Digest": sha1_label(block),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, size = [], 0
        for row in zip(*(column.to_pylist() if i != 2 else column for i, column in enumerate(batch.columns)), strict=True):
            page_id, url, payload, digest, n_bytes, refers_to = row
            members.append(gzip.compress(warc_record(page_id, url, payload.as_py() or b"", digest, n_bytes, refers_to), 6, mtime=0))
            size += len(members[-1])
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])
                members, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write a record for each row of `pages` to gzipped WARC files in the new folder `folder`.

    The payload is the text in UTF-8, null as empty. Of records with equal payloads of at least
    1000 bytes, the one with the largest id is the response and the others revisit it; all
    others are responses, also those that repeat id and payload, and those without an id. A
    record is one gzip member.

    Spark's text writer writes the files, so they appear only when the job commits and reach
    every file system that Spark can write to. It puts an empty gzip member after each
    record, which readers pass over. The file names end in .txt.
    """
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    digest, n_bytes = F.sha1(payload), F.octet_length(payload).cast("long")
    own = F.struct(F.col(id_col).alias("id"), digest.alias("digest"))
    slim = pages.select(own.alias("own"), n_bytes.alias("n_bytes")).where(F.col("n_bytes") >= LEAST_SHARED_BYTES)
    shared = slim.groupBy(F.col("own.digest").alias("digest")).agg(F.max("own.id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = slim.join(shared, F.col("own.digest") == F.col("digest")).where("own.id != refers_to").select("own", "refers_to").distinct()
    rows = pages.select(own.alias("own"), F.col(url_col).alias("url"), payload.alias("payload"), n_bytes.alias("n_bytes")).join(revisits, "own", "left")
    records = rows.select(F.col("own.id").alias("id"), "url", "payload", F.col("own.digest").alias("digest"), "n_bytes", "refers_to")
    (
        records.mapInArrow(_members, "member binary")
        .select(F.col("member").cast("string").alias("value"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", EMPTY_MEMBER.decode("latin-1"))
        .option("maxRecordsPerFile", PAGES_PER_FILE)
        .text(folder)
    )


def parse_record(data: bytes) -> tuple[dict, int]:
    """The fields of the record at the start of `data`, and its length. Raises ValueError if a check fails."""
    head, gap, _ = data.partition(b"\r\n\r\n")
    if not head.startswith(VERSION_LINE) or not gap:
        raise ValueError("no WARC header")
    lines = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    headers = {name.strip().lower(): value.strip() for name, _, value in lines}
    size = headers.get("content-length", "")
    if not size.isdigit():
        raise ValueError("no content length")
    begin = len(head) + 4
    end = begin + int(size)
    block = data[begin:end]
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record is cut off")
    if headers.get("warc-block-digest", sha1_label(block)) != sha1_label(block):
        raise ValueError("block digest differs")
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in headers.get("content-type", "") else (b"", b"", block)
    told = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    digest = headers.get("warc-payload-digest", "")
    label = lambda name: re.sub(r"^<urn:page:(.*)>$", r"\1", headers[name]) if name in headers else None
    return {
        "record_type": headers.get("warc-type"),
        "record_id": label("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": label("warc-refers-to"),
        "payload_bytes": int(told[1]) if told else len(payload),
        "payload_digest": base64.b32decode(digest[5:]).hex() if re.fullmatch("sha1:[A-Z2-7]{32}", digest) else None,
        "payload": payload,
    }, end + 4


def _record_at(data: bytes, place: int) -> tuple[dict, int]:
    """`parse_record` at `place`, without a copy of all that follows the record."""
    gap = data.find(b"\r\n\r\n", place)
    if gap < 0:
        raise ValueError("no WARC header")
    size = re.search(rb"(?i)\r\ncontent-length[ \t]*:[ \t]*(\d{1,18})[ \t]*\r\n", data[place : gap + 2])
    return parse_record(data[place : gap + 4 + (int(size[1]) + 4 if size else 0)])


def _read_member(content: memoryview, start: int) -> tuple[bytes, int, str | None]:
    """What the gzip member at `start` holds, where it ends, and its damage; if damaged, all that comes before the error."""
    inflate, parts, at = zlib.decompressobj(31), [], start
    while not inflate.eof:
        if at >= len(content):
            return b"".join(parts), at, "member is cut off"
        before = inflate.copy()
        try:
            parts.append(inflate.decompress(content[at : at + _STEP]))
        except zlib.error as error:
            while True:  # byte by byte up to the error
                try:
                    parts.append(before.decompress(content[at : at + 1]))
                except zlib.error:
                    return b"".join(parts), at, str(error)
                at += 1
        at += _STEP
    return b"".join(parts), min(at, len(content)) - len(inflate.unused_data), None


def _records_within(data: bytes) -> tuple[list[dict], int, str | None]:
    """The valid records of a member's content, where the last one ends, and the first check that failed."""
    found, place, end, problem = [], 0, 0, None
    while 0 <= place < len(data):
        try:
            record, size = _record_at(data, place)
        except ValueError as error:
            problem = problem or str(error)
            place = data.find(VERSION_LINE, place + 1)
            continue
        found.append(record)
        place = end = place + size
    return found, end, problem


def salvage(content: bytes) -> Iterator[dict]:
    """Every valid record of an archive, and the byte gaps between them, each with offset, length and problem.

    Records may be gzip members, with one or more records each, or stand uncompressed. After a
    failed check the search goes on at the next member start or version line, until one holds
    a valid record; all bytes up to there are one gap. A damaged member gives its valid records
    too, before and after a bad record and up to an error of the compression; the gap then
    starts where the member does. Records without a digest are checked by their length only.
    """
    view, at, gap, problem = memoryview(content), 0, None, None
    while at < len(content):
        fault, after = None, at + 1
        try:
            if content.startswith(MEMBER_START, at):
                data, end, damage = _read_member(view, at)
                found, size, fault = _records_within(data)
                fault = damage or fault
                if fault and not found:
                    raise ValueError(fault)
                if damage:  # the next member may start anywhere after the last valid record
                    inflate = zlib.decompressobj(31)
                    inflate.decompress(view[at:], size)
                    after = len(content) - len(inflate.unconsumed_tail)
            elif content.startswith(VERSION_LINE, at):
                record, length = _record_at(content, at)
                found, end, damage = [record], at + length, None
            else:
                raise ValueError("neither a member nor a version line")
            if gap is not None and not found:
                raise ValueError("no record")
        except ValueError as error:
            if gap is None:
                gap, problem = at, str(error)
            at = _next_start(content, after)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        if damage:
            end = _next_start(content, after)
        for record in found:
            yield {"offset": at, "length": end - at, **record}
        if damage:
            gap, problem = at, fault
        elif fault:
            yield {"offset": at, "length": end - at, "problem": fault}
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(content) - gap, "problem": problem}


def _next_start(content: bytes, after: int) -> int:
    """The next member start or version line from `after` on, or the end."""
    later = [p for p in (content.find(MEMBER_START, after), content.find(VERSION_LINE, after)) if p >= 0]
    return min(later, default=len(content))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records and gaps of the archives in `folder`, with the columns of RECORDS.

    For a gap, `problem` says which check failed, and offset and length say which bytes are
    set aside; the fields of a record are null. payload_bytes and payload_digest are those of
    the full payload, for revisits as well, whose own payload is empty. An empty folder or
    file gives no rows.
    """
    schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind]) for name, kind in (c.split() for c in RECORDS.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    rows.append({"path": path.as_py(), **row})
                    size += len(row.get("payload", b""))
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, RECORDS)


def new_archive_folder(spark: SparkSession) -> str:
    """A folder name that no other run has, in the folder that all nodes share."""
    return f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}"
