"""Web archives: a writer with deduplicated payloads and a reader that survives damage.

Archives are WARC 1.1 files with one gzip member per record. The reader checks each record: its member,
version line, lengths and payload digest. After a failed check it searches for the next member or version
line that starts a sound record, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.files import create, open_file
from staylens.llm.frames import stored
from staylens.session import new_run_dir

CHUNK = 1 << 20
BATCH_BYTES = 8 << 20
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS_SCHEMA = ("path string, offset long, length long, problem string, page_id long, url string, record_type string, "
                  "refers_to long, payload_bytes long, payload_digest string, payload binary")


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, payload_digest: str, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit without its payload that refers to another page's response."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += [f"WARC-Payload-Digest: sha1:{payload_digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def gzip_member(plain: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(plain) + packer.flush()


def write_archives(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per row of page_id, url and html; returns the files written (path, records).

    Of pages with equal payloads of at least `min_revisit_bytes`, the one with the largest page_id
    is stored and the others refer to it. Null html is an empty payload; a null url is left out. Rows that
    repeat the stored page's id and payload are stored again. A row without page_id raises an error.
    Other columns are ignored.
    """
    folder = folder or new_run_dir(pages.sparkSession, "archives")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    repeated = stored(
        rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
        .where("copies > 1").drop("copies"), "repeated-payloads")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        path = f"{folder}/pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        out, count = None, 0
        for batch in batches:
            for r in batch.to_pylist():
                if r["page_id"] is None:
                    raise ValueError("a page without page_id cannot be archived")
                out = out or create(path)
                refers_to = None if r["holder"] in (None, r["page_id"]) else r["holder"]
                name = b32encode(bytes.fromhex(r["sha1"])).decode()
                out.write(gzip_member(record(r["page_id"], r["url"], r["payload"], name, refers_to, date)))
                count += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "records": count}])

    return stored(rows.join(repeated, "sha1", "left").select("page_id", "url", "payload", "sha1", "holder").mapInArrow(write, "path string, records long"), "archive-files")


class Damaged(ValueError):
    """A record that fails a check."""


class Window:
    """Bytes of a file from any position on, read in chunks and dropped once passed."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file, self.size = file, file.size()
        self.at, self.held = 0, b""

    def get(self, position: int, count: int) -> bytes:
        """Up to `count` bytes from a position."""
        if position < self.at or position + count > self.at + len(self.held):
            self.at, self.held = position, self.file.read_at(min(max(count, CHUNK), self.size - position), position)
        return self.held[position - self.at : position - self.at + count]


def plain_record(window: Window, position: int) -> tuple[bytes, int]:
    """The record that starts here, decompressed, and where the next one may start."""
    if window.get(position, 3) == b"\x1f\x8b\x08":
        unpacker, parts, at = zlib.decompressobj(31), [], position
        while not unpacker.eof:
            chunk = window.get(at, 1 << 16)
            if not chunk:
                raise Damaged("the member is cut off")
            try:
                parts.append(unpacker.decompress(chunk))
            except zlib.error as error:
                raise Damaged(f"the member is broken: {error}") from error
            at += len(chunk)
        return b"".join(parts), at - len(unpacker.unused_data)
    head, size = b"", 1 << 12
    while b"\r\n\r\n" not in head:
        if size > 1 << 20 or len(head) == window.size - position:
            raise Damaged("the record has no header")
        head, size = window.get(position, size), size * 4
    length = re.search(rb"(?im)^content-length:[ \t]*(\d+)\r$", head[: head.index(b"\r\n\r\n") + 2])
    end = head.index(b"\r\n\r\n") + 4 + (int(length[1]) if length else 0) + 4
    return window.get(position, end), position + end


def parsed(plain: bytes) -> dict:
    """Fields of a record; raises Damaged unless version line, lengths and digest are right."""
    head, found, rest = plain.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not found or not re.fullmatch(r"WARC/1\.\d", lines[0]):
        raise Damaged("no version line")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    if not fields.get("content-length", "").isdecimal() or len(rest) != int(fields["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise Damaged("the block's length is wrong")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = re.search(rb"(?im)^content-length:[ \t]*(\d+)", http)
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    kind, claimed = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response" and claimed and digest(payload) != claimed:
        raise Damaged("the payload fails its digest")
    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind, "refers_to": page("warc-refers-to"),
            "payload_bytes": int(size[1]) if size else len(payload), "payload_digest": claimed or None, "payload": payload if kind == "response" else None}


def next_start(window: Window, position: int) -> int:
    """The next place that looks like a member or a version line, or the end of the file."""
    while position < window.size:
        chunk = window.get(position, CHUNK)
        if found := START.search(chunk):
            return position + found.start()
        position += max(1, len(chunk) - 6)
    return window.size


def records(file: pa.NativeFile) -> Iterator[dict]:
    """Every sound record of an archive and, with `problem`, every gap between them."""
    window, position, gap, problem = Window(file), 0, None, None
    while position < window.size:
        try:
            if not START.match(window.get(position, 8)):
                raise Damaged("no record starts here")
            plain, end = plain_record(window, position)
            found = parsed(plain)
        except Damaged as error:
            gap, problem = (position, str(error)) if gap is None else (gap, problem)
            position = next_start(window, position + 1)
            continue
        if gap is not None:
            yield {"offset": gap, "length": position - gap, "problem": problem}
            gap = None
        yield {"offset": position, "length": end - position, **found}
        position = end
    if gap is not None:
        yield {"offset": gap, "length": window.size - gap, "problem": problem}


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Records and gaps of the archives listed in column `path`.

    A gap has `problem`, offset and length, and no other values; a record has no problem. Payloads are
    left out on request, after their check. An empty file has no rows.
    """
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORDS_SCHEMA.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with open_file(path) as file:
                    for r in records(file):
                        rows.append(r | {"path": path, "payload": r.get("payload") if payloads else None})
                        size += 500 + len(rows[-1]["payload"] or b"")
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    spread = files.select("path").repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(read, RECORDS_SCHEMA)
