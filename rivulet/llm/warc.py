"""Writing web pages to WARC archives, and reading archives in byte ranges.

Every record is a gzip member of its own, so a task can begin anywhere in a file: it looks for
the next member that holds a record, and owns the records that start in its range.
"""

from __future__ import annotations

import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from math import ceil
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import saved
from rivulet.session import job_folder

MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 20
_RECORD_ID = "urn:page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    kind: str
    page: str | None
    url: str
    payload: bytes
    payload_bytes: int
    payload_digest: str
    refers_to: str | None


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _fields(pairs: list[tuple[str, object]]) -> bytes:
    lines = (f"{name}: {' '.join(str(value).split())}\r\n" for name, value in pairs if value is not None)
    return "".join(lines).encode("utf-8", "replace") + b"\r\n"


def write_record(page: object, url: str | None, payload: bytes, refers_to: object, captured: str) -> bytes:
    """One record as a gzip member; a page without an id has an empty one. A page that repeats another's payload becomes a revisit: it
    keeps the HTTP head, with the payload's length, and names the record that has the payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _fields(
        [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]
    )
    block = http if refers_to is not None else http + payload
    head = b"WARC/1.1\r\n" + _fields(
        [
            ("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<{_RECORD_ID}{'' if page is None else page}>"),
            ("WARC-Date", captured),
            ("WARC-Target-URI", url),
            ("WARC-Payload-Digest", "sha1:" + payload_digest(payload)),
            ("WARC-Refers-To", None if refers_to is None else f"<{_RECORD_ID}{refers_to}>"),
            ("WARC-Profile", None if refers_to is None else _SAME_PAYLOAD),
            ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", len(block)),
        ]
    )
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _parsed(head: bytes) -> dict[str, str]:
    lines = (line.partition(": ") for line in head.decode("utf-8").split("\r\n")[1:])
    return {name.lower(): value for name, _, value in lines}


def read_record(record: bytes) -> Record:
    """A record's fields and payload. Raises ValueError if the payload isn't what its digest says."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _parsed(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    length, kind = int(_parsed(http)["content-length"]), fields["warc-type"]
    if kind == "response" and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError(f"damaged payload in {fields['warc-record-id']}")
    page, refers_to = (
        (fields.get(name) or "").strip("<>").removeprefix(_RECORD_ID) for name in ("warc-record-id", "warc-refers-to")
    )
    return Record(kind, page or None, fields.get("warc-target-uri", ""), payload, length, digest, refers_to or None)


def _member(archive: BinaryIO, start: int) -> tuple[bytes, int] | None:
    """The record in the gzip member at ``start`` and where the member ends; None if there is none."""
    archive.seek(start)
    unpacker, parts, used = zlib.decompressobj(31), [], 0
    try:
        while not unpacker.eof:
            chunk = archive.read(_CHUNK if used else 4096)
            if not chunk:
                return None
            used += len(chunk)
            parts.append(unpacker.decompress(chunk))
            if not b"WARC/1.".startswith(parts[0][:7]):
                return None
    except zlib.error:
        return None
    return b"".join(parts), start + used - len(unpacker.unused_data)


def records_starting_in(archive: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """Records whose gzip members start at ``start`` or later, but before ``end``.

    A place with gzip's magic bytes counts if it unpacks, checksum included, to a WARC record.
    After a record the next one is looked for right behind it.
    """
    at = start
    while at < end:
        archive.seek(at)
        window = archive.read(min(_CHUNK, end - at) + len(MAGIC) - 1)
        found = window.find(MAGIC)
        if found < 0:
            at += max(1, len(window) - len(MAGIC) + 1)
        elif member := _member(archive, at + found):
            yield member[0]
            at = member[1]
        else:
            at += found + 1


def write_archives(
    pages: DataFrame,
    folder: str,
    captured: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per page to ``folder``, an archive per task; returns ``path`` and ``bytes``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id
    holds the payload and the others revisit it. Pages without an id come back without one; they
    revisit a page with an id, and hold their payload if there is none. So do all rows that repeat the
    smallest id. Null pages have an empty payload. Only archives
    of finished tasks are listed, so what a lost task leaves behind is never read.
    """
    source = pages.select(
        F.col(id_column).alias("id"),
        F.col(url_column).alias("url"),
        F.coalesce(F.col(html_column), F.lit("")).cast("binary").alias("payload"),
    )
    digests = source.select("id", F.sha1("payload").alias("digest"), F.length("payload").alias("size"))
    digests = saved(digests.filter(F.col("size") >= min_revisit_bytes), "payload-digests")
    first = digests.groupBy("digest", "size").agg(F.min("id").alias("refers_to"), F.count("*").alias("pages"))
    revisits = digests.join(first.filter("pages > 1"), ["digest", "size"]).filter("not id <=> refers_to")
    revisits = saved(
        revisits.select(F.col("id").alias("page"), F.col("digest").alias("same"), "refers_to").distinct(), "revisits"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with target.open_output_stream(f"{root}/{name}", compression=None) as archive:
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("id", "url", "payload", "refers_to")), strict=True):
                    record = write_record(*(value.as_py() for value in row), captured)
                    archive.write(record)
                    size += len(record)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    repeats = F.col("id").eqNullSafe(F.col("page")) & (F.col("digest") == F.col("same"))
    told = source.withColumn("digest", F.sha1("payload")).join(revisits, repeats, "left")
    listed = told.select("id", "url", "payload", "refers_to").mapInArrow(run, "path string, bytes long")
    return saved(listed, "archives")


def read_archives(archives: DataFrame, range_bytes: int = 8 << 20, max_tasks: int = 20_000) -> DataFrame:
    """Every record of the archives (``path``, ``bytes``), read in ranges of ``range_bytes``.

    Each range is a task's, or several are where there are more than ``max_tasks``.

    Returns ``kind``, ``page``, ``url``, ``payload``, ``payload_bytes``, ``payload_digest`` (base 32)
    and ``refers_to``. Revisits have no payload of their own, but its length and digest.
    """
    ranges = archives.filter("bytes > 0").select(
        "path", "bytes", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(range_bytes))).alias("start")
    )
    schema = "kind string, page string, url string, payload binary, payload_bytes long, payload_digest string, refers_to string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 3 + [pa.binary(), pa.int64()] + [pa.string()] * 2
        arrow = pa.schema(list(zip(Record._fields, kinds, strict=True)))
        for batch in batches:
            for part in batch.to_pylist():
                source, path = fs.FileSystem.from_uri(part["path"])
                held, size = [], 0
                with source.open_input_file(path) as archive:
                    for record in records_starting_in(archive, part["start"], min(part["start"] + range_bytes, part["bytes"])):
                        held.append(read_record(record)._asdict())
                        size += len(record)
                        if size > 16 * _CHUNK:
                            yield pa.RecordBatch.from_pylist(held, arrow)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, arrow)

    total = archives.agg(F.sum(F.ceil(F.col("bytes") / range_bytes))).first()[0] or 1
    return ranges.repartition(min(max(1, ceil(total)), max_tasks)).mapInArrow(run, schema)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives in the shared folder of the session."""
    return job_folder(pages.sparkSession, "warc")
