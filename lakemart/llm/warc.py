"""Web archives packaged in ZIP files, written and read in parallel.

A package holds a WARC file of separately compressed records and an index of
their places, both stored in the ZIP uncompressed. A reader parses the ZIP's
central directory (and its ZIP64 form, for large packages), finds the members'
places in the file, and reads single records by their byte ranges; nothing is
extracted. Pages whose payload another page has too are revisit records that
refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.session import new_run_folder, stored_copy

ARCHIVE = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
PACKAGE_BYTES = 32_000_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "2024-01-01T00:00:00Z"


@dataclass
class Member:
    """A file in a ZIP: its place in the archive's bytes, if stored as it is."""

    name: str
    method: int
    size: int
    header: int


def _zip64(extra: bytes, values: list[int]) -> list[int]:
    """Replace the values that do not fit 32 bits by those in the ZIP64 extra field."""
    while len(extra) >= 4:
        kind, size = struct.unpack_from("<HH", extra)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
            return [next(wide) if value == 0xFFFFFFFF else value for value in values]
        extra = extra[4 + size:]
    return values


def members(file: BinaryIO) -> dict[str, Member]:
    """The central directory of a ZIP file, read from its end."""
    size = file.seek(0, io.SEEK_END)
    tail_at = file.seek(max(0, size - 65_557))  # the end record and the longest comment
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if tail[max(0, end - 20):end][:4] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        length, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, found, at = file.read(length), {}, 0
    while directory[at:at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        title = directory[at + 46:at + 46 + name].decode()
        full, packed, header = _zip64(directory[at + 46 + name:at + 46 + name + extra], [full, packed, header])
        found[title] = Member(title, method, packed, header)
        at += 46 + name + extra + comment
    return found


def content_start(file: BinaryIO, member: Member) -> int:
    """Where a stored member's bytes begin in the ZIP file."""
    if member.method != 0:
        raise ValueError(f"{member.name} is compressed in the ZIP; its records have no places of their own")
    file.seek(member.header)
    header = file.read(30)
    return member.header + 30 + sum(struct.unpack_from("<HH", header, 26))


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record that the package's index lists."""
    inside = members(file)
    start, index_start = (content_start(file, inside[name]) for name in (ARCHIVE, INDEX))
    file.seek(index_start)
    for line in file.read(inside[INDEX].size).splitlines():
        place = json.loads(line.split(b" ", 2)[2])
        file.seek(start + place["offset"])
        head, _, block = zlib.decompress(file.read(place["length"]), 31).partition(b"\r\n\r\n")
        headers = dict(field.split(": ", 1) for field in head.decode().split("\r\n")[1:])
        yield headers, block[:int(headers["Content-Length"])]


def payload_digest(payload: bytes) -> str:
    """The payload's SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One compressed WARC record; a revisit keeps the payload's HTTP header and digest only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Date": _DATE, "WARC-Target-URI": "".join((url or "about:blank").split()),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def package(records: list[tuple[str, bytes]]) -> bytes:
    """A ZIP package of (url, compressed record) pairs with their index."""
    lines, at = [], 0
    for url, record in records:
        place = json.dumps({"url": url, "filename": "data.warc.gz", "offset": at, "length": len(record)})
        lines.append(f"{''.join(url.split()) or '-'} 20240101000000 {place}\n")
        at += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr(ARCHIVE, b"".join(record for _, record in records))
        archive.writestr(INDEX, "".join(lines))
    return out.getvalue()


def _save(folder: str, number: int, records: list[tuple[str, bytes]]) -> pa.RecordBatch:
    """Write one package under a name of this attempt, so that a repeated task never touches another's file."""
    task = TaskContext.get()
    files, root = FileSystem.from_uri(folder)
    name = f"pages-{task.partitionId():05d}-{number:04d}-{task.taskAttemptId()}.wacz"
    files.create_dir(root, recursive=True)
    with files.open_output_stream(f"{root}/{name}") as out:
        out.write(package(records))
    return pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([len(records)], pa.int64())],
                           ["package", "records"])


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a record into packages below ``folder``; returns the stored list of packages.

    Of pages with equal payloads the one with the largest ``page_id`` is a
    response and the others revisit it. A null ``html`` is an empty payload.
    ``folder`` must be shared storage that pyarrow can open.
    """
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", F.sha2(html, 256).alias("content"))
    originals = known.groupBy("content").agg(F.max("page_id").alias("original"))
    # One row per id and payload, so repeated pages do not multiply.
    targets = (known.distinct().join(originals, "content")
               .select(F.col("page_id").alias("id"), "content", F.when(
                   ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"))
               .where("refers_to is not null"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size, number = [], 0, 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                page_id, url, payload, refers_to = row
                records.append((url or "", make_record(page_id, url, (payload or "").encode(), refers_to)))
                size += len(records[-1][1])
                if size >= PACKAGE_BYTES:
                    yield _save(folder, number, records)
                    records, size, number = [], 0, number + 1
        if records:
            yield _save(folder, number, records)

    marked = pages.withColumn("content", F.sha2(html, 256)).alias("p").join(
        targets.alias("t"), F.col("p.page_id").eqNullSafe(F.col("t.id")) & (F.col("p.content") == F.col("t.content")),
        "left").select("p.page_id", "p.url", "p.html", "t.refers_to")
    return stored_copy(marked.mapInArrow(pack, "package string, records long"), "packages")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    identity = lambda field: None if field in (None, "<urn:page:None>") else int(field[len("<urn:page:"):-1])
    for batch in batches:
        for path in batch.column(0).to_pylist():
            files, root = FileSystem.from_uri(path)
            rows = []
            with files.open_input_file(root) as file:
                for headers, block in read_records(file):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if headers["WARC-Type"] == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"{path}: the payload of {headers['WARC-Record-ID']} does not match its digest")
                    rows.append((identity(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"],
                                 identity(headers.get("WARC-Refers-To"))))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                  ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_packages(packages: DataFrame) -> DataFrame:
    """One row per record of the listed packages: its page, payload size and digest, type and reference."""
    count = packages.count()
    return packages.select("package").repartition(max(1, count), "package").mapInArrow(
        _read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_round_trip(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the pages to packages, below a fresh shared folder unless one is given, and read them back."""
    return read_packages(write_packages(pages, folder or new_run_folder(pages.sparkSession, "warc")))
