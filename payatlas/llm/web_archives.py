"""WARC archives as seekable Zstandard bundles.

Every task writes its pages as WARC records into an archive of its own, or
several once they pass ``ARCHIVE_BYTES``.  Records are
grouped into frames that decompress independently.  A table of frame sizes at
the end of the archive, in the skippable frame of the seekable format, lets a
reader start at any frame.  The index says in which frame of which archive a
record lies and where in that frame it starts.

Pages with equal payloads are stored once: the smallest page_id is the
response, the others revisit it.  Payloads under ``MIN_SHARED_BYTES`` are
always stored.

Null payloads are stored empty, null addresses leave their header out.  Of
repeated rows with the smallest page_id each is a response.  Rows without a
page_id are stored under an empty id and read back without one.  Only
``page_id``, ``url`` and ``html`` are read.

Archives lie in a folder that all executors share, where Spark would put it: a
path without a scheme means the default storage, and mounts are followed.  Tasks
open it through ``pyarrow.fs``, which knows local disks, S3, GCS, ABFS and HDFS.
A task that runs again writes a new archive; the index names those of
successful tasks only.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payatlas.llm.common import cut_lineage, map_partitions
from payatlas.session import new_run_folder
from payatlas.storage import direct_address, make_folder

MIN_SHARED_BYTES = 100
FRAME_BYTES = 1_000_000
ARCHIVE_BYTES = 1_000_000_000
ID = "urn:page:"
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format
FOOTER = struct.Struct("<IBI")
ENTRY = struct.Struct("<II")


def _open(address: str) -> tuple[fs.FileSystem, str]:
    address = re.sub("^s3[an]:", "s3:", address)
    if address.startswith("file:"):
        return fs.LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(address)


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    kept = refers_to is None
    block = http + payload if kept else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if kept else 'revisit'}",
             f"WARC-Record-ID: <{ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha-256:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if url is not None:
        one_line = url.decode().replace("\r", "%0D").replace("\n", "%0A")
        lines.append(f"WARC-Target-URI: {one_line}")
    if not kept:
        lines += [f"WARC-Refers-To: <{ID}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class ArchiveWriter:
    """Writes records into frames, and the seek table when it closes."""

    def __init__(self, address: str):
        system, path = _open(address)
        self.address = address
        self.file = system.open_output_stream(path, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.held = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame of the record and where it starts in it."""
        if self.held and len(self.held) + len(record) > FRAME_BYTES:
            self._flush()
        at = len(self.frames), len(self.held)
        self.held += record
        return at

    def _flush(self) -> None:
        packed = zstandard.compress(bytes(self.held), 3)
        self.file.write(packed)
        self.frames.append((len(packed), len(self.held)))
        self.held = bytearray()

    def close(self) -> None:
        if self.held:
            self._flush()
        table = b"".join(ENTRY.pack(*sizes) for sizes in self.frames)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table) + FOOTER.size) + table
                        + FOOTER.pack(len(self.frames), 0, SEEKABLE))
        self.file.close()


class ArchiveReader:
    """Reads any frame of an archive without those before it."""

    def __init__(self, address: str):
        system, path = _open(address)
        self.file = system.open_input_file(path)
        end = self.file.size() - FOOTER.size
        count, _, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, end))
        if magic != SEEKABLE:
            raise ValueError(f"{address} has no seek table")
        table = self.file.read_at(count * ENTRY.size, end - count * ENTRY.size)
        self.sizes = list(ENTRY.iter_unpack(table))
        self.starts = [0]
        for packed, _ in self.sizes:
            self.starts.append(self.starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        packed, size = self.sizes[number]
        return zstandard.decompress(self.file.read_at(packed, self.starts[number]), max_output_size=size)

    def record(self, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
        """Headers and payload of the record that starts there."""
        return next(_records(self.frame(frame), offset))[1:]


def _records(frame: bytes, at: int = 0) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Where each record starts, its headers (the HTTP ones too) and payload."""
    while at < len(frame):
        stop = frame.index(b"\r\n\r\n", at)
        headers = dict(x.split(": ", 1) for x in frame[at:stop].decode().split("\r\n")[1:])
        start, end = stop + 4, stop + 4 + int(headers["Content-Length"])
        body = frame.index(b"\r\n\r\n", start) + 4
        http = dict(x.split(": ", 1) for x in frame[start:body - 4].decode().split("\r\n")[1:])
        yield at, headers | {"Payload-Length": http["Content-Length"]}, frame[body:end]
        at = end + 4


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` below ``folder``; returns the index of the records."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    shared = (pages.filter(F.octet_length("html") >= MIN_SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    refers_to = F.when((F.octet_length("html") >= MIN_SHARED_BYTES) & (F.col("page_id") > F.col("first")),
                       F.col("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    make_folder(pages.sparkSession, folder)
    folder = direct_address(pages.sparkSession, folder)

    def write(slices):
        archive = None
        for columns in slices:
            archive = archive or ArchiveWriter(f"{folder}/pages-{uuid.uuid4().hex}.warc.zst")
            yield [(page_id, archive.address,
                    *archive.add(_record(page_id, url, payload, digest.decode(), first, date)))
                   for page_id, url, payload, digest, first in zip(*columns)]
            if archive.file.tell() > ARCHIVE_BYTES:
                archive.close()
                archive = None
        if archive:
            archive.close()

    stored = pages.join(shared, "digest", "left").select("page_id", "url", "html", "digest", refers_to)
    return cut_lineage(map_partitions(stored, write, "page_id long, archive string, frame int, offset int"))


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the archives that ``index`` names, payloads checked."""

    def number(header: str) -> int | None:
        digits = header.strip("<>").removeprefix(ID)
        return int(digits) if digits else None

    def row(headers: dict[str, str], payload: bytes) -> tuple:
        kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].partition(":")[2]
        size, first = int(headers["Payload-Length"]), headers.get("WARC-Refers-To")
        if kind == "response" and (size, digest) != (len(payload), hashlib.sha256(payload).hexdigest()):
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        return (number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), size, digest, kind,
                number(first) if first else None, payload if kind == "response" else None)

    def read(slices):
        for (addresses,) in slices:
            for archive in map(ArchiveReader, map(bytes.decode, addresses)):
                for frame in range(len(archive.sizes)):
                    yield [row(headers, payload) for _, headers, payload in _records(archive.frame(frame))]

    return map_partitions(index.select("archive").distinct(), read,
                    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                    "refers_to long, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, and report each record as read back."""
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), new_run_folder(spark, "archives"))
    return read_archives(index).drop("url", "payload")
