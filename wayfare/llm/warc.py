"""Write web pages to seekable compressed WARC archives, and read them back.

An archive is a chain of independent Zstandard frames, each with a group of
records, followed by a seek table in a frame that ordinary decompressors skip.  The
index names, for every record, its archive, its frame and its place in the
frame's content, so one record can be read without the rest of the archive.  Pages with
equal payloads are stored once: the others become ``revisit`` records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.tables import staged
from wayfare.operators.joins import bounded_broadcast
from wayfare.session import checkpoint_dir, run_id

FRAME_BYTES = 1 << 20  # records are added to a frame until it holds this much
ARCHIVE_BYTES = 1 << 30
SEEK_TABLE_MAGIC, SEEK_FOOTER_MAGIC = 0x184D2A5E, 0x8F92EAB1  # of the seekable Zstandard format
INDEX = "page_id string, archive string, frame_start long, frame_bytes long, record_start long, record_bytes long"


def record_uri(page_id: int | str | None) -> str:
    """The record id of a page; pages without an id share one that ends in a colon."""
    return f"urn:x-wayfare:page:{'' if page_id is None else page_id}"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | str | None, url: str | None, payload: bytes, refers_to: int | str | None, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header, with the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_uri(page_id)}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=~-._') if url else record_uri(page_id)}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{record_uri(refers_to)}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


class ArchiveWriter:
    """Writes records to one archive, frame by frame."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"  # a repeated task writes another file
        store, path = fs.FileSystem.from_uri(self.uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = store.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=6)
        self.size, self.frames, self.buffer, self.waiting = 0, [], bytearray(), []

    def add(self, page_id: str | None, record: bytes) -> Iterator[tuple]:
        """Takes a record; gives the index rows of a frame once it is written."""
        self.waiting.append((page_id, len(self.buffer), len(record)))
        self.buffer += record
        if len(self.buffer) >= FRAME_BYTES:
            yield from self.flush()

    def flush(self) -> Iterator[tuple]:
        if self.waiting:
            frame = self.compressor.compress(bytes(self.buffer))
            self.out.write(frame)
            yield from [(p, self.uri, self.size, len(frame), at, n) for p, at, n in self.waiting]
            self.frames.append((len(frame), len(self.buffer)))
            self.size, self.buffer, self.waiting = self.size + len(frame), bytearray(), []

    def close(self) -> Iterator[tuple]:
        yield from self.flush()
        entries = b"".join(struct.pack("<II", *f) for f in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEK_FOOTER_MAGIC)
        self.out.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(entries) + len(footer)) + entries + footer)
        self.out.close()


def with_revisits(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: of pages with equal payloads, those without the largest page_id name that one."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    copies = staged(spark, rows.groupBy("sha1").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1"))
    return rows.join(bounded_broadcast(copies.drop("n")), "sha1", "left").select(
        "page_id", "url", "html", F.when(~F.col("kept").eqNullSafe(F.col("page_id")), F.col("kept")).alias("refers_to")
    )


def write_archives(spark: SparkSession, pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a WARC record and return the record index.

    ``folder`` is a URI or path that all executors share (by default a new folder in the checkpoint
    folder).  A NULL html is an empty payload; a page without url is named by its record id.  Pages without
    an id are written too, and repeated rows each get a record.
    An empty table writes no archive.
    """
    folder = folder or f"{checkpoint_dir(spark)}/{run_id()}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive, rows, names = None, [], [c.split()[0] for c in INDEX.split(", ")]
        for batch in batches:
            for page in batch.itertuples():
                archive = archive or ArchiveWriter(folder)
                rows += archive.add(page.page_id, warc_record(page.page_id, page.url, page.html.encode(), page.refers_to, date))
                if archive.size >= ARCHIVE_BYTES:
                    rows += archive.close()
                    archive = None
            yield pd.DataFrame(rows, columns=names)
            rows = []
        if archive:
            yield pd.DataFrame(list(archive.close()), columns=names)

    # page ids pass through pandas as text: a NULL would turn whole numbers into floats
    pages = with_revisits(spark, pages).withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    return staged(spark, pages.mapInPandas(write, INDEX).withColumn("page_id", F.col("page_id").cast("long")))


def seek_table(archive) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, from the end of an open archive."""
    size = archive.size()
    archive.seek(size - 9)
    n, _, magic = struct.unpack("<IBI", archive.read(9))
    if magic != SEEK_FOOTER_MAGIC:
        raise ValueError("the archive has no seek table")
    archive.seek(size - 9 - 8 * n)
    out, at = [], 0
    for packed, _ in struct.iter_unpack("<II", archive.read(8 * n)):
        out.append((at, packed))
        at += packed
    return out


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in a frame's content."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in content[at:end].decode().split("\r\n")[1:])
        length = int(headers["Content-Length"])
        yield headers, content[end + 4 : end + 4 + length]
        at = end + 4 + length + 4


def read_record(index_row) -> tuple[dict[str, str], bytes]:
    """One record, read through its row of the index: only its frame is fetched."""
    store, path = fs.FileSystem.from_uri(index_row["archive"])
    with store.open_input_file(path) as archive:
        frame = archive.read_at(index_row["frame_bytes"], index_row["frame_start"])
    content = zstandard.ZstdDecompressor().decompress(frame)
    return next(parse_records(content[index_row["record_start"] :][: index_row["record_bytes"]]))


def read_archives(spark: SparkSession, index: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every record in the index's archives.

    A response whose payload doesn't match its stated digest raises an error.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        page = lambda uri: uri and (uri.rstrip(">").rpartition(":")[2] or None)
        for uri in (u for batch in batches for u in batch["archive"]):
            store, path = fs.FileSystem.from_uri(uri)
            with store.open_input_file(path) as archive:
                for start, size in seek_table(archive):
                    rows = []
                    for headers, block in parse_records(zstandard.ZstdDecompressor().decompress(archive.read_at(size, start))):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length, digest = int(http.rpartition(b": ")[2]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        refers_to = headers.get("WARC-Refers-To")
                        if refers_to is None and (len(payload) != length or payload_digest(payload) != digest):
                            raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {uri}")
                        rows.append((page(headers["WARC-Record-ID"]), length, digest, headers["WARC-Type"], page(refers_to)))
                    yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    archives = index.select("archive").distinct()
    archives = archives.repartition(min(10_000, max(1, archives.count())))
    found = archives.mapInPandas(read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string")
    return found.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})
