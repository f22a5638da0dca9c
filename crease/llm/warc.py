"""WARC archives in seekable Zstandard bundles, with repeated payloads stored once.

Records are grouped into frames that are compressed independently. A seek table in a
skippable frame at the end of each file lists the frames' sizes, and an index maps every
record to its frame and its place in it, so one record can be read without the rest.
Any Zstandard tool can unpack the files.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.files import open_fs
from crease.storage import new_run_dir

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id string, file string, frame bigint, frame_start bigint, frame_bytes bigint, start bigint, bytes bigint"


@dataclass(frozen=True)
class Sizes:
    """Uncompressed bytes that close a frame, and compressed bytes that close a file."""

    frame: int = 1 << 20
    file: int = 256 << 20
    level: int = 3


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit that leaves the payload to the record it refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = " ".join((url or "").split())
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest_of(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Writes frames to one file and its seek table behind them."""

    def __init__(self, path: str, sizes: Sizes) -> None:
        store, inner = open_fs(path)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        self.path, self.sizes, self.out = path, sizes, store.open_output_stream(inner, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.written, self.records, self.size = 0, [], 0
        self.waiting: list[tuple[str | None, int, int]] = []

    def add(self, page_id: str | None, data: bytes) -> list[tuple]:
        """Add a record; returns the index rows of the frame that this fills, if it does."""
        self.waiting.append((page_id, self.size, len(data)))
        self.records.append(data)
        self.size += len(data)
        return self.end_frame() if self.size >= self.sizes.frame else []

    def end_frame(self) -> list[tuple]:
        if not self.records:
            return []
        packed = zstandard.ZstdCompressor(level=self.sizes.level).compress(b"".join(self.records))
        self.out.write(packed)
        rows = [(p, self.path, len(self.frames), self.written, len(packed), a, n) for p, a, n in self.waiting]
        self.frames.append((len(packed), self.size))
        self.written += len(packed)
        self.records, self.waiting, self.size = [], [], 0
        return rows

    def close(self) -> list[tuple]:
        rows = self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()
        return rows


def _index_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), *[pa.int64()] * 5]
    columns = list(zip(*rows, strict=True)) or [()] * 7
    names = [c.split()[0] for c in INDEX.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _write(folder: str, sizes: Sizes, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write this partition's records; a repeated attempt writes other files, and only indexed ones are read."""
        bundle, part = None, TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                bundle = bundle or BundleWriter(f"{folder}/{part:06d}-{uuid.uuid4().hex}.warc.zst", sizes)
                rows += bundle.add(page_id, record(page_id, url, (html or "").encode("utf-8", "replace"), refers_to, date))
                if bundle.written >= sizes.file:
                    rows += bundle.close()
                    bundle = None
            yield _index_rows(rows)
        if bundle:
            yield _index_rows(bundle.close())

    return write


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(id, digest, refers_to)`` of the pages whose payload a page with a larger id has too."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.filter(F.octet_length(html) >= least_bytes).select(F.col("page_id").alias("id"), F.sha1(html).alias("digest"))
    last = rows.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("first")).filter("first != refers_to")
    last = last.checkpoint()  # so that Spark can split a payload that very many pages have
    return rows.join(last.drop("first"), "digest").filter("id != refers_to").select("id", "digest", "refers_to").distinct()


def write_archives(
    pages: DataFrame, folder: str, least_bytes: int = 0, sizes: Sizes | None = None, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the index of all records.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest id is the
    response and the others revisit it. A null ``html`` is an empty payload. Rows that repeat an
    id with the same payload are alike, so all rows of the largest id are responses; a row
    without an id is a response that nothing refers to. ``date`` is the records' date.
    """
    known = revisits(pages, least_bytes)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html").join(
        known, (F.col("page_id") == F.col("id")) & (F.sha1(html) == F.col("digest")), "left"
    )
    text = [F.col("page_id").cast("string"), F.col("url").cast("string"), F.col("html"), F.col("refers_to").cast("string")]
    return rows.select(*text).mapInArrow(_write(folder, sizes or Sizes(), date), INDEX).checkpoint()


def seek_table(path: str) -> list[tuple[int, int, int]]:
    """``(start, compressed bytes, uncompressed bytes)`` of each frame of a bundle, from its last bytes."""
    store, inner = open_fs(path)
    with store.open_input_file(inner) as f:
        end = f.size()
        count, _, magic = struct.unpack("<IBI", f.read_at(9, end - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        sizes = struct.iter_unpack("<II", f.read_at(8 * count, end - 9 - 8 * count))
        frames, at = [], 0
        for packed, plain in sizes:
            frames.append((at, packed, plain))
            at += packed
    return frames


def read_record(entry: dict) -> bytes:
    """One record, from its row of the index; reads and unpacks its frame alone."""
    store, inner = open_fs(entry["file"])
    with store.open_input_file(inner) as f:
        frame = zstandard.ZstdDecompressor().decompress(f.read_at(entry["frame_bytes"], entry["frame_start"]))
    return frame[entry["start"] : entry["start"] + entry["bytes"]]


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in ``data``."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        head = {k.lower(): v for k, _, v in (x.partition(": ") for x in lines[1:])}
        size = int(head["content-length"])
        yield head, data[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    page_of = lambda urn: urn.removeprefix("<urn:page:").removesuffix(">") or None
    for batch in batches:
        for file, start, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            store, inner = open_fs(file)
            with store.open_input_file(inner) as f:
                frame = zstandard.ZstdDecompressor().decompress(f.read_at(size, start))
            rows = []
            for head, block in parse_records(frame):
                http, _, payload = block.partition(b"\r\n\r\n")
                length = int(http.rpartition(b"Content-Length: ")[2])
                said, revisit = head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"] == "revisit"
                if not revisit and (len(payload) != length or digest_of(payload) != said):
                    raise ValueError(f"damaged record {head['warc-record-id']} in {file}")
                refers_to = page_of(head["warc-refers-to"]) if revisit else None
                body = None if revisit else payload
                rows.append((page_of(head["warc-record-id"]), head["warc-target-uri"], body, length, said, head["warc-type"], refers_to))
            kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the indexed bundles, its payload checked against its digest; a revisit has no payload of its own."""
    frames = index.select("file", "frame_start", "frame_bytes").distinct()
    return frames.mapInArrow(
        _read,
        "page_id string, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to string",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and report each record as read back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    kind = dict(pages.dtypes)["page_id"]
    records = read_archives(write_archives(pages, new_run_dir(spark, "warc")))
    return records.select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )
