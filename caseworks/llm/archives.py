"""WARC archives in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each with a group of whole
records, and ends in a seek table as the Zstandard seekable format lays down.
An index maps every record to its bundle, frame and offset in the frame, so a
reader decompresses one frame to get a record. Pages with equal content share
one payload: the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 20
FRAMES_PER_TASK = 32
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, bundle string, frame int, offset long"
_PAGES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def _identifier(page) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page(identifier: str) -> int | None:
    number = identifier.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page: int | None, url: str | None, payload: bytes | None, size: int, sha1: str, first: int | None, date: str) -> bytes:
    """One WARC record. A revisit has no payload and names the page that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if payload is not None else "revisit",
        "WARC-Record-ID": _identifier(page),
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "Content-Length": len(http) + len(payload or b""),
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="".join(map(chr, range(33, 127))))
    if payload is None:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _identifier(first)}
    fields = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"".join([b"WARC/1.1\r\n", fields.encode(), b"\r\n", http, payload or b"", b"\r\n\r\n"])


def parse(data: bytes, offset: int = 0) -> tuple[tuple, int]:
    """The record at ``offset`` as a row of ``_PAGES``, and where the next starts."""
    head_end = data.index(b"\r\n\r\n", offset)
    head = dict(line.split(": ", 1) for line in data[offset:head_end].decode().split("\r\n")[1:])
    start = head_end + 4
    end = start + int(head["Content-Length"])
    http, _, payload = data[start:end].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (size != len(payload) or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of record {head['WARC-Record-ID']} is damaged")
    first = _page(head["WARC-Refers-To"]) if kind == "revisit" else None
    content = payload if kind == "response" else None
    return (_page(head["WARC-Record-ID"]), size, digest, kind, first, head.get("WARC-Target-URI"), content), end + 4


class BundleWriter:
    """Writes records to a binary stream, a frame for about ``frame_bytes`` of them."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES):
        import zstandard

        self._stream, self._limit = stream, frame_bytes
        self._compress = zstandard.ZstdCompressor(level=3).compress
        self._waiting: list[bytes] = []
        self._size, self._frames = 0, []

    def add(self, data: bytes) -> tuple[int, int]:
        """The frame of the record and its offset there."""
        place = len(self._frames), self._size
        self._waiting.append(data)
        self._size += len(data)
        if self._size >= self._limit:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        frame = self._compress(b"".join(self._waiting))
        self._stream.write(frame)
        self._frames.append((len(frame), self._size))
        self._waiting, self._size = [], 0

    def close(self) -> None:
        if self._waiting:
            self._end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self._frames)
        table += struct.pack("<IBI", len(self._frames), 0, _SEEKABLE)
        self._stream.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self._stream.close()


def frame_sizes(file) -> list[tuple[int, int]]:
    """Compressed and full size of each frame, from the table at a bundle's end."""
    end = file.size()
    file.seek(end - 9)
    count, flags, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE or flags:
        raise ValueError("the file doesn't end in a seek table without checksums")
    file.seek(end - 9 - 8 * count)
    return list(struct.iter_unpack("<II", file.read(8 * count)))


def read_frame(file, number: int) -> bytes:
    """The records of one frame, without reading the others."""
    import zstandard

    sizes = frame_sizes(file)
    file.seek(sum(size for size, _ in sizes[:number]))
    return zstandard.ZstdDecompressor().decompress(file.read(sizes[number][0]), max_output_size=sizes[number][1])


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Writes a record for every row of ``pages`` and returns the index:
    ``page_id``, ``bundle``, ``frame`` and ``offset``.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty
    payload. Of rows with equal payloads of ``min_revisit_bytes`` or more, those
    with the smallest id are responses and the others revisit it. Rows with a
    null id are responses. ``folder`` is a path or URI that all executors see.
    The index is written to ``folder/index``; a bundle that it doesn't name was
    left by a task that failed and is never read.
    """
    from pyarrow.fs import FileSystem

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1("html")).withColumn("size", F.octet_length("html"))
    shared = rows.where(F.col("size") >= min_revisit_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(shared.where("n > 1").select("sha1", "first"), "sha1", "left")
    revisits = (F.col("page_id") > F.col("first")) & (F.col("size") >= min_revisit_bytes)
    rows = rows.withColumn("first", F.when(revisits, F.col("first")))
    rows = rows.withColumn("html", F.when(F.col("first").isNull(), F.col("html")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        bundle, writer = f"{uuid.uuid4().hex}.warc.zst", None
        for batch in batches:
            index = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if writer is None:
                    system.create_dir(path, recursive=True)
                    writer = BundleWriter(system.open_output_stream(f"{path}/{bundle}", compression=None))
                page, url, html, size, sha1, first = row
                payload = None if html is None else html.encode()
                index.append((page, bundle, *writer.add(record(page, url, payload, size, sha1, first, date))))
            if index:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*index), (pa.int64(), pa.string(), pa.int32(), pa.int64()))],
                    names=["page_id", "bundle", "frame", "offset"],
                )
        if writer is not None:
            writer.close()

    rows.select("page_id", "url", "html", "size", "sha1", "first").mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every record that ``index`` names, a frame at a time: its page, the size
    and base32 SHA-1 of its full payload, its type, the page that it refers to,
    its URL and its payload (null for a revisit)."""
    from pyarrow.fs import FileSystem

    frames = index.groupBy("bundle", "frame").agg(F.sort_array(F.collect_list("offset")).alias("offsets"))
    # The index is far smaller than what it points at, so tasks are dealt by frames.
    tasks = -(-index.select("bundle", "frame").distinct().count() // FRAMES_PER_TASK)
    frames = frames.repartition(max(1, tasks), "bundle", "frame")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        names = [part.split()[0] for part in _PAGES.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for bundle, frame, offsets in zip(*(column.to_pylist() for column in batch.columns)):
                with system.open_input_file(f"{path}/{bundle}") as file:
                    data = read_frame(file, frame)
                rows = [parse(data, offset)[0] for offset in offsets]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return frames.mapInArrow(read, _PAGES)
