"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames of about a megabyte that are compressed on their own. A bundle ends with
a seek table, the skippable frame of the public seekable format, which says where each frame starts. An
index maps each record to its frame and its place in it, so a reader decompresses one frame to get one
record. Any Zstandard tool can decompress a whole bundle.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsereduce.llm.files import new_file, new_name, opened
from sparsereduce.llm.tables import stored
from sparsereduce.session import ship_package

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
#: Pages with shorter payloads are always written in full.
LEAST_REVISIT = 1000
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
DATE = "2000-01-01T00:00:00Z"
INDEX = "record long, file string, frame int, start long, size long"


def record(
    page: int | None, url: str | None, payload: bytes, digest: str, original: int | None, revisit: bool, date: str
) -> bytes:
    """One WARC/1.1 record. A revisit has the headers of the response and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += [
            f"WARC-Refers-To: <urn:page:{original}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """The parts of a record; the payload's digest and length are worked out anew from a response."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    ids = {k: fields.get(k, "").removeprefix("<urn:page:").removesuffix(">") for k in ("WARC-Record-ID", "WARC-Refers-To")}
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    length = int(http.rpartition(b"Content-Length: ")[2])
    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (length, digest):
        raise ValueError(f"record {ids['WARC-Record-ID']} is damaged")
    return {
        "page": int(ids["WARC-Record-ID"]) if ids["WARC-Record-ID"] else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": int(ids["WARC-Refers-To"]) if ids["WARC-Refers-To"] else None,
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames of the given (compressed, plain) sizes."""
    entries = b"".join(struct.pack("<II", *frame) for frame in frames)
    return struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, SEEKABLE)


def frame_starts(source) -> list[int]:
    """Where the frames of a bundle start, and where the last one ends, from its seek table."""
    source.seek(source.size() - 9)
    count, flags, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    width = 12 if flags & 128 else 8
    source.seek(source.size() - 9 - width * count)
    table, starts = source.read(width * count), [0]
    for i in range(count):
        starts.append(starts[-1] + struct.unpack_from("<I", table, i * width)[0])
    return starts


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", date: str = DATE
) -> DataFrame:
    """Write a WARC record for every page and return the index of records.

    Of pages with equal payloads of at least 1,000 bytes, the one with the largest ``key`` is written as
    a response; the others revisit it. Only payloads that occur more than once take part in the join,
    with one row each, however many pages share them. A null page has an empty payload; a row with a null
    key never stands for others; repeated rows of the largest key are all responses.
    """
    ship_package(pages.sparkSession)
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    told = pages.select(
        F.col(key).cast("long").alias("page"), F.col(url).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    shared = stored(
        told.where((F.octet_length("payload") >= LEAST_REVISIT) & F.col("page").isNotNull())
        .groupBy("digest").agg(F.max("page").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared-payloads",
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        rows = (row for batch in batches for row in zip(*(batch.column(c) for c in ("page", "url", "payload", "digest", "original"))))
        row = next(rows, None)
        while row is not None:
            name, frames, written = new_name(folder, ".warc.zst"), [], 0
            with new_file(name) as out:
                while row is not None and written < BUNDLE_BYTES:
                    held, size, index = [], 0, []
                    while row is not None and (size < FRAME_BYTES or not held):
                        page, link, data, digest, original = (x.as_py() for x in row)
                        revisit = original is not None and page != original
                        made = record(page, link, data, digest, original, revisit, date)
                        index.append({"record": page, "file": name, "frame": len(frames), "start": size, "size": len(made)})
                        held.append(made)
                        size += len(made)
                        row = next(rows, None)
                    frame = press.compress(b"".join(held))
                    out.write(frame)
                    frames.append((len(frame), size))
                    written += len(frame)
                    yield pa.RecordBatch.from_pylist(index, schema)
                out.write(seek_table(frames))

    schema = pa.schema([("record", pa.int64()), ("file", pa.string()), ("frame", pa.int32()), ("start", pa.int64()), ("size", pa.int64())])
    return stored(told.join(shared, "digest", "left").mapInArrow(write, INDEX), "archive-index")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records that an index lists, each frame once.

    Returns page, url, record_type, refers_to, payload_bytes, payload_digest and, if wanted, the payload of
    responses. Any subset of an index will do. A response that doesn't match its digest is an error.
    """
    ship_package(index.sparkSession)
    schema = [("page", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
              ("payload_bytes", pa.int64()), ("payload_digest", pa.string())] + [("payload", pa.binary())] * payloads
    columns = "page long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpress, name, number, starts, frame = zstandard.ZstdDecompressor(), None, None, [], b""
        for batch in batches:
            out = []
            for file, nr, start, size in zip(*(batch.column(c).to_pylist() for c in ("file", "frame", "start", "size"))):
                if (file, nr) != (name, number):
                    with opened(file) as source:
                        starts = starts if file == name else frame_starts(source)
                        source.seek(starts[nr])
                        frame = unpress.decompressobj().decompress(source.read(starts[nr + 1] - starts[nr]))
                    name, number = file, nr
                out.append(parsed(frame[start : start + size]))
                if len(out) == 500:
                    yield pa.RecordBatch.from_pylist(out, pa.schema(schema))
                    out = []
            if out:
                yield pa.RecordBatch.from_pylist(out, pa.schema(schema))

    return (
        index.repartition("file", "frame").sortWithinPartitions("file", "frame", "start")
        .mapInArrow(read, columns + ", payload binary" * payloads)
    )


def records_of(spark: SparkSession, index: DataFrame, pages: DataFrame) -> DataFrame:
    """The records of chosen pages, one column ``page``; only their frames are decompressed."""
    return read_records(index.join(pages, index["record"] == pages["page"], "left_semi"))
