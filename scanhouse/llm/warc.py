"""Web archives in seekable Zstandard bundles.

A bundle is a WARC file cut into groups of records, each compressed as a frame of
its own, with a seek table as its last frame. Any Zstandard tool can unpack it
whole. A reader that knows a record's frame and offset unpacks that frame alone:
the index maps every record identifier to its bundle, frame and offset within it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanhouse.llm.frames import read_table
from scanhouse.session import checkpoint, work_dir

#: Bytes of records that share a frame; a longer record has its own.
FRAME = 1 << 20
#: Frames that one task reads back.
FRAMES_PER_READ = 16
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "record_id string, bundle string, frame int, offset bigint, length bigint"


def record_uri(page_id: int | None) -> str:
    """A URN that holds the page's number: a UUID of version 8, whose other bits are free to use."""
    number = 0 if page_id is None else page_id % (1 << 64)
    high = (page_id is None) << 2 | number >> 62
    return f"<urn:uuid:{uuid.UUID(int=8 << 76 | high << 64 | 2 << 62 | number & (1 << 62) - 1)}>"


def page_of(uri: str) -> int | None:
    bits = uuid.UUID(uri.strip("<>").removeprefix("urn:uuid:")).int
    number = (bits >> 64 & 3) << 62 | bits & (1 << 62) - 1
    return None if bits >> 66 & 1 else number - (1 << 64) * (number >> 63)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, is_revisit: bool, date: str) -> bytes:
    """A response record with its payload, or a revisit record that names the response instead."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}", f"WARC-Record-ID: {record_uri(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    lines.append(f"WARC-Payload-Digest: sha1:{digest}")
    if is_revisit:
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: {record_uri(refers_to)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Writes records to a seekable bundle; ``add`` returns frame, offset and length of each."""

    def __init__(self, out: BinaryIO) -> None:
        self.out, self.frames, self.waiting = out, [], bytearray()

    def add(self, data: bytes) -> tuple[int, int, int]:
        if self.waiting and len(self.waiting) + len(data) > FRAME:
            self.end_frame()
        at = len(self.frames), len(self.waiting), len(data)
        self.waiting += data
        return at

    def end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.waiting))
        self.out.write(packed)
        self.frames.append((len(packed), len(self.waiting)))
        self.waiting.clear()

    def close(self) -> None:
        if self.waiting:
            self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


def seek_table(file: BinaryIO, size: int) -> list[tuple[int, int, int]]:
    """(position, packed size, size) of every frame of a bundle of ``size`` bytes."""
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 8 * count)
    table, frames, at = file.read(8 * count), [], 0
    for packed, full in struct.iter_unpack("<II", table):
        frames.append((at, packed, full))
        at += packed
    return frames


def unpack(file: BinaryIO, at: int, packed: int, size: int) -> bytes:
    file.seek(at)
    return zstandard.ZstdDecompressor().decompress(file.read(packed), max_output_size=max(size, 1))


def records_in(frame: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an unpacked frame."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        yield fields, frame[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


def write_bundles(
    df: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record per row into bundles in ``folder``, and return their index.

    Of rows whose payloads are equal and have ``min_revisit_bytes`` or more, that with
    the smallest id is a response and the others revisit it; repeated rows with that id
    are all responses. A NULL payload is an empty one; a NULL url gives no
    target; a row with a NULL id revisits nothing. ``date`` stamps the records.

    ``folder`` is a URI that pyarrow and Spark both reach. Each task attempt writes a
    file of its own, and the index lists only those of attempts that succeeded, so
    lost executors leave unlisted files but never double records.
    """
    sha1 = F.sha1(F.coalesce(F.col(html_col), F.lit("")).cast("binary"))
    pages = df.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                      F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"), sha1.alias("sha1"))
    keys = checkpoint(pages.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1").select("sha1", "first"))
    marked = pages.join(keys, "sha1", "left").withColumn("is_revisit", F.col("page_id") > F.col("first"))
    where = folder.rstrip("/")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(where)
        store.create_dir(path, recursive=True)
        name, writer = f"{uuid.uuid4()}.warc.zst", None
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                writer = writer or BundleWriter(store.open_output_stream(f"{path}/{name}", compression=None))
                digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                data = record(row["page_id"], row["url"], row["payload"], digest, row["first"], bool(row["is_revisit"]), date)
                index.append((record_uri(row["page_id"]), f"{where}/{name}", *writer.add(data)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in index], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                ["record_id", "bundle", "frame", "offset", "length"])
        if writer:
            writer.close()

    columns = ["page_id", "url", "payload", "sha1", "first", "is_revisit"]
    index_path = f"{where}/index"
    marked.select(*columns).mapInArrow(written, INDEX).write.parquet(index_path)
    return df.sparkSession.read.parquet(index_path)


def read_bundles(index: DataFrame) -> DataFrame:
    """All records of the bundles that an index lists, parsed: page_id, record_type, refers_to, payload_bytes, payload_digest, url.

    Frames are found by the bundles' own seek tables. Size and digest of a response
    are taken from its payload, which must match the digest in its header; those of a
    revisit are what it says of the response's payload.
    """
    frames = index.groupBy("bundle").agg(F.max("frame").alias("last")).select(
        "bundle", F.explode(F.sequence(F.lit(0), F.col("last"), F.lit(FRAMES_PER_READ))).alias("first"))
    # The rows are few and small, but each stands for much reading: a stated number of tasks isn't merged.
    frames = frames.repartition(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), "bundle", "first")

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(part["bundle"])
                with store.open_input_file(path) as file:
                    for frame in seek_table(file, file.size())[part["first"] : part["first"] + FRAMES_PER_READ]:
                        rows = [_summary(fields, block) for fields, block in records_in(unpack(file, *frame))]
                        yield pa.RecordBatch.from_pylist(rows, SUMMARY)

    return frames.mapInArrow(
        parsed, "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, url string")


SUMMARY = pa.schema([
    ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("url", pa.string())])


def _summary(fields: dict[str, str], block: bytes) -> dict:
    http, payload = block.split(b"\r\n\r\n", 1)
    digest, revisited = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields.get("WARC-Refers-To")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    if revisited is None and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {"page_id": page_of(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"], "url": fields.get("WARC-Target-URI"),
            "refers_to": page_of(revisited) if revisited else None, "payload_bytes": size, "payload_digest": digest}


def read_record(index: DataFrame, page_id: int) -> tuple[dict[str, str], bytes] | None:
    """Header fields and block of one page's record, by unpacking its frame alone."""
    found = index.filter(F.col("record_id") == record_uri(page_id)).first()
    if found is None:
        return None
    store, path = fs.FileSystem.from_uri(found["bundle"])
    with store.open_input_file(path) as file:
        frame = unpack(file, *seek_table(file, file.size())[found["frame"]])
    return next(records_in(frame[found["offset"] : found["offset"] + found["length"]]))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in a new folder under the session's shared one, and report what the archives hold."""
    index = write_bundles(read_table(spark, folder, "pages"), f"{work_dir(spark)}/archives/{uuid.uuid4()}")
    return read_bundles(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
