"""Web archives as seekable Zstandard bundles.

Each task writes its pages as WARC 1.1 records into one ``.warc.zst`` file.  Records are
grouped into frames that decompress on their own; a seek table in a last, skippable frame
lists the frames' sizes.  An index maps each record id to file, frame and the offset inside
the frame, so one record is read by decompressing one frame.

Pages with equal payloads are stored once: that with the largest page_id as response, the
others as revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchguard.llm import frames
from matchguard.session import fresh_path, materialize

FRAME_BYTES = 1 << 20        # a frame ends with the record that reaches this size
MIN_PAYLOAD = 0              # smaller payloads are always stored
DATE = "2000-01-01T00:00:00Z"

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ID = "urn:page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, file string, frame_offset long, record_offset long, record_bytes long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder's URI, and the path in it."""
    if re.match(r"file:|/", path):
        return pafs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)
    return pafs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record.  A revisit has the HTTP header of the full payload, but no payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    name = lambda i: f"<{_ID}{'' if i is None else i}>"
    header = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", name(page_id)), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response")]
    if url is not None:
        header.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if revisit:
        header += [("WARC-Profile", _REVISIT), ("WARC-Refers-To", name(refers_to))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in header)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:] if line)


def parse(data: bytes, at: int) -> tuple[dict, int]:
    """The record at an offset of a frame, and where the next one begins."""
    start = data.index(b"\r\n\r\n", at) + 4
    fields = _fields(data[at:start - 4])
    end = start + int(fields["Content-Length"])
    body = data.index(b"\r\n\r\n", start) + 4
    number = lambda k: int(v) if (v := fields.get(k, "").removeprefix(f"<{_ID}").rstrip(">")) else None
    revisit = fields["WARC-Type"] == "revisit"
    payload = None if revisit else data[body:end]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if payload is not None and digest != _digest(payload):
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_bytes": int(_fields(data[start:body - 4])["Content-Length"]),
            "payload_digest": digest, "payload": payload}, end + 4


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """Skippable frame with compressed and full size of each frame, and its footer."""
    entries = b"".join(struct.pack("<II", *s) for s in sizes)
    return struct.pack("<II", _SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(sizes), 0, _SEEKABLE)


def frame_sizes(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Read a bundle's seek table from its end."""
    size = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != _SEEKABLE:
        raise ValueError("no seek table")
    entries = file.read_at(8 * count, size - 9 - 8 * count)
    return list(struct.iter_unpack("<II", entries))


def write(pages: DataFrame, folder: str, date: str = DATE) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as bundles; returns the index, one row per page.

    Null html is an empty payload.  Rows that share the largest page_id of a payload are all
    responses; a payload whose pages have no id is never revisited.  A task that is
    repeated writes a new file; the index names only files of tasks that succeeded.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("sha1", F.sha1("payload"))
    shared = (rows.where(F.length("payload") >= MIN_PAYLOAD).groupBy("sha1")
              .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null"))
    shared = frames.small(shared.select(F.unhex("sha1").alias("known"), "refers_to"))
    rows = rows.join(shared, F.unhex("sha1") == F.col("known"), "left").select("page_id", "url", "payload", "refers_to")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)
        name, sizes, at = f"{uuid.uuid4().hex}.warc.zst", [], 0
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=True)
        frame, held, index, out = bytearray(), [], [], None

        def close_frame() -> None:
            nonlocal at
            packed = compressor.compress(bytes(frame))
            out.write(packed)
            index.extend((page, name, at, *where) for page, *where in held)
            sizes.append((len(packed), len(frame)))
            at += len(packed)
            frame.clear()
            held.clear()

        def indexed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*index), (pa.int64(), pa.string(), *[pa.int64()] * 3))],
                [c.split()[0] for c in INDEX.split(", ")])
            index.clear()
            return batch

        for batch in batches:
            for page, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                revisit = refers_to is not None and page != refers_to
                data = record(page, url, payload, _digest(payload), refers_to, revisit, date)
                held.append((page, len(frame), len(data)))
                frame += data
                if len(frame) >= FRAME_BYTES:
                    close_frame()
            if index:
                yield indexed()
        if out:
            if held:
                close_frame()
            out.write(seek_table(sizes))
            out.close()
            if index:
                yield indexed()

    store, path = filesystem(folder)
    store.create_dir(path)
    return materialize(frames.map_batches(rows, bundle, INDEX))


def _records(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    columns = [c.split() for c in RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], kinds[t]) for c, t in columns], [c for c, _ in columns])


def _dealt(names: DataFrame) -> DataFrame:
    """Rows of file names over as many tasks; their few bytes would all end in one otherwise."""
    names = materialize(names)
    return names.repartition(max(1, names.select("file").distinct().count()))


def read(index: DataFrame, folder: str) -> DataFrame:
    """All records of the bundles that an index names, frame by frame; a task for each bundle."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_file(f"{path}/{name}") as file:
                    offset = 0
                    for packed, _ in frame_sizes(file):
                        data, at, rows = zstandard.decompress(file.read_at(packed, offset)), 0, []
                        while at < len(data):
                            row, at = parse(data, at)
                            rows.append(row)
                        yield _records(rows)
                        offset += packed

    return frames.map_batches(_dealt(index.select("file").distinct()), scan, RECORD)


def fetch(index: DataFrame, folder: str) -> DataFrame:
    """The records of the given index rows only; each frame they lie in is read once."""
    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/{row['file']}") as file:
                    file.seek(row["frame_offset"])
                    data = zstandard.ZstdDecompressor().stream_reader(file).read(max(row["ends"]))
                yield _records([parse(data, at)[0] for at in row["offsets"]])

    wanted = index.groupBy("file", "frame_offset").agg(
        F.collect_list("record_offset").alias("offsets"),
        F.collect_list(F.col("record_offset") + F.col("record_bytes")).alias("ends"))
    return frames.map_batches(_dealt(wanted), seek, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read the archives back: size, digest and record type of each."""
    folder = fresh_path(spark, "warc")
    index = write(frames.table(spark, data_dir, "pages"), folder)
    return read(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
