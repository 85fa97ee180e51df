"""Web archives as seekable Zstandard bundles.

A bundle holds WARC records in groups, each compressed as a frame of its own, and
ends with a seek table: a skippable frame that lists the frames' sizes, so any
decoder reads the whole bundle and a seeking one reads a single frame.  The index
maps each record to its bundle, frame and place in the frame.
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
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm.tables import keep
from linepulse.session import run_dir

#: The public seekable format: a skippable frame's magic, and the footer's.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES = 512 * 1024
BUNDLE_BYTES = 64 * 1024 * 1024
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_ID = "tag:linepulse.example,2025:page:"
INDEX = "page_id long, path string, frame int, start long, length long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 revisit: bool, written: str) -> bytes:
    """One WARC record; a revisit names the record that holds its payload."""
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {written}", f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}", f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{RECORD_ID}{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, start: int = 0) -> tuple[dict, int]:
    """The record at ``start``, and where the next one begins.

    A response's digest is worked out from its payload and must agree with its header.
    """
    head_end = data.index(b"\r\n\r\n", start)
    fields = dict(line.split(": ", 1) for line in data[start:head_end].decode().split("\r\n")[1:])
    end = head_end + 4 + int(fields["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    payload = None
    if fields["WARC-Type"] == "response":
        payload = data[head_end + 4 + len(HTTP_HEAD): end]
        if hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        number = fields.get(name, "<>").strip("<>").removeprefix(RECORD_ID)
        return int(number) if number else None

    return {"page_id": page("WARC-Record-ID"), "payload_bytes": int(fields["X-Payload-Length"]), "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload": payload}, end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that lists each frame's compressed and plain size."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return (struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries
            + struct.pack("<IBI", len(frames), 0, SEEKABLE))


def read_seek_table(bundle: pa.NativeFile) -> list[tuple[int, int, int]]:
    """Offset, compressed and plain size of each frame, from the end of a bundle."""
    size = bundle.size()
    bundle.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", bundle.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    bundle.seek(size - 9 - 8 * count)
    sizes, frames, at = list(struct.iter_unpack("<II", bundle.read(8 * count))), [], 0
    for packed, plain in sizes:
        frames.append((at, packed, plain))
        at += packed
    return frames


def read_frame(bundle: pa.NativeFile, frame: tuple[int, int, int]) -> bytes:
    bundle.seek(frame[0])
    return zstandard.ZstdDecompressor().decompress(bundle.read(frame[1]), max_output_size=frame[2])


def read_record(path: str, frame: int, start: int) -> dict:
    """One record by its index entry, reading the seek table and one frame."""
    system, name = FileSystem.from_uri(path)
    with system.open_input_file(name) as bundle:
        return parse_record(read_frame(bundle, read_seek_table(bundle)[frame]), start)[0]


def _writer(folder: str, written: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = FileSystem.from_uri(folder)
        pages = (page for batch in batches for part in (batch.slice(i, 200) for i in range(0, len(batch), 200))
                 for page in part.to_pylist())
        page = next(pages, None)
        while page is not None:
            # A new name for every attempt: an interrupted one leaves a file that no index names.
            name = f"{uuid.uuid4().hex}.warc.zst"
            entries, frames, size = [], [], 0
            with system.open_output_stream(f"{base}/{name}", compression=None) as out:
                while page is not None and size < BUNDLE_BYTES:
                    frame = bytearray()
                    while page is not None and len(frame) < FRAME_BYTES:
                        payload = (page["html"] or "").encode()
                        record = record_bytes(page["page_id"], page["url"], payload, page["digest"], page["original"],
                                              page["original"] is not None, written)
                        entries.append((page["page_id"], f"{folder}/{name}", len(frames), len(frame), len(record)))
                        frame += record
                        page = next(pages, None)
                    packed = zstandard.ZstdCompressor(level=3).compress(bytes(frame))
                    out.write(packed)
                    frames.append((len(packed), len(frame)))
                    size += len(packed)
                out.write(seek_table(frames))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*entries), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                ["page_id", "path", "frame", "start", "length"])
    return run


def write_archives(pages: DataFrame, min_revisit: int = 1000, written: datetime | None = None) -> DataFrame:
    """Write one record per page into bundles in the shared folder; returns their stored index.

    ``pages`` has ``page_id, url, html``.  Of pages with the same payload of at least
    ``min_revisit`` bytes, the one with the largest ``page_id`` holds it as a response
    and the others revisit it; smaller payloads are all responses.  The index has
    ``page_id, path, frame, start, length``: the bundle, the frame's number in it, and the
    record's place in the frame.

    Null html is an empty payload; a null url becomes ``about:blank``; pages without id
    are never referred to; rows that repeat the largest id are all responses.  An
    empty table writes nothing.  Bundles are cut at about 64 MB, frames at 512 KB; a
    longer page has a frame of its own.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digested = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    repeated = keep(digested.where(F.col("size") >= min_revisit).groupBy("digest")
                    .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
                    .where("pages > 1").select("digest", "original"), "warc-repeated")
    ready = digested.join(repeated, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")).alias("original"))
    folder = run_dir(spark, "warc")
    system, base = FileSystem.from_uri(folder)
    system.create_dir(base, recursive=True)
    stamp = (written or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return keep(ready.mapInArrow(_writer(folder, stamp), INDEX), "warc-index")


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    for batch in batches:
        for path in batch["path"].to_pylist():
            system, name = FileSystem.from_uri(path)
            with system.open_input_file(name) as bundle:
                for frame in read_seek_table(bundle):
                    data, at, records = read_frame(bundle, frame), 0, []
                    while at < len(data):
                        record, at = parse_record(data, at)
                        records.append(record)
                    yield pa.RecordBatch.from_pylist(records, schema)


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the bundles that an index names, one row each.

    Returns ``page_id, payload_bytes, payload_digest`` (hexadecimal SHA-1 of the full
    payload), ``record_type, refers_to`` (of revisits) and ``payload`` (of responses).
    Each bundle is read by a task of its own.
    """
    bundles = index.select("path").distinct()
    return bundles.repartition(max(1, bundles.count())).mapInArrow(_reader, RECORDS)
