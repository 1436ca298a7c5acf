"""Web archives: one Zstandard frame per WARC record, with a shared dictionary in a leading skippable frame.

The reader loads the dictionary, decodes frame by frame and checks each record's version line, headers,
lengths and digest. The writer makes such archives from pages; a payload that several pages share is stored
once, and the other records refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemart.session import scratch_path

DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
SKIPPABLE = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18", re.S)
FRAME = b"\x28\xb5\x2f\xfd"
# Spark's text writer puts a separator after each row; an empty skippable frame means nothing to a decoder.
EMPTY_FRAME = "\x50\x2a\x4d\x18\0\0\0\0"
ARCHIVE_BYTES = 16_000_000  # before compression
DICTIONARY_BYTES, DICTIONARY_RECORDS = 32_768, 200


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record (without the payload) if ``refers_to`` is given."""
    clean = lambda value: re.sub(r"[\r\n]+", " ", value)
    body = payload if refers_to is None else b""
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        *([] if page_id is None else [f"WARC-Record-ID: <urn:page:{page_id}>"]),
        *([] if url is None else [f"WARC-Target-URI: {clean(url)}"]),
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"X-Payload-Length: {len(payload)}",
        *([] if refers_to is None else [f"WARC-Refers-To: <urn:page:{refers_to}>"]),
        f"Content-Length: {len(body)}",
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """An archive of the given records, with a dictionary learned from the first of them."""
    try:
        shared = zstandard.train_dictionary(DICTIONARY_BYTES, records[:DICTIONARY_RECORDS], k=256, d=8)
    except zstandard.ZstdError:  # too little to learn from
        shared = None
    head = b"" if shared is None else DICTIONARY_FRAME + len(shared.as_bytes()).to_bytes(4, "little") + shared.as_bytes()
    compress = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True).compress
    return head + b"".join(map(compress, records))


def frame_end(data: memoryview, start: int) -> int:
    """Where the frame that begins at ``start`` ends, from its header and block headers."""
    at = start + zstandard.frame_header_size(data[start : start + 18])
    last = False
    while not last:
        header = int.from_bytes(data[at : at + 3], "little")
        if at + 3 > len(data):
            raise ValueError("archive ends inside a frame")
        last, kind, size = header & 1, header >> 1 & 3, header >> 3
        at += 3 + (1 if kind == 1 else size)
    at += 4 * zstandard.get_frame_parameters(data[start : start + 18]).has_checksum
    if at > len(data):
        raise ValueError("archive ends inside a frame")
    return at


def frames(data: bytes) -> Iterator[bytes]:
    """The decoded content of every frame of an archive."""
    view, at, decode = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic = bytes(view[at : at + 4])
        if SKIPPABLE.fullmatch(magic):
            end = at + 8 + int.from_bytes(view[at + 4 : at + 8], "little")
            if magic == DICTIONARY_FRAME and at == 0:
                content = bytes(view[8:end])
                content = decode.decompress(content) if content.startswith(FRAME) else content
                decode = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        elif magic == FRAME:
            end = frame_end(view, at)
            yield decode.decompressobj().decompress(view[at:end])
        else:
            raise ValueError(f"no frame at byte {at}")
        at = end


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and content of one record; ValueError if it isn't well formed."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not found or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError("not a WARC record")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not name.strip():
            raise ValueError(f"not a header: {line!r}")
        headers[name.strip().lower()] = value.strip()
    length = int(headers["content-length"]) if headers.get("content-length", "").isdigit() else -1
    if length < 0 or rest[length:] != b"\r\n\r\n":
        raise ValueError("the record's length is not its Content-Length")
    content = rest[:length]
    if headers.get("warc-type") == "response" and headers.get("warc-payload-digest", "").removeprefix("sha1:") != digest(content):
        raise ValueError("the payload doesn't match its digest")
    return headers, content


RECORD = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("error", pa.string()),
])


def _read(with_payload: bool) -> Callable:
    number = lambda value: int(value.rpartition(":")[2].rstrip(">")) if value else None

    def rows(data: bytes) -> Iterator[tuple]:
        try:
            for frame in frames(data):
                try:
                    h, content = parse(frame)
                    size = h.get("x-payload-length", len(content))
                    yield (number(h.get("warc-record-id")), h.get("warc-target-uri"), h.get("warc-type"), int(size),
                           h.get("warc-payload-digest", "").removeprefix("sha1:"), number(h.get("warc-refers-to")), content if with_payload else None, None)
                except ValueError as problem:
                    yield (*[None] * 7, str(problem))
        except (ValueError, zstandard.ZstdError) as problem:  # nothing after it can be found
            yield (*[None] * 7, str(problem))

    def some(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), RECORD.types, strict=True)], schema=RECORD)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for data in batch.column(0):
                for row in rows(data.as_py()):  # an archive's records together may not fit in memory
                    found.append(row)
                    size += len(row[6] or b"")
                    if len(found) == 1000 or size >= ARCHIVE_BYTES:
                        yield some(found)
                        found, size = [], 0
        if found:
            yield some(found)

    return task


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """A row per record of the archives in ``files.content``.

    A malformed record, or the rest of an archive after a broken frame, gives one row with only ``error``.
    """
    kinds = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary, error string"
    return files.select("content").mapInArrow(_read(with_payload), kinds)


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    make = lambda records: pa.RecordBatch.from_arrays([pa.array([archive(records)], pa.binary())], names=["archive"])
    records, size = [], 0
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            page_id, url, html, refers_to = (v.as_py() for v in row)
            records.append(record(page_id, url, (html or "").encode(), refers_to))
            size += len(records[-1])
            if size >= ARCHIVE_BYTES:
                yield make(records)
                records, size = [], 0
    if records:
        yield make(records)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html; NULL html: empty) to archives of about 16 MB before compression.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the largest id is a
    response and the others are revisits of it.
    """
    body = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.sha1(body.cast("binary")).alias("sha1"), F.octet_length(body).alias("size"))
    first = rows.where(F.col("size") >= min_revisit_bytes).groupBy("sha1").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    shared = first.where("n > 1").select("sha1", "first")  # most payloads are unique
    refers_to = F.when((F.col("size") >= min_revisit_bytes) & (F.col("first") != F.col("page_id")), F.col("first"))
    joined = rows.join(shared, "sha1", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
    # Spark's text writer is the one that reaches every shared file system; it writes the bytes as they are
    archives = joined.mapInArrow(_write, "archive binary").select(F.col("archive").cast("string").alias("value"))
    archives.write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).text(folder)


def round_trip(pages: DataFrame, with_payload: bool = True) -> DataFrame:
    """Archive ``pages`` in a new shared folder and read them back."""
    folder = scratch_path(pages.sparkSession, "warc")
    write_archives(pages, folder)
    files = pages.sparkSession.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return read_archives(files, with_payload)
