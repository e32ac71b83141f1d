"""Write pages to WARC 1.1 archives and read them back.

Each task writes one ``.warc.gz`` file with one gzip member per record, which allows random access
to a record by its offset. Tasks access the folder through ``pyarrow``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.batches import ddl_to_arrow_schema, to_utf8_bytes, slice_by_bytes
from loadloom.operators.skew import lookup
from loadloom.sources.folders import Folder
from loadloom.sources.scratch import stored

CAPTURE_DDL = (
    "page_id long, url string, timestamp string, record_id string, record_type string,"
    " payload_bytes long, payload_digest string, refers_to long,"
    " archive string, offset long, length long"
)
UNKNOWN_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 4
_READ_CHUNK_BYTES = 16 << 10
_CAPTURES_PER_BATCH = 4096


def write_archives(
    pages_df: DataFrame,
    folder: Folder,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 1000,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest page id is
    stored as a response and its duplicates as revisits. Rows tied on that id are all responses, and
    a null id sorts lowest. Null html becomes an empty payload, a null or empty URL becomes
    ``UNKNOWN_URL``, and a missing ``fetched_at`` defaults to the Unix epoch.

    The folder must be new or empty. Each file is written atomically, and a retried task overwrites
    its own output. Other columns are ignored, and empty partitions write no file. A very large page
    needs a few times its size in task memory.
    """
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    seconds = (
        F.lit(0)
        if fetched_at is None
        else F.coalesce(F.unix_seconds(fetched_at), F.lit(0))
    )
    utc_time = F.timestamp_add(
        "second", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    payload = to_utf8_bytes("html")
    records_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.concat(F.translate(utc_time.cast("string"), " ", "T"), F.lit("Z")).alias(
            "date"
        ),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        # SHA-1 collisions exist in the wild, so deduplicate on a second hash as well.
        F.xxhash64(payload).alias("checksum"),
    )
    originals_df = stored(
        records_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest", "checksum")
        .agg(
            F.max(F.struct("page_id", "url", "date")).alias("original"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
        .drop("n"),
        "originals",
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    counts_df = (
        lookup(records_df, originals_df, ["digest", "checksum"])
        .withColumn("original", F.when(is_revisit, F.col("original")))
        .mapInArrow(partial(_write_file, uri=folder.make().uri), "records long")
    )
    return counts_df.agg(F.sum("records")).first()[0] or 0


def read_captures(folder: Folder) -> DataFrame:
    """Return one ``CAPTURE_DDL`` row per response or revisit in the folder's ``.warc.gz`` files.

    Files are streamed. A response's size and SHA-1 are computed from its payload; a revisit's are
    read from its headers, which describe the original payload. A corrupt archive fails the job.
    Duplicate records each produce a row, and a folder without archives produces no rows.
    """
    files_df = folder.spark.read.load(
        folder.path, "binaryFile", pathGlobFilter="*.warc.gz"
    )
    names_df = files_df.select(F.substring_index("path", "/", -1).alias("archive"))
    scan = partial(_scan_files, uri=folder.uri, schema=ddl_to_arrow_schema(CAPTURE_DDL))
    return names_df.mapInArrow(scan, CAPTURE_DDL)


def read_payloads(captures_df: DataFrame, folder: Folder) -> DataFrame:
    """Return the ``page_id`` and ``payload`` of the given captures, reading each at its offset.

    A revisit has an empty payload; its content is stored with the page in ``refers_to``.
    Duplicate captures are read once per row, and other columns are ignored.
    """
    ddl = "page_id long, payload binary"
    locations_df = captures_df.select("page_id", "archive", "offset", "length")
    fetch = partial(_fetch_payloads, uri=folder.uri, schema=ddl_to_arrow_schema(ddl))
    return locations_df.mapInArrow(fetch, ddl)


def _write_file(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for row_slice in slice_by_bytes(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    fs, root = FileSystem.from_uri(uri)
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for page in chain([first_page], pages):
            archive.write(gzip.compress(_serialise_record(page), _GZIP_LEVEL, mtime=0))
            record_count += 1
    fs.move(temp_path, f"{root}/part-{TaskContext.get().partitionId():06d}.warc.gz")
    yield pa.record_batch({"records": [record_count]})


def _serialise_record(page: dict) -> bytes:
    original = page["original"]
    digest = page["digest"]
    http = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _serialise_headers("HTTP/1.1 200 OK", http) + (
        b"" if original else page["payload"]
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _escape_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-Id": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-Id": original["page_id"],
        }
    return _serialise_headers("WARC/1.1", warc_headers) + block + _HEADER_TERMINATOR


def _serialise_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _escape_target_uri(page: dict) -> str:
    """Percent-encode whitespace and non-ASCII characters so the URL is safe to use in a header."""
    return quote(page["url"] or UNKNOWN_URL, safe=string.punctuation)


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {page['date']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _scan_files(
    batches: Iterator[pa.RecordBatch], uri: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for name in (name for batch in batches for name in batch["archive"].to_pylist()):
        with fs.open_input_stream(
            f"{root}/{name}", None, buffer_size=1 << 20
        ) as archive:
            captures = (
                capture | {"archive": name, "offset": offset, "length": length}
                for offset, length, record in _iter_gzip_members(archive)
                if (capture := _parse_capture(record))
            )
            while capture_batch := list(islice(captures, _CAPTURES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(capture_batch, schema)


def _fetch_payloads(
    batches: Iterator[pa.RecordBatch], uri: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for location in (location for batch in batches for location in batch.to_pylist()):
        with fs.open_input_file(f"{root}/{location['archive']}") as archive:
            member = archive.read_at(location["length"], location["offset"])
        payload = _parse_record(gzip.decompress(member))[2]
        yield pa.RecordBatch.from_pylist([location | {"payload": payload}], schema)


def _iter_gzip_members(archive: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (chunk := buffer or archive.read(_READ_CHUNK_BYTES)):
                raise EOFError(
                    f"the archive breaks off in the record at offset {offset}"
                )
            parts.append(decompressor.decompress(chunk))
            buffer = decompressor.unused_data
            length += len(chunk) - len(buffer)
        yield offset, length, b"".join(parts)
        offset += length


def _parse_record(record: bytes) -> tuple[dict, dict, bytes]:
    """Parse a record into its WARC headers, HTTP headers and payload."""
    warc_head, _, body = record.partition(_HEADER_TERMINATOR)
    warc_headers = _fields(warc_head)
    http_head, _, payload = body[: int(warc_headers["content-length"])].partition(
        _HEADER_TERMINATOR
    )
    return warc_headers, _fields(http_head), payload


def _fields(head: bytes) -> dict[str, str]:
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _parse_capture(record: bytes) -> dict | None:
    warc_headers, http_headers, payload = _parse_record(record)
    if warc_headers["warc-type"] == "response":
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    elif warc_headers["warc-type"] == "revisit":
        size = _parse_optional_int(http_headers.get("content-length"))
        digest = base64.b32decode(
            warc_headers["warc-payload-digest"].removeprefix("sha1:")
        ).hex()
    else:
        return None
    return {
        "page_id": _parse_optional_int(warc_headers.get("page-id")),
        "url": warc_headers["warc-target-uri"],
        "timestamp": re.sub(r"\D", "", warc_headers["warc-date"])[:14],
        "record_id": warc_headers["warc-record-id"],
        "record_type": warc_headers["warc-type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_optional_int(warc_headers.get("refers-to-page-id")),
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
