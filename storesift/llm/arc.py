"""Reader for ARC files, the web archive format that preceded WARC.

An ARC file is a sequence of records: a header line, as many bytes as that line declares, and a
line feed. The first record describes the file, and its version determines the fields of the rest.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Header fields that follow the URL, by ARC version.
HEADER_FIELDS = {
    1: ("ip_address", "date", "content_type", "length"),
    2: (
        *("ip_address", "date", "content_type", "result_code", "checksum"),
        *("location", "stated_offset", "filename", "length"),
    ),
}
BATCH_BYTES = 4 << 20
CORRUPT_ARCHIVE_ERRORS = (ValueError, OSError, EOFError, zlib.error)

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "version": pa.int32(),
        "url": pa.string(),
        "ip_address": pa.string(),
        "date": pa.string(),
        "content_type": pa.string(),
        "result_code": pa.string(),
        "checksum": pa.string(),
        "location": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")


def read_arc(archives_df: DataFrame) -> DataFrame:
    """Parse archives, given as `path` and `content`, into one row per captured record.

    The input matches Spark's `binaryFile` source. Archives may be plain or gzipped, version 1 or
    2, or a concatenation of these. Each row has the record's `path`, uncompressed `offset` and
    header fields (null for `-`), with its bytes split into `http_head` (empty unless HTTP) and
    `payload`. `captured_at` is the date in ISO format; partial dates are padded.

    Corrupt input never fails the job. An invalid header, date or length is reported in `problem`,
    and parsing resumes at the next valid header. A null or empty archive yields no records.
    """
    records_df = parse_archives(archives_df, _iter_records, _RECORD_SCHEMA)
    padded_date = F.concat(
        "date", F.substr(F.lit("00000101000000"), F.length("date") + 1)
    )
    iso_date = F.regexp_replace(
        padded_date, r"^(....)(..)(..)(..)(..)(..).*", "$1-$2-$3T$4:$5:$6Z"
    )
    is_valid = iso_date.try_cast("timestamp").isNotNull()
    problem = F.coalesce("problem", F.when(~is_valid, "impossible date"))
    return records_df.withColumns(
        {"captured_at": F.when(is_valid, iso_date), "problem": problem}
    ).drop("date")


def parse_archives(
    archives_df: DataFrame,
    parser: Callable[[BinaryIO], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each plain or gzipped archive through `parser` into size-bounded batches.

    An archive that cannot be fully read yields a final row with only `path` and `problem`.
    """

    def parse_archive(path: str, content: bytes) -> Iterator[dict]:
        stream = io.BytesIO(content)
        try:
            for record in parser(
                gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream
            ):
                yield record | {"path": path}
        except CORRUPT_ARCHIVE_ERRORS as error:
            yield {"path": path, "problem": f"unreadable archive: {error}"}

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                for row in parse_archive(path.as_py(), content.as_py() or b""):
                    rows.append(row)
                    buffered_bytes += 1024 + len(row.get("payload", b""))
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return archives_df.select("path", "content").mapInArrow(
        parse_partition, from_arrow_schema(schema)
    )


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot over-allocate memory."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> dict[str, bytes]:
    """Split a block into `http_head`, including its trailing blank line, and `payload`."""
    header_end = _HTTP_HEADER_END.search(block) if block.startswith(b"HTTP/") else None
    payload_start = header_end.end() if header_end else 0
    return {"http_head": block[:payload_start], "payload": block[payload_start:]}


def _iter_records(stream: BinaryIO) -> Iterator[dict]:
    version, position, in_sync = 1, 0, True
    while line := stream.readline():
        offset, position = position, position + len(line)
        if line.isspace():
            continue
        is_file_header = line.startswith(b"filedesc:")
        header = (
            _parse_header(line, 2) or _parse_header(line, 1)
            if is_file_header
            else _parse_header(line, version)
        )
        if not header:
            if in_sync:
                yield {"offset": offset, "problem": "malformed header"}
            in_sync = False
            continue
        in_sync, length = True, int(header["length"])
        block = read_block(stream, length)
        position += len(block)
        if is_file_header:
            version = int(block.partition(b" ")[0])
            if version not in HEADER_FIELDS:
                raise ValueError(f"unknown ARC version {version}")
            continue
        terminator = stream.read(1)
        position += len(terminator)
        in_sync = len(block) == length and terminator in (b"\n", b"\r", b"")
        problem = None if in_sync else "wrong length"
        metadata = {"offset": offset, "version": version, "problem": problem}
        yield header | split_http(block) | metadata


def _parse_header(line: bytes, version: int) -> dict | None:
    """Parse a header line, splitting from the right because old URLs may contain spaces."""
    names = ("url", *HEADER_FIELDS[version])
    values = line.decode(errors="replace").rstrip("\r\n").rsplit(" ", len(names) - 1)
    header = dict(zip(names, values, strict=False))
    numeric_fields = f"{header.get('date')} {header.get('length')}"
    if not re.fullmatch("[0-9]{4,17} [0-9]{1,18}", numeric_fields):
        return None
    return {name: None if value == "-" else value for name, value in header.items()}
