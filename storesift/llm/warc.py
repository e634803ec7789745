"""Convert legacy ARC files to WARC 1.1 with payload deduplication, and read WARC files.

Output goes through Spark's built-in writer, so any file system is supported and a failed task
leaves no partial file. Each record is a separate gzip member, as archive tools expect.
"""

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storesift.llm.arc import (
    BATCH_BYTES,
    read_arc,
    read_block,
    split_http,
    parse_archives,
)
from storesift.llm.arrays import iter_text_chunks
from storesift.operators.groups import join_lookup
from storesift.sources.folders import Folder
from storesift.sources.scratch import broadcast_if_small, stage

RECORDS_PER_FILE = 2000
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_COMPRESSION_LEVEL = 3
_HEADER_TO_COLUMN = {
    "warc-type": "record_type",
    "warc-record-id": "record_id",
    "warc-date": "captured_at",
    "warc-target-uri": "url",
    "warc-ip-address": "ip_address",
    "warc-payload-digest": "payload_digest",
    "warc-refers-to": "refers_to",
    "content-type": "content_type",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["path", *_HEADER_TO_COLUMN.values(), "problem"], pa.string())
    | dict.fromkeys(["http_head", "payload"], pa.binary())
)
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def convert_arc_to_warc(
    archives: DataFrame,
    output_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Write the records of ARC archives to a new directory of `.warc.gz` files.

    HTTP records become `response` records, and all others `resource` records. Record IDs are
    name-based UUIDs of the archive path and offset, so they are stable across runs. HTTP records
    with identical payloads of at least `min_revisit_bytes` are deduplicated: the one with the
    lowest `precedence` keeps its payload, and the rest become `revisit` records that refer to it.
    `precedence` is an expression over the columns of `read_arc` and defaults to the capture date;
    ties are broken by ascending path and offset.

    Returns the `path`, `offset` and `problem` of corrupt records, which are skipped. A null or
    empty archive has no records, and empty input produces an empty directory. A duplicate archive
    is written twice with the same IDs. `archives` is read twice; extra columns are ignored.
    """
    records = read_arc(archives).withColumn("digest", F.unhex(F.sha1("payload")))
    can_dedup = (F.octet_length("http_head") > 0) & (
        F.octet_length("payload") >= min_revisit_bytes
    )
    is_valid = F.col("problem").isNull()
    records = records.withColumn(
        "shared", F.when(is_valid & can_dedup, F.col("digest"))
    )
    origin = F.struct("path", "offset", "url", "captured_at")
    order = F.col("captured_at") if precedence is None else precedence
    index = stage(
        records.select(
            "shared", "problem", order.alias("order"), origin.alias("origin")
        )
    )

    first_origin = F.min_by("origin", F.struct("order", "origin")).alias("original")
    by_digest = index.filter("shared IS NOT NULL").groupBy("shared")
    originals = by_digest.agg(first_origin, F.count("*").alias("records")).filter(
        "records > 1"
    )
    revisit_target = F.when(F.col("original") != origin, F.col("original"))
    output_records = records.filter(is_valid).join(
        broadcast_if_small(originals), "shared", "left"
    )
    output_records = output_records.select(
        origin.alias("origin"),
        revisit_target.alias("original"),
        *("ip_address", "content_type", "digest", "http_head", "payload"),
    )
    _write_gzip_members(
        output_records.mapInArrow(_encode_gzip_members, "member binary"),
        output_dir,
        records_per_file,
    )
    return index.filter(~is_valid).select("origin.path", "origin.offset", "problem")


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the plain or gzipped WARC files in a directory, one row per record.

    Each row has the main header fields, and the block split into `http_head` and `payload`.
    `problem` is null unless the block is truncated, a SHA-1 check fails, or the file is corrupt.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc*")
        .load(input_dir)
    )
    return parse_archives(files, _parse_records, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the given columns of the record that each revisit refers to.

    The struct is null for other records. `records` is read twice.
    """
    originals = (
        records.filter("record_type != 'revisit'")
        .groupBy(F.col("record_id").alias("_sought"))
        .agg(F.first(F.struct(*columns)).alias("original"))
    )
    # Non-revisit records join on their own ID, because null join keys would skew one partition.
    keyed = records.drop("original").withColumn(
        "_sought", F.coalesce("refers_to", "record_id")
    )
    original = F.when(F.col("refers_to").isNotNull(), F.col("original"))
    return (
        join_lookup(keyed, originals, ["_sought"])
        .withColumn("original", original)
        .drop("_sought")
    )


def _encode_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, "payload", BATCH_BYTES):
        members = [
            _compress_record(_serialize_record(**row)) for row in chunk.to_pylist()
        ]
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _serialize_record(
    origin: dict,
    original: dict | None,
    ip_address: str | None,
    content_type: str | None,
    digest: bytes,
    http_head: bytes,
    payload: bytes,
) -> bytes:
    block = http_head if original else http_head + payload
    header = {
        "WARC-Type": "revisit" if original else "response" if http_head else "resource",
        "WARC-Record-ID": _record_id(origin),
        "WARC-Date": origin["captured_at"],
        "WARC-Target-URI": _escape_header_value(origin["url"]),
        "WARC-IP-Address": (
            None if ip_address == "0.0.0.0" else _escape_header_value(ip_address)
        ),
        "WARC-Payload-Digest": _format_digest(digest),
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Type": (
            HTTP_RESPONSE_CONTENT_TYPE
            if http_head
            else _escape_header_value(content_type)
        ),
        "Content-Length": str(len(block)),
    }
    if original:
        header |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _escape_header_value(original["url"]),
            "WARC-Refers-To-Date": original["captured_at"],
        }
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items() if value)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _compress_record(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the writer restores as its separator.

    A gzip member ends with the most significant byte of its uncompressed length. That byte is
    nonzero for records of 16 MB or more, so an empty member is appended to those.
    """
    member = gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _write_gzip_members(
    members: DataFrame, output_dir: str, records_per_file: int
) -> None:
    writer = members.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    folder = Folder(members.sparkSession, output_dir)
    for name in folder.names():
        if name.startswith("part-"):
            folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with a WARC version")
        header = _parse_header(stream)
        length = int(header.get("content-length", ""))
        block = read_block(stream, length)
        record = {
            column: header.get(name) for name, column in _HEADER_TO_COLUMN.items()
        }
        is_http = header.get("content-type", "").startswith("application/http")
        record |= split_http(block) if is_http else {"http_head": b"", "payload": block}
        digest_checks = [(header.get("warc-block-digest"), block)]
        if record["record_type"] != "revisit":
            digest_checks.append((record["payload_digest"], record["payload"]))
        if len(block) < length:
            record["problem"] = "cut off"
        elif any(
            digest and digest.startswith("sha1:") and digest != _compute_digest(data)
            for digest, data in digest_checks
        ):
            record["problem"] = "wrong digest"
        yield record


def _parse_header(stream: BinaryIO) -> dict[str, str]:
    header, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            header[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            header[name] = value.strip(" \t")
    return header


def _record_id(origin: dict) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(list(origin.values()))).urn}>"


def _escape_header_value(value: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), value or "")


def _compute_digest(data: bytes) -> str:
    return _format_digest(hashlib.sha1(data).digest())


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"
