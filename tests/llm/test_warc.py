"""Test ARC parsing and lossless conversion to WARC. All archives are synthetic."""

import base64
import gzip
import hashlib
import zlib

from pyspark.sql import functions as F

from storesift.llm import warc
from storesift.llm.arc import read_arc

HTTP_HEAD = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# This payload mimics both ARC and WARC record framing and is not valid UTF-8.
ADVERSARIAL_PAYLOAD = (
    b"\n\nhttp://x.example/ 0.0.0.0 20000101000000 a/b 3\r\n\r\nWARC/1.1\r\n\xff\x00"
)


def make_arc_record(version, url, block, date="19970101000000", length=None):
    v2_fields = " 200 abc - 0 some.arc" if version == 2 else ""
    header_line = f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(block) if length is None else length}\n"
    return header_line.encode() + block + b"\n"


def make_arc_header(version):
    return make_arc_record(
        version, "filedesc://some.arc", b"%d 0 Test\nURL and so on\n" % version
    )


def make_archives(spark, **contents):
    rows = [(path, content, "clash", "clash") for path, content in contents.items()]
    return spark.createDataFrame(
        rows, "path string, content binary, url string, digest string"
    )


def test_read_arc_parses_v1_and_v2_and_reports_corruption(spark):
    v1_archive = make_arc_header(1) + make_arc_record(
        1,
        "http://a.example/with space",
        HTTP_HEAD + ADVERSARIAL_PAYLOAD,
        "199701021530",
    )
    v2_archive = make_arc_header(2) + make_arc_record(2, "dns:b.example", b"")
    # Deliberately corrupted for the test.
    corrupt_archive_parts = [
        make_arc_header(1),
        b"no header\nnor this\n",
        make_arc_record(1, "http://short.example/", b"abcdef", length=2),
        make_arc_record(1, "http://date.example/", b"x", "19971341000000"),
        make_arc_record(1, "http://sound.example/", b"x"),
        make_arc_record(1, "http://cut.example/", b"x", length=10**15),
    ]
    archives_df = make_archives(
        spark,
        joined=v1_archive + v2_archive,
        zipped=gzip.compress(make_arc_header(2))
        + gzip.compress(make_arc_record(2, "http://c.example/", HTTP_HEAD)),
        damaged=b"".join(corrupt_archive_parts),
        torn=gzip.compress(v1_archive)[:30],
        future=make_arc_record(1, "filedesc://some.arc", b"3 0 Test\n"),
        empty=b"",
        null=None,
    )

    rows = read_arc(archives_df).orderBy("path", "offset").collect()

    assert [
        (r["path"], r["url"], (r["problem"] or "").partition(":")[0]) for r in rows
    ] == [
        ("damaged", None, "malformed header"),
        ("damaged", "http://short.example/", "wrong length"),
        ("damaged", "http://date.example/", "impossible date"),
        ("damaged", "http://sound.example/", ""),
        ("damaged", "http://cut.example/", "wrong length"),
        ("future", None, "unreadable archive"),
        ("joined", "http://a.example/with space", ""),
        ("joined", "dns:b.example", ""),
        ("torn", None, "unreadable archive"),
        ("zipped", "http://c.example/", ""),
    ]
    v1_row, v2_row = rows[6:8]
    assert (v1_row["version"], v1_row["offset"], v1_row["checksum"]) == (
        1,
        len(make_arc_header(1)),
        None,
    )
    assert (v1_row["http_head"], v1_row["payload"]) == (HTTP_HEAD, ADVERSARIAL_PAYLOAD)
    assert v1_row["captured_at"] == "1997-01-02T15:30:00Z"
    assert (v2_row["version"], v2_row["result_code"], v2_row["location"]) == (
        2,
        "200",
        None,
    )


def test_conversion_deduplicates_payloads_and_round_trips(spark, tmp_path):
    large_payload = b"a very long payload " * 900_000
    archives_df = make_archives(
        spark,
        old=make_arc_header(1)
        + make_arc_record(
            1,
            "http://late.example/a b",
            HTTP_HEAD + ADVERSARIAL_PAYLOAD,
            "19990101000000",
        )
        + make_arc_record(1, "http://large.example/", HTTP_HEAD + large_payload)
        + make_arc_record(1, "http://small.example/1", HTTP_HEAD + b"x"),
        new=make_arc_header(2)
        + make_arc_record(2, "http://early.example/", HTTP_HEAD + ADVERSARIAL_PAYLOAD)
        + make_arc_record(2, "http://tie.example/", HTTP_HEAD + ADVERSARIAL_PAYLOAD)
        + make_arc_record(2, "http://small.example/2", HTTP_HEAD + b"x")
        + make_arc_record(2, "ftp://files.example/", ADVERSARIAL_PAYLOAD)
        + b"damage made up for the test\n",
    )
    output_dir = tmp_path / "converted"

    errors_df = warc.convert_arc_to_warc(
        archives_df, str(output_dir), min_revisit_bytes=2, records_per_file=2
    )
    records = warc.resolve_revisits(
        warc.read_warc(spark, str(output_dir)), "url", "payload"
    ).collect()

    assert [(row["path"], row["problem"]) for row in errors_df.collect()] == [
        ("new", "malformed header")
    ]
    records_by_url = {
        r.url: (r.record_type, *(r.original or (r.url, r.payload))) for r in records
    }
    assert records_by_url == {
        "http://early.example/": (
            "response",
            "http://early.example/",
            ADVERSARIAL_PAYLOAD,
        ),
        "http://late.example/a%20b": (
            "revisit",
            "http://early.example/",
            ADVERSARIAL_PAYLOAD,
        ),
        "http://tie.example/": (
            "revisit",
            "http://early.example/",
            ADVERSARIAL_PAYLOAD,
        ),
        "http://large.example/": ("response", "http://large.example/", large_payload),
        "http://small.example/1": ("response", "http://small.example/1", b"x"),
        "http://small.example/2": ("response", "http://small.example/2", b"x"),
        "ftp://files.example/": (
            "resource",
            "ftp://files.example/",
            ADVERSARIAL_PAYLOAD,
        ),
    }
    for row in records:
        digest = base64.b32encode(
            hashlib.sha1((row.original or row).payload).digest()
        ).decode()
        assert (row.payload_digest, row.problem) == (f"sha1:{digest}", None)
        assert row.record_type != "revisit" or (row.http_head, row.payload) == (
            HTTP_HEAD,
            b"",
        )
    assert len({row.record_id for row in records}) == 7

    gzip_members = []
    for path in output_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            gzip_members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    has_valid_framing = [
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n")
        for m in gzip_members
        if m
    ]
    assert has_valid_framing == [True] * 7

    warc.convert_arc_to_warc(
        archives_df.repartition(2), str(tmp_path / "again"), -F.length("url")
    )
    rerun_records = warc.read_warc(spark, str(tmp_path / "again")).collect()
    assert {row.record_id for row in rerun_records} == {
        row.record_id for row in records
    }
    assert {row.url: row.record_type for row in rerun_records}[
        "http://late.example/a%20b"
    ] == "response"


def test_read_warc_reports_corrupt_records(spark, tmp_path):
    # Deliberately corrupted for the test.
    header_prefix = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Type: text/plain;\r\n charset=utf-8\r\n"
    bad_digest_record = (
        header_prefix
        + b"WARC-Block-Digest: sha1:AAAA\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    )
    (tmp_path / "some.warc").write_bytes(
        bad_digest_record + header_prefix + b"Content-Length: 9\r\n\r\nx"
    )

    rows = warc.read_warc(spark, str(tmp_path)).collect()

    assert [row["problem"] for row in rows] == ["wrong digest", "cut off"]
    assert rows[0]["content_type"] == "text/plain; charset=utf-8"


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        warc.convert_arc_to_warc(make_archives(spark), str(tmp_path / "out")).collect()
        == []
    )
    assert warc.read_warc(spark, str(tmp_path / "out")).collect() == []
