"""Test reading and writing WARC files. All records, valid or corrupt, are synthetic."""

import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lurescope.llm.tables import SCHEMAS
from lurescope.llm.warc.files import plan_partitions
from lurescope.llm.warc.offsets import index_archives
from lurescope.llm.warc.pages import archive_pages, list_archived_pages
from lurescope.llm.warc.records import (
    CorruptArchiveError,
    read_records,
    serialize_record,
)
from lurescope.llm.warc.source import read_warc, write_warc
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import collect_records, table


def build_external_record(record_type, block, *headers):
    lines = [
        "WARC/1.0",
        f"warc-type:  {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


EXTERNAL_RECORDS = [
    build_external_record("warcinfo", b"software: other"),
    build_external_record(
        "response",
        b"HTTP/1.1 404 Not Found\r\nVary: a\r\nVary: b\r\n\r\n\r\n"
        + build_external_record("inner", b"x"),
        "Content-Type: application/http;\r\n\tmsgtype=response",
        "WARC-Target-URI: https://a.test/",
        "WARC-IP-Address: 192.0.2.1",
    ),
    build_external_record("metadata", b"", "WARC-Target-URI: https://b.test/"),
    build_external_record(
        "resource", random.Random(1).randbytes(100_000), "WARC-Target-URI: ftp://c.test"
    ),
]
LAYOUTS = {
    "plain.warc": b"".join(EXTERNAL_RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, EXTERNAL_RECORDS)),
    "whole.warc.gz": gzip.compress(b"".join(EXTERNAL_RECORDS)),
}


def read_file(path: Path, should_read=lambda record: True):
    with path.open("rb") as file:
        records = read_records(file, 0, path.stat().st_size)
        return [
            (record.headers["warc-type"], should_read(record) and record.read_block())
            for record in records
        ]


@pytest.fixture
def foreign_dir(tmp_path):
    for name, content in LAYOUTS.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / ".unfinished.warc").write_bytes(b"WARC/1.0\r\n")
    (tmp_path / "empty.warc").touch()
    return tmp_path


@pytest.mark.parametrize("name", LAYOUTS)
def test_blocks_can_be_skipped_in_every_layout(foreign_dir, name):
    actual = read_file(
        foreign_dir / name, lambda record: record.headers["warc-type"] == "metadata"
    )
    assert actual == [
        ("warcinfo", False),
        ("response", False),
        ("metadata", b""),
        ("resource", False),
    ]


@pytest.mark.parametrize("wanted", [True, False])
@pytest.mark.parametrize(
    "content",
    [
        *LAYOUTS.values(),
        serialize_record([("WARC-Type", "resource")], EXTERNAL_RECORDS[3], True),
        b"text" * 99,
    ],
    ids=[*LAYOUTS, "own", "no archive"],
)
def test_truncated_file_raises_corrupt_archive_error(tmp_path, content, wanted):
    (tmp_path / "cut").write_bytes(content[:-50])
    with pytest.raises(CorruptArchiveError):
        read_file(tmp_path / "cut", lambda record: wanted)


def test_reads_external_archives(spark, foreign_dir):
    rows = collect_records(read_warc(spark, str(foreign_dir)))
    responses = [row for row in rows if row["record_type"] == "response"]
    assert len(rows) == 12 and len(responses) == 3
    for row in responses:
        assert (row["http_status"], row["http_headers"]) == (404, [("vary", "a, b")])
        assert row["payload"] == b"\r\n" + build_external_record("inner", b"x")
        assert dict(row["headers"])["warc-ip-address"] == "192.0.2.1"


def test_predicate_pushdown_matches_spark_filtering(spark, foreign_dir):
    schema = "record_type string, target_uri string, warc_ip_address string, content_length bigint"
    archive_df = read_warc(spark, str(foreign_dir / "plain.warc"), schema)
    in_memory_df = spark.createDataFrame(archive_df.toArrow())
    for condition in (
        "record_type IN ('response', 'metadata', NULL) AND content_length > 0",
        "target_uri != 'https://a.test/' AND warc_ip_address IS NULL",
        "NOT (target_uri <=> 'ftp://c.test') AND length(record_type) = 8",
        "target_uri LIKE 'https%' AND target_uri LIKE '%/' AND target_uri NOT LIKE '%a.t%'",
        "record_type = 'warcinfo' OR content_length = 0",
        "true",
    ):
        actual = read_warc(
            spark, str(foreign_dir / "plain.warc"), schema, condition
        ).collect()
        assert (
            actual
            == in_memory_df.where(condition).collect()
            == archive_df.where(condition).collect()
        )
    filtered_dfs = [
        archive_df.where(F.col("record_type") == record_type)
        for record_type in ("response", "metadata")
    ]
    assert len(filtered_dfs[0].union(archive_df).union(filtered_dfs[1]).collect()) == 6


def test_filtered_or_pruned_payloads_are_not_decoded(spark, tmp_path):
    corrupt_record = bytearray(
        serialize_record(
            [("WARC-Type", "resource")], EXTERNAL_RECORDS[3], compress=True
        )
    )
    corrupt_record[-20_000] ^= 0xFF
    valid_record = serialize_record(
        [("WARC-Type", "response")], b"wanted", compress=True
    )
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)
    responses_df = read_warc(spark, str(tmp_path), where="record_type = 'response'")
    assert [row["payload"] for row in collect_records(responses_df)] == [b"wanted"]
    assert read_warc(spark, str(tmp_path), "record_type string").count() == 2
    with pytest.raises(Exception, match="a.warc.gz, near byte"):
        read_warc(spark, str(tmp_path)).collect()


def http_record(head: str, body: bytes, compress=True):
    fields = [
        ("WARC-Type", "response"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    return serialize_record(
        fields, f"HTTP/1.1 {head}\r\n\r\n".encode() + body, compress
    )


def test_http_header_filters_apply_before_body_is_read(spark, tmp_path):
    excluded_records = [
        bytearray(http_record(head, EXTERNAL_RECORDS[3]))
        for head in (
            "404 Gone\r\nContent-Type: text/html",
            "200 OK\r\nContent-Type: image/png",
        )
    ]
    for corrupt_record in excluded_records:
        corrupt_record[-20_000] ^= 0xFF
    valid_record = http_record(
        "200 OK\r\ncontent-type: text/html\r\nAge: 99999999999", b"wanted"
    )
    (tmp_path / "a.warc.gz").write_bytes(b"".join([*excluded_records, valid_record]))
    header_schema = "http_status int, http_content_type string, http_age int"
    condition = "http_status = 200 AND http_content_type LIKE 'text/%'"
    pages = read_warc(
        spark, str(tmp_path), f"payload binary, {header_schema}", condition
    )
    assert pages.collect() == [(b"wanted", 200, "text/html", None)]
    statuses = [
        row.http_status
        for row in read_warc(spark, str(tmp_path), header_schema).collect()
    ]
    assert statuses == [404, 200, 200]


def encode_chunked(body: bytes):
    chunks = (body[:3], body[3:])
    return (
        b"".join(b"%X;a=b\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def test_decoded_payload_is_complete_or_null(spark, tmp_path):
    page = b"<p>one\r\n0\r\n\r\ntwo</p>"
    gzipped = gzip.compress(page)
    cases = [
        ("Server: plain", page, page),
        ("Content-Encoding: identity", page, page),
        ("Transfer-Encoding: chunked", encode_chunked(page), page),
        (
            "Content-Encoding: GZIP\r\nTransfer-Encoding: chunked",
            encode_chunked(gzipped),
            page,
        ),
        ("Content-Encoding: gzip", gzipped * 2, page * 2),
        ("Content-Encoding: gzip, deflate", zlib.compress(gzipped), page),
        ("Content-Encoding: deflate", zlib.compress(page, wbits=-zlib.MAX_WBITS), page),
        ("Content-Encoding: gzip", b"", b""),
        ("Content-Encoding: gzip", gzip.compress(bytes(1000)), bytes(1000)),
        ("Content-Encoding: gzip", gzip.compress(bytes(1001)), None),
        ("Content-Encoding: gzip", gzipped[:-4], None),
        ("Content-Encoding: br", page, None),
        ("Transfer-Encoding: chunked", encode_chunked(page)[:-9], None),
    ]
    malformed_record = build_external_record(
        "response", b"HTTP/1.1 200\r\nA: b", "Content-Type: application/http"
    )
    records = [
        http_record(f"200 OK\r\n{headers}", body, False) for headers, body, _ in cases
    ]
    (tmp_path / "a.warc").write_bytes(b"".join([malformed_record, *records]))
    schema = "payload binary, decoded_payload binary"
    actual = read_warc(spark, str(tmp_path), schema, maxDecodedBytes=1000).collect()
    assert actual == [(b"HTTP/1.1 200\r\nA: b",) * 2, *(case[1:] for case in cases)]
    schema = "decoding string"
    condition = "decoding != 'ok'"
    failures = read_warc(
        spark, str(tmp_path), schema, condition, maxDecodedBytes=1000
    ).collect()
    assert failures == [("too_large",), ("damaged",), ("unknown_coding",), ("damaged",)]


def test_http_columns_are_written_into_the_response(spark, out_dir):
    schema = "record_type string, record_id string, date string, http_status int, http_age int"
    write_warc(
        table(spark, schema, [("response", "<urn:1>", "2025-03-01", 200, 7)]), out_dir
    )
    (row,) = read_warc(spark, out_dir, where="http_status IS NOT NULL").collect()
    assert (
        row.http_headers == {"age": "7"}
        and not {"age", "http-age"} & row.headers.keys()
    )


def test_indexed_external_archives_are_splittable(spark, foreign_dir):
    archive_dir = str(foreign_dir)
    schema = "path string, offset bigint, payload binary"
    expected = sorted(read_warc(spark, archive_dir, schema).collect())
    assert len(plan_partitions(archive_dir, 200, 1)) == len(LAYOUTS)
    assert index_archives(spark, archive_dir, step_bytes=50) == len(LAYOUTS)
    assert (foreign_dir / "plain.warc.offsets").read_text().split() == [
        str(len(b"".join(EXTERNAL_RECORDS[:count])))
        for count in range(len(EXTERNAL_RECORDS) + 1)
    ]
    assert len(plan_partitions(archive_dir, 30_000, 1)) > 3 * len(LAYOUTS)
    assert (
        sorted(
            read_warc(spark, archive_dir, schema, maxPartitionBytes=30_000).collect()
        )
        == expected
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_split_files_return_each_record_exactly_once(spark, out_dir, compression):
    rng = random.Random(2)
    payloads = [
        rng.randbytes(rng.randrange(3000)) + EXTERNAL_RECORDS[1] for _ in range(300)
    ]
    rows = [
        ("resource", f"<urn:{i}>", "2025-03-01", payload)
        for i, payload in enumerate(payloads)
    ]
    schema = "record_type string, record_id string, date string, payload binary"
    options = {
        "compression": compression,
        "maxFileBytes": 200_000,
        "offsetStepBytes": 10_000,
    }
    write_warc(table(spark, schema, rows).coalesce(1), out_dir, **options)
    offset_files = list(Path(out_dir).glob("*.offsets"))
    assert 1 < len(offset_files) < len(plan_partitions(out_dir, 70_000, 1))
    is_data_record = F.col("record_type") != "warcinfo"
    actual = read_warc(spark, out_dir, schema, is_data_record, maxPartitionBytes=70_000)
    assert sorted(actual.collect()) == sorted(rows)
    assert len(plan_partitions(out_dir, 10**9, 1)) == 1


def test_archive_pages_handles_edge_cases(spark, out_dir):
    long_text = EDGE_CASE_TEXTS[-1]
    header_injection_url = "https://a.test/\r\nWARC-Type: forged"
    pages = [(i, header_injection_url, html) for i, html in enumerate(EDGE_CASE_TEXTS)]
    pages += [(20, None, long_text), (20, None, long_text), (None, "", long_text)]
    archive_pages(
        with_conflicting_columns(table(spark, SCHEMAS["pages"], pages)), out_dir
    )
    actual = collect_records(
        list_archived_pages(spark, out_dir).orderBy(F.asc_nulls_last("page_id"))
    )
    assert [
        (row["page_id"], row["payload_digest"], row["refers_to"]) for row in actual
    ] == [
        (i, hashlib.sha256((html or "").encode()).hexdigest(), 8 if i == 20 else None)
        for i, _, html in pages
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(out_dir).glob("*.gz")
    )
    assert (
        decompressed.count(long_text.encode())
        == decompressed.count(b"\nWARC-Type: revisit\r\n")
        == 2
    )
    assert b"\nWARC-Type: forged" not in decompressed


def test_archive_pages_handles_empty_table(spark, out_dir):
    archive_pages(table(spark, SCHEMAS["pages"], []), out_dir)
    assert list_archived_pages(spark, out_dir).collect() == []


def test_failed_write_leaves_no_visible_records(spark, tmp_path):
    df = spark.range(0, 8, 1, 2).selectExpr(
        "'resource' AS record_type",
        "string(1 / (id - 7)) AS record_id",
        "'2025' AS date",
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_warc(df, str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 0
