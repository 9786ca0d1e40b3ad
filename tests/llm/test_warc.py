"""Test that WARC archives round-trip and each record is read exactly once for any split size.

All pages and corrupt archives are synthetic.
"""

import gzip
import hashlib
import os
import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest

from factorloom.llm import warc
from factorloom.llm.warc import list_archives, read_warc, write_warc
from tests.llm.corpus import generate_text, with_edge_case_columns
from tests.support import make_df

PAGES_SCHEMA = "page_id long, url string, html string"


def member(payload, level=6):
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level, mtime=0)


def read_payloads(spark, archive_dir, split_bytes):
    records = read_warc(list_archives(spark, str(archive_dir)), split_bytes)
    return [
        row.payload for row in sorted(records.collect(), key=lambda row: row.offset)
    ]


def test_pages_round_trip_with_revisits(spark, either_route, tmp_path):
    duplicate_page = "é" * 50
    short_page = "x" * 99
    long_page = generate_text(0, 300_000) + "\r\n\r\nWARC/1.1\r\n"
    rows = [
        (5, "u5", duplicate_page),
        (3, "u3", duplicate_page),
        (3, "u3", duplicate_page),
        (None, "un", duplicate_page),
        (6, "u6", short_page),
    ]
    rows += [
        (7, None, short_page),
        (8, "a\r\nWARC-Type: x", None),
        (9, "", ""),
        (10, "ü", long_page),
    ]
    pages = with_edge_case_columns(
        make_df(spark, PAGES_SCHEMA, rows), "payload"
    ).repartition(3)
    archives = write_warc(pages, str(tmp_path / "my crawl"))
    records = read_warc(list_archives(spark, str(tmp_path)), split_bytes=5000).collect()

    records_by_page_id = {row.headers.get("warc-page-id"): row for row in records}
    assert len(records) == len(rows)
    for page_id, _, html in rows:
        record = records_by_page_id[page_id and str(page_id)]
        payload = (html or "").encode()
        digest = hashlib.sha256(payload).hexdigest()
        assert record.headers["warc-payload-digest"] == f"sha256:{digest}"
        assert record.http_headers["content-length"] == str(len(payload))
        if page_id in (5, None):
            assert (record.headers["warc-type"], record.payload) == ("revisit", b"")
            assert (
                record.headers["warc-refers-to"]
                == records_by_page_id["3"].headers["warc-record-id"]
            )
        else:
            assert (record.headers["warc-type"], record.payload) == (
                "response",
                payload,
            )
    assert records_by_page_id["8"].headers["warc-target-uri"] == "a%0D%0AWARC-Type: x"
    assert sum(row.length for row in records) == sum(
        row.length for row in archives.collect()
    )
    for row in archives.collect():
        content = Path(row.path.removeprefix("file:")).read_bytes()
        assert gzip.decompress(content).startswith(b"WARC/1.1\r\n")


def test_relative_output_path_is_resolved_on_driver(spark, tmp_path):
    output_dir = tmp_path / "100% of a crawl"
    archives = write_warc(
        make_df(spark, PAGES_SCHEMA, [(1, "u1", "page")]), os.path.relpath(output_dir)
    )
    assert archives.collect() == list_archives(spark, str(output_dir)).collect()
    assert [row.payload for row in read_warc(archives).collect()] == [b"page"]


@pytest.mark.parametrize("split_bytes", [1, 37, 1 << 20])
def test_embedded_magic_bytes_and_nested_archives_are_not_parsed_as_records(
    spark, tmp_path, split_bytes
):
    nested = member(b"inner") + member(b"second inner")
    expected = [b"a", b"\x1f\x8b\x08" * 9, nested, gzip.compress(b"plain"), b"", nested]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(member(payload, 0) for payload in expected)
    )
    assert read_payloads(spark, tmp_path, split_bytes) == expected


def test_nested_archive_spanning_splits_is_read_as_one_payload(spark, tmp_path):
    rng = random.Random(0)
    nested = b"".join(member(rng.randbytes(900)) for _ in range(300))
    expected = [*(rng.randbytes(5000) for _ in range(60)), nested, b"last"]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(member(payload, 0) for payload in expected)
    )
    assert read_payloads(spark, tmp_path, 20_000) == expected


@pytest.mark.parametrize("split_bytes", [50, 1 << 20])
def test_skips_corrupt_and_truncated_members(spark, tmp_path, split_bytes):
    bad_checksum = member(b"lost")[:-8] + bytes(8)
    parts = [member(b"a"), bad_checksum, b"junk", member(b"b"), member(b"cut")[:-5]]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(parts))
    (tmp_path / "empty.warc.gz").touch()
    assert read_payloads(spark, tmp_path, split_bytes) == [b"a", b"b"]


def test_reads_all_records_from_single_member_archive(spark, tmp_path):
    expected = [b"a", b"WARC/1.0\r\n\r\n", b"c"]
    records = gzip.decompress(b"".join(map(member, expected)))
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(records))
    assert read_payloads(spark, tmp_path, 20) == expected


def stream_payloads(archive):
    members = warc._Archive(pa.BufferReader(archive)).owned(0, len(archive))
    return (record.payload for gzip_member in members for record in gzip_member.records)


def test_streams_large_single_member_archive_with_bounded_memory(spark, tmp_path):
    record = gzip.decompress(member(generate_text(0, 15_000).encode()))
    archive = gzip.compress(record * 1200, 1)
    tracemalloc.start()
    try:
        count = sum(1 for _ in stream_payloads(archive))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert count == 1200 and peak_bytes < 600 * len(record)
    (tmp_path / "a.warc.gz").write_bytes(archive)
    assert read_warc(list_archives(spark, str(tmp_path)), 4 << 20).count() == 1200


@pytest.mark.parametrize("read_bytes", [5, 16, 61])
def test_reads_records_across_batch_boundaries(monkeypatch, read_bytes):
    monkeypatch.setattr(warc, "_BATCH_BYTES", 1)
    monkeypatch.setattr(warc, "_READ_BYTES", read_bytes)
    expected = [b"\r\n" * size for size in range(150)]
    single_member = gzip.compress(gzip.decompress(b"".join(map(member, expected))), 0)
    assert list(stream_payloads(single_member + member(b"next"))) == [
        *expected,
        b"next",
    ]
    assert list(stream_payloads(single_member[:-8] + bytes(8) + member(b"next"))) == [
        b"next"
    ]


def test_empty_input(spark, tmp_path):
    assert (
        read_warc(write_warc(make_df(spark, PAGES_SCHEMA, []), str(tmp_path))).collect()
        == []
    )
