"""Tests for WARC round trips and for assembling captures from third-party archives."""

from __future__ import annotations

import gzip
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from sparkmart.llm.warc import assemble_captures, read_records, write_archives
from sparkmart.sources.tables import create_small_dataframe
from tests.llm.samples import sort_rows, collect_sorted, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, including a URL and a body that mimic WARC record framing.
EDGE_CASE_PAGES = [
    (1, "http://a.example/x#top", "<p>é</p>"),
    (
        2,
        "http://a.example/\r\nWARC-Type: fake",
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (3, None, None),
    (4, "", ""),
    (5, "http://b.example/ü y", "<p>é</p>"),
    (6, "http://c.example", "long " * 300_000),
    (7, "http://d.example/", "twice"),
    (7, "http://d.example/", "twice"),
    (None, "http://e.example/", "twice"),
]


def make_warc_record(
    record_type: str,
    record_id: str | None,
    *concurrent_ids: str,
    block: str = "",
    extra: str = "",
) -> str:
    """Build a synthetic WARC record with formatting a third-party writer might use."""
    lines = [
        f"WARC-Type: {record_type}",
        *(f"warc-concurrent-to:\r\n <urn:{linked_id}>" for linked_id in concurrent_ids),
    ]
    lines += [f"WARC-Record-ID: <urn:{record_id}>"] if record_id else []
    headers = "".join(f"{line}\r\n" for line in lines)
    return f"WARC/1.0\r\n{headers}{extra}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"


def round_trip_captures(spark, pages, folder, **write_options) -> list[tuple]:
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, pages, PAGE_SCHEMA)
    ).repartition(3)
    write_archives(pages_df, folder, **write_options)
    return collect_sorted(
        assemble_captures(read_records(spark, folder)).selectExpr(
            "bigint(metadata[0].fields['page-id'])",
            "request.http_line",
            "string(response.payload)",
            "bigint(original.metadata[0].fields['page-id'])",
            "string(original.response.payload)",
        )
    )


def test_edge_case_pages_round_trip_as_one_capture_each(spark, tmp_path):
    assert round_trip_captures(
        spark, EDGE_CASE_PAGES, str(tmp_path / "a b%20c")
    ) == sort_rows(
        [
            (1, "GET /x HTTP/1.1", "", 5, "<p>é</p>"),
            (
                2,
                "GET /%0D%0AWARC-Type:%20fake HTTP/1.1",
                EDGE_CASE_PAGES[1][2],
                None,
                None,
            ),
            (3, "GET / HTTP/1.1", "", 4, ""),
            (4, "GET / HTTP/1.1", "", None, None),
            (5, "GET /%C3%BC%20y HTTP/1.1", "<p>é</p>", None, None),
            (6, "GET / HTTP/1.1", EDGE_CASE_PAGES[5][2], None, None),
            (7, "GET / HTTP/1.1", "twice", None, None),
            (None, "GET / HTTP/1.1", "", 7, "twice"),
        ]
    )


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, target):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    captured_at = datetime(2020, 1, 2, 3, 4, 5, tzinfo=UTC)
    captures = round_trip_captures(
        spark, pages, target, min_revisit_bytes=3, captured_at=captured_at
    )
    assert [refers_to for *_, refers_to, _ in captures] == [None, None, 4, None]
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(target).glob("*.gz")
    )
    assert warc_bytes.count(b"WARC/1.1\r\n") == warc_bytes.count(
        b"WARC-Date: 2020-01-02T03:04:05Z\r\n"
    )


def test_empty_input_produces_no_captures(spark, target):
    assert round_trip_captures(spark, [], target) == []


def test_record_links_resolve_in_both_directions_and_across_files(spark, tmp_path):
    content_type = "Content-Type: application/http; msgtype=response\r\n"
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("metadata", "m2", "q2"),
        make_warc_record("request", "q1", "r1"),
        make_warc_record("request", "q2"),
        make_warc_record("request", "lost", "absent"),
        make_warc_record("metadata", "m1", "q1", "r1"),
    ]
    gzip_records = [
        make_warc_record(
            "response",
            "r1",
            block="HTTP/1.0 404 No\nA: 1\nA: 2\n\nbody",
            extra=content_type,
        ),
        make_warc_record("response", "r2", "q2"),
        make_warc_record("request", "q1", "r1"),
        make_warc_record("request", "q3", "r1"),
        make_warc_record("revisit", "v", extra="WARC-Refers-To: <urn:absent>\r\n"),
        make_warc_record("resource", None),
    ]
    (tmp_path / "1.WARC").write_bytes("".join(plain_records).encode())
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress("".join(gzip_records).encode()))
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    identified_df = captures_df.filter("capture_id LIKE '<%'")
    record_ids_df = identified_df.select(
        "response.record_id", "request.record_id", "metadata.record_id"
    )
    assert collect_sorted(record_ids_df) == [
        ("<urn:r1>", "<urn:q1>", ["<urn:m1>", "<urn:q3>"]),
        ("<urn:r2>", "<urn:q2>", ["<urn:m2>"]),
        ("<urn:v>", None, []),
        (None, "<urn:lost>", []),
    ]
    assert captures_df.count() == 5
    response = captures_df.filter("capture_id = '<urn:r1>'").first().response
    assert (response.http_status, response.fields) == (404, {"a": "1, 2"})
    assert response.payload == b"body"


def test_truncated_archive_error_includes_filename(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("resource", "r", block="x" * 50).encode()[:-20]
    )
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        read_records(spark, str(tmp_path)).collect()
