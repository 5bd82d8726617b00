"""Write pages to WARC archives, read archives, and assemble records into captures.

A capture is a request, a response or revisit, and metadata, linked by ``WARC-Concurrent-To``.
Its records may appear in any order and in different files, so they are assembled with joins.
"""

from __future__ import annotations

import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.llm.arrays import SLICE_BYTES, slice_by_bytes
from sparkmart.llm.frames import column, text_of, working_tables
from sparkmart.llm.task_files import (
    create_file,
    prepare_output_folder,
    open_file,
    get_part_file_name,
)
from sparkmart.llm.warc_records import serialise_fields, serialise_record, parse_records
from sparkmart.operators.salting import SkewAwareJoiner
from sparkmart.sources import files
from sparkmart.sources.scratch import stage

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = """file string, headers map<string, string>, http_line string, http_status int,
             fields map<string, string>, payload binary, payload_bytes bigint,
             payload_digest string"""
_RECORDS_PER_BATCH = 4096
_IS_CAPTURE = "record_type IN ('response', 'revisit', 'resource')"


def _to_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else "about:blank"


def _make_record_id(*key_parts) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_page_records(row: dict, date: str) -> Iterator[bytes]:
    """Yield a page's three records. IDs are derived from content, so task retries are idempotent."""
    page = row["page"]
    original = row["original"] or row["page"]
    payload = row["payload"]
    uri = _to_uri(page["url"])
    capture_id = _make_record_id(date, page, row["sha1"])

    def build_record(
        record_type: str, content_type: str, headers: dict, block: bytes
    ) -> bytes:
        common_headers = {
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }
        return serialise_record(
            {"WARC-Type": record_type} | headers | common_headers, block
        )

    def build_link_headers(record_type: str) -> dict:
        return {
            "WARC-Record-ID": _make_record_id(capture_id, record_type),
            "WARC-Concurrent-To": capture_id,
        }

    host, _, path = uri.partition("#")[0].partition("//")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    yield build_record(
        "request",
        "application/http;msgtype=request",
        build_link_headers("request"),
        request,
    )

    digest = b32encode(bytes.fromhex(row["sha1"])).decode()
    headers = {"WARC-Record-ID": capture_id, "WARC-Payload-Digest": f"sha1:{digest}"}
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    record_type, block = "response", b"HTTP/1.1 200 OK\r\n%b\r\n" % serialise_fields(
        http_headers
    )
    if original == page:
        block += payload
    else:
        record_type = "revisit"
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(date, original, row["sha1"]),
            "WARC-Refers-To-Target-URI": _to_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    yield build_record(record_type, "application/http;msgtype=response", headers, block)

    metadata = serialise_fields({"page-id": page["id"]})
    yield build_record(
        "metadata", "application/warc-fields", build_link_headers("metadata"), metadata
    )


def _write_file(
    batches, folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows].to_pylist()
        for batch in batches
        for rows in slice_by_bytes(batch["payload"])
    )
    pages = chain.from_iterable(chunks)
    first_page = next(pages, None)
    if first_page is None:
        return
    file_name = get_part_file_name(".warc.gz")
    compress = partial(zlib.compress, level=level, wbits=31)
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, folder, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    with create_file(f"{folder}/{file_name}") as stream:
        stream.write(
            compress(
                serialise_record(
                    warcinfo, serialise_fields({"format": "WARC File Format 1.1"})
                )
            )
        )
        page_count = 0
        for page in chain([first_page], pages):
            stream.write(b"".join(map(compress, _build_page_records(page, date))))
            page_count += 1
        file_size = stream.tell()
    yield pa.RecordBatch.from_pylist(
        [{"file": file_name, "n_pages": page_count, "n_bytes": file_size}]
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write each page as a capture, with one gzip member per record. Return one row per file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID, then
    URL, is written as the response and the others as revisit records that refer to it. The page ID
    is stored in the metadata record.

    ``folder`` must be new or empty. Null HTML becomes an empty payload, and payloads are never
    truncated. A null or empty URL becomes ``about:blank``, and unsafe characters are
    percent-encoded. A null ID sorts lowest and is not recorded. Duplicate rows produce identical
    records, which are assembled into one capture. Empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    folder = prepare_output_folder(spark, folder)
    page = F.struct(
        column(id_column).alias("id"), column(url_column).cast("string").alias("url")
    )
    payload = text_of(html_column).cast("binary")
    hashed = pages.select(page, payload, F.sha1(payload)).toDF(
        "page", "payload", "sha1"
    )
    digests = stage(
        hashed.where(f"length(payload) >= {min_revisit_bytes}").drop("payload")
    )
    digest_groups = digests.groupBy("sha1").agg(
        *named_columns(original="max(page)", copies="count(*)")
    )
    originals = stage(digest_groups.where("copies > 1").drop("copies"))
    joined = SkewAwareJoiner(digests, "page").join(hashed, originals, ["sha1"], "left")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_file, folder=folder, date=date, level=compression_level
    )
    manifest = stage(
        joined.mapInArrow(
            write_partition, "file string, n_pages bigint, n_bytes bigint"
        )
    )
    files.create_text(spark, f"{folder}/_SUCCESS", "")
    return manifest


def _read_files(batches, schema: pa.Schema, payloads: bool) -> Iterator[pa.RecordBatch]:
    records, batch_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_file(path) as file:
            try:
                for record in parse_records(file):
                    payload = record["payload"] if payloads else None
                    records.append(record | {"file": path, "payload": payload})
                    batch_bytes += record["payload_bytes"]
                    if batch_bytes >= SLICE_BYTES or len(records) >= _RECORDS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, batch_bytes = [], 0
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error
    yield pa.RecordBatch.from_pylist(records, schema)


def read_records(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` into one row per record.

    Tasks read the files as streams. ``headers`` holds the record's WARC headers; ``fields`` holds
    its HTTP headers or the WARC fields in its block. ``payload_bytes`` and ``payload_digest``
    (base32 SHA-1) are computed from the stored payload, even when ``payloads`` is false. A corrupt
    file fails the job with an error naming the file; nothing is skipped.
    """
    options = {
        "pathGlobFilter": "*.[wW][aA][rR][cC]{,.[gG][zZ]}",
        "recursiveFileLookup": "true",
    }
    paths = spark.read.format("binaryFile").options(**options).load(path).select("path")
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    read_partition = partial(
        _read_files, schema=to_arrow_schema(schema), payloads=payloads
    )
    header_columns = named_columns(
        record_id="headers['warc-record-id']",
        record_type="lower(headers['warc-type'])",
        target_uri="trim(BOTH '<>' FROM headers['warc-target-uri'])",
        date="try_cast(headers['warc-date'] AS timestamp)",
        concurrent_to="regexp_extract_all(nvl(headers['warc-concurrent-to'], ''), '<[^>]*>', 0)",
        refers_to="headers['warc-refers-to']",
    )
    return paths.mapInArrow(read_partition, schema).select(*header_columns, "*")


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Assign a ``capture_id`` to each record within two hops of a capture, in either direction."""
    links = records.selectExpr(
        "record_id", "explode(concurrent_to) AS other"
    ).selectExpr("stack(2, record_id, other, other, record_id) AS (record_id, via)")
    joiner = SkewAwareJoiner(links, "record_id")

    def expand_one_hop(visited: DataFrame) -> DataFrame:
        neighbours = joiner.join(
            links, visited.withColumnRenamed("record_id", "via"), ["via"]
        )
        next_hop = with_columns(
            neighbours.drop("via"), owner="struct(owner.hops + 1 AS hops, owner.id)"
        )
        return (
            next_hop.unionByName(visited)
            .groupBy("record_id")
            .agg(*named_columns(owner="min(owner)"))
        )

    captures = records.where(_IS_CAPTURE).select("record_id").distinct()
    visited = with_columns(captures, owner="struct(0 AS hops, record_id AS id)")
    return expand_one_hop(expand_one_hop(visited)).selectExpr(
        "record_id", "owner.id AS capture_id"
    )


def _nest_capture_records(records: DataFrame, capture_ids: DataFrame) -> DataFrame:
    deduplicated = records.selectExpr(
        "record_id", "struct(*) AS record"
    ).dropDuplicates(["record_id"])
    joined = deduplicated.join(capture_ids, "record_id", "left")
    sorted_records_sql = """array_sort(collect_list(record),
        (a, b) -> int(a.record_id > b.record_id) - int(a.record_id < b.record_id))"""
    grouped = joined.groupBy(
        *named_columns(capture_id="coalesce(capture_id, record_id)")
    )
    captures = with_columns(
        grouped.agg(*named_columns(parts=sorted_records_sql)),
        response=f"get(filter(parts, part -> part.{_IS_CAPTURE}), 0)",
        request="get(filter(parts, part -> part.record_type = 'request'), 0)",
    )
    is_primary = (
        "part.record_id <=> response.record_id OR part.record_id <=> request.record_id"
    )
    return with_columns(
        captures, metadata=f"filter(parts, part -> NOT ({is_primary}))"
    ).drop("parts")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group WARC records into one row per capture.

    The columns are ``capture_id``, ``response``, ``request``, ``metadata`` and ``original``, with
    each record nested as a struct. ``response`` is the response, revisit or resource record,
    ``metadata`` lists all other records except the request, and ``original`` holds the
    ``response`` and ``metadata`` of the capture that a revisit refers to, if present.

    Missing parts are null or empty. A record linked to no response gets its own row. A record
    linked to several is assigned to the nearest, with ties broken by smallest ID. If a capture has
    several requests, ``request`` is the one with the smallest ID. Records are deduplicated by ID,
    a missing ID is replaced by a content hash, and warcinfo records are excluded. Empty input
    produces no rows.
    """
    content_hash = (
        "sha1(concat_ws(' ', to_json(headers), to_json(fields), payload_digest))"
    )
    records_with_ids = with_columns(
        records, record_id=f"coalesce(record_id, {content_hash})"
    )
    with working_tables(records.sparkSession) as stage_temp:
        records = stage_temp(
            records_with_ids.where("record_type IS DISTINCT FROM 'warcinfo'")
        )
        captures = stage(
            _nest_capture_records(records, stage_temp(_resolve_capture_ids(records)))
        )

    revisits = captures.where("response.refers_to IS NOT NULL")
    revisits = with_columns(revisits, wanted="response.refers_to")
    referenced_ids = stage(revisits.select("wanted").distinct())
    candidates = captures.selectExpr(
        "capture_id AS wanted", "struct(response, metadata) AS original"
    )
    originals = stage(candidates.join(referenced_ids, "wanted", "left_semi"))
    resolved = SkewAwareJoiner(revisits, "capture_id").join(
        revisits, originals, ["wanted"], "left"
    )
    non_revisits = captures.where("response.refers_to IS NULL")
    return non_revisits.unionByName(resolved.drop("wanted"), allowMissingColumns=True)
