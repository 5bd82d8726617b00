"""Serialise individual WARC records (ISO 28500) and parse them from a byte stream."""

from __future__ import annotations

import gzip
import io
import re
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_HTTP_STATUS = re.compile(r"HTTP/\S+ +(\d{3})")
_READ_BYTES = 1 << 16


def serialise_fields(fields: Mapping[str, object]) -> bytes:
    """Encode fields as ``name: value`` lines, omitting those whose value is ``None``."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join(lines).encode()


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        serialise_fields(fields),
        len(block),
        block,
    )


def _fields(lines: bytes) -> dict[str, str]:
    """Parse fields into a dict keyed by lower-case name, comma-joining values of repeated names."""
    fields = {}
    for line in _HEADER_CONTINUATION.sub(" ", lines.decode(errors="replace")).split(
        "\n"
    ):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    content_type = headers.get("content-type", "").lower()
    record = {"headers": headers, "payload": block}
    if content_type.startswith("application/http"):
        head, *body = _BLANK_LINE.split(block, maxsplit=1)
        raw_start_line, _, header_lines = head.partition(b"\n")
        start_line = raw_start_line.decode(errors="replace").strip()
        status_match = _HTTP_STATUS.match(start_line)
        record |= {
            "http_line": start_line,
            "http_status": status_match and int(status_match[1]),
        }
        record |= {"fields": _fields(header_lines), "payload": b"".join(body)}
    elif content_type.startswith("application/warc-fields"):
        record["fields"] = _fields(block)
    digest = b32encode(sha1(record["payload"]).digest()).decode()
    return record | {"payload_bytes": len(record["payload"]), "payload_digest": digest}


def parse_records(file: BinaryIO) -> Iterator[dict]:
    """Yield records from a plain or gzipped archive. Raise ``ValueError`` on a malformed record."""
    stream = io.BufferedReader(file, _READ_BYTES)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(
            gzip.GzipFile(fileobj=stream, mode="rb"), _READ_BYTES
        )
    for version_line in stream:
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version_line[:40]!r}")
        header_lines = []
        while (line := stream.readline()).strip(b"\r\n"):
            header_lines.append(line)
        headers = _fields(b"".join(header_lines))
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(f"record {headers.get('warc-record-id')} is incomplete")
        yield _parse_record(headers, block)
