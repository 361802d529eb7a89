"""Serialization and streaming parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

BLANK_LINE = b"\r\n\r\n"
# A gzip member ends with its little-endian uncompressed size, so up to this size its last byte is zero.
MAX_MEMBER_BYTES = (1 << 24) - 1

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f<>]")
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+:)?(?://([^/?#]*))?([^#]*)")

Fields = list[tuple[str, str]]


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def serialize_capture(
    capture: bytes,
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: bytes,
    original: bytes | None,
) -> bytes:
    """Serialize a page's request, response and metadata records as separate gzip members.

    Record ids are derived from the 16-byte `capture` key. If `original` identifies another capture with
    the same payload, the response is replaced by a revisit record that omits the payload.
    """
    uri = _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")
    host, path = _HOST_AND_PATH.match(uri).groups()
    response_id = _record_id(capture, "response")

    def serialize_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        *extra_fields: tuple[str, str],
    ) -> bytes:
        fields = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
        ]
        fields += [
            *extra_fields,
            ("Content-Type", content_type),
            ("Content-Length", len(block)),
        ]
        return _gzip_members(_serialize_header("WARC/1.1", fields) + block + BLANK_LINE)

    def serialize_auxiliary(record_type: str, content_type: str, block: bytes) -> bytes:
        return serialize_record(
            record_type,
            _record_id(capture, record_type),
            content_type,
            block,
            ("WARC-Concurrent-To", response_id),
        )

    request_header = _serialize_header(
        f"GET /{path.removeprefix('/')} HTTP/1.1", [("Host", host or "")]
    )
    response_header = _serialize_header(
        "HTTP/1.1 200 OK",
        [
            ("Content-Type", "text/html; charset=utf-8"),
            ("Content-Length", len(payload)),
        ],
    )
    digest = ("WARC-Payload-Digest", f"sha1:{base32(sha1)}")
    response_content_type = "application/http; msgtype=response"
    if original is None:
        response = serialize_record(
            "response",
            response_id,
            response_content_type,
            response_header + payload,
            digest,
        )
    else:
        refers_to = ("WARC-Refers-To", _record_id(original, "response"))
        response = serialize_record(
            "revisit",
            response_id,
            response_content_type,
            response_header,
            digest,
            refers_to,
            ("WARC-Profile", _REVISIT_PROFILE),
        )
    metadata_block = b"" if page_id is None else b"page-id: %d\r\n" % page_id
    request = serialize_auxiliary(
        "request", "application/http; msgtype=request", request_header
    )
    return (
        request
        + response
        + serialize_auxiliary("metadata", "application/warc-fields", metadata_block)
    )


def parse_records(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Parse records from an archive that was split on `BLANK_LINE`.

    Blocks are reassembled using their Content-Length, so they may contain arbitrary bytes. Unparseable
    input yields a record with only an `error`, and parsing resumes at the next valid header.
    """
    chunks, resyncing = iter(chunks), False
    for chunk in chunks:
        if not (header := chunk.lstrip(b"\r\n")):
            continue
        version, _, field_lines = header.partition(b"\r\n")
        header_fields = _fields(field_lines) if version.startswith(b"WARC/") else []
        length = dict(header_fields).get("content-length", "")
        if not (length.isdecimal() and len(length) < 19):
            if not resyncing:
                yield {"error": "no record header"}
            resyncing = True
            continue
        block, error = _block(chunks, int(length))
        resyncing = False
        yield {**_parse_record(header_fields, block), "error": error}


def _record_id(capture: bytes, record_type: str) -> str:
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha1(capture + record_type.encode()).digest()[:16], version=5)}>"


def _serialize_header(start_line: str, fields: Fields) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in fields)]
        ).encode()
        + BLANK_LINE
    )


def _gzip_members(data: bytes) -> bytes:
    offsets = range(0, len(data), MAX_MEMBER_BYTES)
    return b"".join(
        zlib.compress(data[offset : offset + MAX_MEMBER_BYTES], level=1, wbits=31)
        for offset in offsets
    )


def _fields(lines: bytes) -> Fields:
    """Parse header lines into (lowercase name, value) pairs, unfolding continuation lines."""
    unfolded = (
        lines.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    parts = [line.partition(":") for line in unfolded.split("\n")]
    return [(name.lower(), value.strip(" \t")) for name, colon, value in parts if colon]


def _block(chunks: Iterator[bytes], length: int) -> tuple[bytes, str | None]:
    """Read a block of `length` bytes, restoring any trailing line breaks consumed as part of a separator."""
    parts, size = [], 0
    while size < length:
        chunk = next(chunks, None)
        if chunk is None:
            return b"".join(parts[:-1]), "block cut short"
        parts += (chunk, BLANK_LINE)
        size += len(chunk) + len(BLANK_LINE)
    data = b"".join(parts)
    return data[:length], (
        "block longer than declared" if data[length:].strip(b"\r\n") else None
    )


def _parse_record(header_fields: Fields, block: bytes) -> dict:
    header = dict(header_fields)
    content_type = header.get("content-type", "").lower()
    start_line, fields, payload = None, [], block
    if content_type.startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
        raw_start_line, _, field_lines = http_header.partition(b"\r\n")
        start_line = raw_start_line.decode(errors="replace")
        fields = _fields(field_lines)
    elif content_type.startswith("application/warc-fields"):
        fields, payload = _fields(block), b""
    merged = {}
    for name, value in fields:
        merged[name] = f"{merged[name]}, {value}" if name in merged else value
    return {
        "record_id": header.get("warc-record-id"),
        "record_type": header.get("warc-type"),
        "date": header.get("warc-date"),
        "target_uri": header.get("warc-target-uri", "").strip("<>") or None,
        "concurrent_to": [
            value for name, value in header_fields if name == "warc-concurrent-to"
        ],
        "refers_to": header.get("warc-refers-to"),
        "declared_digest": header.get("warc-payload-digest"),
        "start_line": start_line,
        "fields": list(merged.items()),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": base32(hashlib.sha1(payload).digest()),
    }
