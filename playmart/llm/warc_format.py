"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 * 1024
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters allowed in a URI in addition to letters, digits and "_.-~".
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"

#: The fields that identify a capture: ``page_id``, ``url`` and ``date``.
Capture = Mapping[str, object]


def encode_record(
    page: Capture, payload: bytes, size: int, digest: str, original: Capture | None
) -> bytes:
    """Encode a response with its payload, or a revisit of ``original`` with HTTP headers only."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    block = http_headers.encode() + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def compress(record: bytes, level: int) -> bytes:
    """Compress the record into a single gzip member."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def decode_archive(archive: memoryview) -> Iterator[dict]:
    """Yield each response and revisit record with its gzip member's ``offset`` and ``length``.

    Raises ``ValueError`` or ``zlib.error`` if the archive is truncated or fails a checksum.
    """
    for offset, length, member in _members(archive):
        for fields, block in _parse_records(member):
            if fields.get("warc-type") in ("response", "revisit"):
                yield {
                    "offset": offset,
                    "length": length,
                    **_parse_capture(fields, block),
                }


def _members(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    start = 0
    while start < len(archive):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        end = start
        while not decompressor.eof:
            if not (chunk := archive[end : end + _READ_BYTES]):
                raise ValueError(f"The gzip member at byte {start} is cut off")
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        yield start, end - start, b"".join(parts)
        start = end


def _parse_records(member: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    start = 0
    while start < len(member):
        if not member.startswith(b"WARC/", start):
            raise ValueError("A record does not start with a WARC version")
        header_end = member.index(_BLANK_LINE, start) + len(_BLANK_LINE)
        fields = _parse_headers(member[start:header_end])
        end = header_end + int(fields["content-length"])
        if end < header_end or not member.startswith(_BLANK_LINE, end):
            raise ValueError(
                f"Record {fields.get('warc-record-id')} has the wrong length"
            )
        yield fields, member[header_end:end]
        start = end + len(_BLANK_LINE)


def _parse_headers(headers: bytes) -> dict[str, str]:
    """Parse WARC or HTTP headers into a dict with lowercase keys, skipping the first line."""
    lines = (
        line.partition(":")
        for line in headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _parse_capture(fields: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    declared_digest = (
        declared_digest.lower()
        if algorithm == "sha256" and len(declared_digest) == 64
        else None
    )
    if fields["warc-type"] == "revisit":
        payload = None
        size = _parse_optional_int(_parse_headers(http_headers).get("content-length"))
        digest = declared_digest
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
        if declared_digest not in (None, digest):
            raise ValueError(
                f"Record {fields.get('warc-record-id')} does not match its digest"
            )
    return {
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "page_id": _parse_optional_int(fields.get("page-id")),
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text else None


def _encode_target_uri(page: Capture) -> str:
    return quote(page["url"] or "about:blank", _URI_SAFE_CHARS)


def _make_record_id(page: Capture, digest: str) -> str:
    name = f"{page['page_id']} {page['date']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
