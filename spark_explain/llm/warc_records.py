"""Encode and decode WARC 1.1 records. Each is a separate gzip member, which allows random access by offset."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DOUBLE_CRLF = b"\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A page's WARC record. For revisits, ``payload`` is ``None`` and ``refers_to`` is the original page's id."""

    page_id: int
    url: str
    record_type: str
    refers_to: int | None
    payload_digest: str
    payload: bytes | None


def target_uri(page_id: int, url: str | None) -> str:
    """Percent-encode spaces and control characters for use in a header, or return a URN if ``url`` is missing."""
    return (
        _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else f"urn:page:{page_id}"
    )


def encode_warcinfo(file_name: str, date: str) -> bytes:
    """Encode the ``warcinfo`` record written at the start of an archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_gzip_member(
        headers, b"software: spark_explain\r\nformat: WARC File Format 1.1\r\n", level=1
    )


def encode(record: Record, original_url: str | None, date: str, level: int) -> bytes:
    """Encode a response or revisit record. The page id and original page id are stored in extension fields."""
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.url, date),
        "WARC-Date": date,
        "WARC-Target-URI": record.url,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(record.payload_digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": record.page_id,
    }
    if record.record_type == REVISIT:
        original_uri = target_uri(record.refers_to, original_url)
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(record.refers_to, original_uri, date),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": record.refers_to,
        }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    return _encode_gzip_member(
        headers, http_headers + _DOUBLE_CRLF + (record.payload or b""), level
    )


def decode(member: bytes | memoryview) -> Record:
    """Decode one record from a gzip member. Raises ``ValueError`` on a length or digest mismatch."""
    header_bytes, _, block = gzip.decompress(member).partition(_DOUBLE_CRLF)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if version != "WARC/1.1" or len(block) != int(headers["Content-Length"]) + len(
        _DOUBLE_CRLF
    ):
        raise ValueError("The byte range does not hold one whole WARC record.")
    page_id = int(headers["Page-ID"])
    url = headers["WARC-Target-URI"]
    digest = base64.b32decode(
        headers["WARC-Payload-Digest"].removeprefix("sha1:")
    ).hex()
    if headers["WARC-Type"] == REVISIT:
        return Record(
            page_id, url, REVISIT, int(headers["Refers-To-Page-ID"]), digest, None
        )
    payload = block[block.index(_DOUBLE_CRLF) + len(_DOUBLE_CRLF) : -len(_DOUBLE_CRLF)]
    if hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"The payload of page {page_id} does not match its digest.")
    return Record(page_id, url, RESPONSE, None, digest, payload)


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def _encode_gzip_member(headers: dict[str, object], block: bytes, level: int) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF,
        level,
        mtime=0,
    )
