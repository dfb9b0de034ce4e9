"""Encode and decode WARC 1.1 records. Each is its own gzip member, so it can be read by offset."""

import base64
import hashlib
import uuid
import zlib
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = punctuation.translate(str.maketrans("", "", '<>"'))
_GZIP, _GZIP_LEVEL = 16 + zlib.MAX_WBITS, 3
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """Identifies the page captured by a record."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A decoded record. A revisit has the payload's size and digest, but not its bytes."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in WARC files and their indexes."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header, or return ``about:blank`` if it is missing."""
    return quote(url, _URI_PUNCTUATION) if url else "about:blank"


def encode_record(
    capture: Capture,
    payload: bytes,
    digest: str,
    warc_date: str,
    original: Capture | None,
) -> bytes:
    """Encode a response record, or a revisit if the payload's ``original`` capture is given."""
    http_header = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _make_record_id(capture, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": target_uri(capture.url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest, warc_date),
            "WARC-Refers-To-Target-URI": target_uri(original.url),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _encode_header("WARC/1.1", fields) + block + _BLANK_LINE, _GZIP_LEVEL, _GZIP
    )


def decode_record(member: bytes) -> Record:
    """Parse one gzip member and, for a response, verify the payload against its digest."""
    fields, body = _split_header(zlib.decompress(member, _GZIP))
    http_fields, payload = _split_header(body[: int(fields["content-length"])])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    is_response = fields["warc-type"] == RESPONSE
    if is_response and payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return Record(
        page_id,
        fields["warc-target-uri"],
        fields["warc-type"],
        refers_to,
        len(payload) if is_response else int(http_fields["content-length"]),
        digest,
        payload if is_response else None,
    )


def _make_record_id(capture: Capture, digest: str, warc_date: str) -> str:
    """Build a deterministic id, so a revisit can reference a record without reading it."""
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((*capture, digest, warc_date))).urn}>"
    )


def _encode_header(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}, body
