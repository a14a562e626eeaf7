"""Encode and decode WARC 1.1 records, each a separate gzip member to allow byte-range reads."""

import base64
import hashlib
import zlib
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Punctuation allowed in a URI without percent-encoding.
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="

_GZIP_WBITS = zlib.MAX_WBITS | 16


class PageMetadata(NamedTuple):
    """The fields that, together with the payload, identify a record."""

    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The URL percent-encoded for use in a header, or ``about:blank`` if it is missing."""
        return quote(self.url or "about:blank", _URI_PUNCTUATION)

    def record_id(self, digest: str) -> str:
        """Return a deterministic id, so a revisit can reference the record without reading it."""
        return f"<{uuid5(NAMESPACE_URL, f'{self.uri} {self.page_id} {digest}').urn}>"


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    pairs = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}, body


def encode_record(
    page: PageMetadata,
    payload: bytes,
    digest: str,
    original: PageMetadata | None,
    date: str,
    gzip_level: int,
) -> bytes:
    """Encode a response record, or a revisit record with no payload if ``original`` is given."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(_encode_header("WARC/1.1", fields) + block + b"\r\n\r\n")
        + compressor.flush()
    )


def decode_record(member: bytes) -> dict:
    """Decompress and parse a record. Raises ``ValueError`` if it is corrupt."""
    try:
        fields, body = _parse_header(zlib.decompress(member, _GZIP_WBITS))
    except zlib.error as error:
        raise ValueError(f"not a whole WARC record: {error}") from error
    http_headers, payload = _parse_header(body[: int(fields["content-length"])])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    is_response = fields["warc-type"] == "response"
    if is_response and payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return {
        "page_id": get_int_field("page-id"),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": get_int_field("refers-to-page-id"),
        "url": fields["warc-target-uri"],
        "payload": payload if is_response else None,
    }
