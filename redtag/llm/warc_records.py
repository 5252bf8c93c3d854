"""Serialise and parse individual WARC 1.1 response and revisit records."""

import base64
import hashlib
import string
from typing import NamedTuple
from urllib.parse import quote

from redtag.errors import InvalidInputError

NO_URL = "about:blank"

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


class RecordIdentity(NamedTuple):
    """The IDs of a WARC record and its source page."""

    record_id: str
    page_id: int | None


class PayloadReference(NamedTuple):
    """A reference to the payload stored in the ``original`` record."""

    original: RecordIdentity
    payload_bytes: int
    sha1: bytes


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no ``payload``, only the size and digest of the referenced payload."""

    record_id: str
    page_id: int | None
    url: str
    record_type: str
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to_record: str | None
    refers_to: int | None


RECORD_SCHEMA = """record_id string, page_id long, url string, record_type string, payload binary,
    payload_bytes long, payload_digest string, refers_to_record string, refers_to long"""


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = data.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]),
        body,
    )


def format_record(
    identity: RecordIdentity,
    url: str | None,
    date: str,
    payload: bytes | PayloadReference,
) -> bytes:
    """Serialise a response record, or a revisit record with only HTTP headers if ``payload`` is a reference."""
    if isinstance(payload, PayloadReference):
        original = payload.original
        size = payload.payload_bytes
        digest = base64.b32encode(payload.sha1).decode()
    else:
        original = None
        size = len(payload)
        digest = _digest(payload)
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{identity.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or NO_URL, safe=string.punctuation),
        "WARC-Page-ID": identity.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD
        headers["WARC-Refers-To"] = f"<{original.record_id}>"
        headers["WARC-Refers-To-Page-ID"] = original.page_id
    else:
        block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", headers) + block + _BLANK_LINE


def parse_record(data: bytes) -> Record:
    """Parse one record, raising if a response's payload does not match the size and digest in its headers."""
    headers, body = _split_headers(data)
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    size = int(http_headers["Content-Length"])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and (len(payload), _digest(payload)) != (size, digest):
        raise InvalidInputError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest."
        )

    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    return Record(
        record_id=headers["WARC-Record-ID"].strip("<>"),
        page_id=get_int_header("WARC-Page-ID"),
        url=headers["WARC-Target-URI"],
        record_type=headers["WARC-Type"],
        payload=payload if is_response else None,
        payload_bytes=size,
        payload_digest=digest,
        refers_to_record=None if is_response else headers["WARC-Refers-To"].strip("<>"),
        refers_to=get_int_header("WARC-Refers-To-Page-ID"),
    )
