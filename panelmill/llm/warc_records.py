"""Encode and decode WARC 1.1 ``response`` and ``revisit`` records."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from urllib.parse import quote

from panelmill.llm.seekable import CorruptArchiveError

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string, "
    "payload binary, payload_bytes long, payload_digest string, "
    "refers_to_record string, refers_to long"
)

_VERSION = "WARC/1.1"
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:invalid"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7F]")
_BLANK_LINE = b"\r\n\r\n"


def encode_record(page: Mapping, date: str) -> bytes:
    """Encode a page as a response, or as a revisit with no payload if ``refers_to_record`` is set."""
    payload = page["payload"]
    is_revisit = page["refers_to_record"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_head("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URL_CHARS.sub(
            lambda match: quote(match[0]), page["url"] or _PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Page-ID": page["page_id"],
    }
    if is_revisit:
        headers["WARC-Profile"] = _SAME_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = f"<{page['refers_to_record']}>"
        headers["WARC-Refers-To-Page-ID"] = page["refers_to"]
    headers["Content-Type"] = "application/http; msgtype=response"
    headers["Content-Length"] = len(block)
    return _encode_head(_VERSION, headers) + block + _BLANK_LINE


def decode_records(data: bytes) -> Iterator[dict]:
    """Decode ``data`` into ``RECORD_SCHEMA`` rows, validating each payload against its digest."""
    start = 0
    while start < len(data):
        if not data.startswith(_VERSION.encode(), start):
            raise CorruptArchiveError(f"No record begins at byte {start} of its frame")
        headers, block_start = _decode_head(data, start)
        http_headers, payload_start = _decode_head(data, block_start)
        end = block_start + int(headers["Content-Length"])
        payload = (
            data[payload_start:end] if headers["WARC-Type"] == "response" else None
        )
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if payload is not None and _digest(payload) != digest:
            raise CorruptArchiveError(
                f"{headers['WARC-Record-ID']} does not match its digest"
            )
        yield {
            "record_id": headers["WARC-Record-ID"].strip("<>"),
            "record_type": headers["WARC-Type"],
            "page_id": _parse_optional_int(headers.get("WARC-Page-ID")),
            "url": (
                None
                if headers["WARC-Target-URI"] == _PLACEHOLDER_URL
                else headers["WARC-Target-URI"]
            ),
            "date": headers["WARC-Date"],
            "payload": payload,
            "payload_bytes": int(http_headers["Content-Length"]),
            "payload_digest": digest,
            "refers_to_record": headers.get("WARC-Refers-To", "").strip("<>") or None,
            "refers_to": _parse_optional_int(headers.get("WARC-Refers-To-Page-ID")),
        }
        start = end + len(_BLANK_LINE)


def _encode_head(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _decode_head(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the header block at ``start`` and return its fields and the offset of the body."""
    end = data.index(_BLANK_LINE, start)
    _, *lines = data[start:end].decode().split("\r\n")
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
