"""Serialize and parse WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

VERSION_LINE = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 31
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    + BLANK_LINE
)


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {"Content-Type": "application/warc-fields"}
    block = b"software: chatmere\r\nformat: WARC File Format 1.1\r\n"
    return _build_gzip_member(
        "warcinfo", _make_record_id(name.encode()), date, headers, block
    )


def build_page_record(
    page: dict, original: dict | None, duplicate_index: int, date: str
) -> bytes:
    """Build a page's response record, or a revisit record if its payload duplicates that of `original`."""
    is_revisit = original is not None and (
        duplicate_index > 0 or original["key"] != page["key"]
    )
    headers = {
        "WARC-Target-URI": _to_target_uri(page["url"]),
        "WARC-Payload-Digest": _format_digest(page["sha1"]),
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original["key"]),
            "WARC-Refers-To-Target-URI": _to_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["id"],
        }
    block = HTTP_HEADER_TEMPLATE % page["size"] + (
        b"" if is_revisit else page["payload"]
    )
    return _build_gzip_member(
        "revisit" if is_revisit else "response",
        _make_record_id(page["key"], duplicate_index),
        date,
        headers,
        block,
    )


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield the pages in a decompressed WARC stream. Raises CorruptArchiveError on a digest mismatch."""
    while line := stream.readline():
        if line != VERSION_LINE:
            raise CorruptArchiveError(f"a record starts with {line[:20]!r}")
        headers = dict(
            field.decode().rstrip().split(": ", 1)
            for field in iter(stream.readline, b"\r\n")
        )
        block = stream.read(int(headers["Content-Length"]))
        is_valid = (
            stream.read(len(BLANK_LINE)) == BLANK_LINE
            and _compute_digest(block) == headers["WARC-Block-Digest"]
        )
        http_header, _, payload = block.partition(BLANK_LINE)
        is_response = headers["WARC-Type"] == "response"
        if not is_valid or (
            is_response and _compute_digest(payload) != headers["WARC-Payload-Digest"]
        ):
            raise CorruptArchiveError(
                f"record {headers['WARC-Record-ID']} does not match its digests"
            )
        if headers["WARC-Type"] != "warcinfo":
            sha1 = base64.b32decode(
                headers["WARC-Payload-Digest"].removeprefix("sha1:")
            )
            yield {
                "page_id": _parse_optional_int(headers.get("Page-ID")),
                "url": headers["WARC-Target-URI"],
                "record_id": headers["WARC-Record-ID"],
                "record_type": headers["WARC-Type"],
                "refers_to": _parse_optional_int(headers.get("Refers-To-Page-ID")),
                "refers_to_record": headers.get("WARC-Refers-To"),
                "payload_bytes": int(http_header.rpartition(b" ")[2]),
                "payload_digest": sha1.hex(),
                "payload": payload if is_response else None,
            }


def _build_gzip_member(
    record_type: str, record_id: str, date: str, headers: dict, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **headers,
    }
    fields |= {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        VERSION_LINE + warc_header.encode() + BLANK_LINE + block + BLANK_LINE,
        wbits=GZIP_WBITS,
    )


def _make_record_id(key: bytes, duplicate_index: int = 0) -> str:
    name = f"{key.hex()}/{duplicate_index}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _to_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _compute_digest(data: bytes) -> str:
    return _format_digest(hashlib.sha1(data).digest())


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
