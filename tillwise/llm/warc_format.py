"""The bytes of WARC 1.1 records (ISO 28500), written and read inside tasks."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Every response must name a URI; this one stands for none.
NO_URI = "about:blank"
_GZIP_MAGIC = b"\x1f\x8b"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(record: Mapping) -> bytes:
    """A response with its payload, or a revisit with its HTTP head alone."""
    is_revisit = record["payload"] is None
    block = (record["http_head"] or b"HTTP/1.1 200 OK\r\n\r\n") + (
        record["payload"] or b""
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": _escape_header_value(record["date"]),
        "WARC-Target-URI": _escape_header_value(record["url"] or NO_URI),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": _format_digest(record["payload_digest"]),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
    }
    if original := record["original"]:
        headers["WARC-Refers-To"] = original["record_id"]
        headers["WARC-Refers-To-Target-URI"] = _escape_header_value(
            original["url"] or NO_URI
        )
        headers["WARC-Refers-To-Date"] = _escape_header_value(original["date"])
    headers["Content-Type"] = "application/http; msgtype=response"
    headers["Content-Length"] = len(block)
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of a plain or gzipped archive. Damage ends them with one of only an ``error``."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 10)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise ValueError("a record does not start with WARC/")
    except (ValueError, EOFError, OSError, zlib.error) as error:
        yield {"error": str(error)}


def _read_record(stream: BinaryIO) -> dict:
    headers, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t":
            headers[name] = f"{headers.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    length = int(headers.get("content-length", -1))
    if not 0 <= length < 2**31 or len(block := stream.read(length)) < length:
        raise ValueError("a record has no usable Content-Length, or is cut short")

    kind, head = headers.get("warc-type"), None
    if headers.get("content-type", "").startswith("application/http"):
        end = _END_OF_HTTP_HEAD.search(block)
        head, block = (block[: end.end()], block[end.end() :]) if end else (block, b"")
    payload = None if kind == "revisit" else block
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    url = headers.get("warc-target-uri", NO_URI)
    page_id = headers.get("warc-page-id", "")
    return {
        "record_type": kind,
        "record_id": headers.get("warc-record-id"),
        "page_id": int(page_id) if _is_long(page_id) else None,
        "url": None if url == NO_URI else url.strip("<>"),
        "date": headers.get("warc-date"),
        "payload_digest": digest if digest or payload is None else sha1_base32(payload),
        "payload_bytes": None if payload is None else len(payload),
        "http_head": head,
        "payload": payload,
    }


def _is_long(text: str) -> bool:
    return bool(re.fullmatch(r"-?[0-9]{1,19}", text)) and -(2**63) <= int(text) < 2**63


def _format_digest(digest: str | None) -> str | None:
    return _escape_header_value(
        digest if digest is None or ":" in digest else f"sha1:{digest}"
    )


def _escape_header_value(value: str | None) -> str | None:
    return value and _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), value)
