"""Format and parse individual WARC records and their CDXJ index lines."""

from __future__ import annotations

import json
import string
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote, urlsplit

from dimhistory.llm.warc.zip_directory import DamagedArchive

_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record. Header names are lowercase; ``status`` is the HTTP status code."""

    headers: dict[str, str]
    status: int | None
    http_headers: dict[str, str]
    payload: bytes


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, omitting headers whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([head.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(content: bytes) -> Record:
    """Parse a WARC 1.0 or 1.1 record. HTTP payloads are dechunked but not decompressed."""
    head, _, rest = content.partition(_BLANK_LINE)
    version, headers = _parse_head(head)
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(rest)
    ):
        raise DamagedArchive("an index entry does not lead to a whole WARC record")
    block = rest[: int(length)]
    if not headers.get("content-type", "").startswith("application/http"):
        return Record(headers, None, {}, block)

    head, _, payload = block.partition(_BLANK_LINE)
    status_line, http_headers = _parse_head(head)
    code = status_line.partition(" ")[2][:3]
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        payload = _decode_chunked_body(payload)
    return Record(
        headers, int(code) if code.isdecimal() else None, http_headers, payload
    )


def percent_encode(text: str) -> str:
    """Percent-encode everything except visible ASCII, for safe use in a header or URL."""
    return quote(text, safe=string.punctuation)


def format_index_line(url: str, timestamp: str, fields: Mapping[str, object]) -> bytes:
    """Format a CDXJ line with a SURT-style key, which sorts by reversed hostname, then path."""
    try:
        parts = urlsplit(url)
    except ValueError:
        parts = None
    key = url
    if parts and parts.hostname:
        host = ",".join(reversed(parts.hostname.removeprefix("www.").split(".")))
        key = f"{host}){parts.path or '/'}{'?' if parts.query else ''}{parts.query}"
    return f"{key.lower()} {timestamp} {json.dumps({'url': url, **fields})}\n".encode()


def parse_index_line(line: bytes) -> tuple[str, dict]:
    """Parse a CDXJ line into its timestamp and fields."""
    _, timestamp, fields = line.split(b" ", 2)
    return timestamp.decode(), json.loads(fields)


def _parse_head(head: bytes) -> tuple[str, dict[str, str]]:
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    start_line, *header_lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in header_lines)
    return start_line, {
        name.strip().lower(): value.strip() for name, _, value in fields
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it cannot be parsed.

    Some crawlers store the decoded body but keep the ``Transfer-Encoding`` header.
    """
    chunks, offset = [], 0
    try:
        while True:
            line_end = body.index(b"\r\n", offset)
            size = int(body[offset:line_end].partition(b";")[0], 16)
            if size <= 0:
                return b"".join(chunks)
            chunks.append(body[line_end + 2 : line_end + 2 + size])
            offset = line_end + 2 + size + 2
    except ValueError:
        return body
